"""Personal data: patterned identifiers and the words that give their owner away.

Emails, network addresses, card and phone numbers are found by pattern. The words
around them are then weighed by information theory: a word that the corpus uses
almost only near one protected value says who is meant, even once the value is
gone. Words above a disclosure threshold are generalised or removed as well,
wherever the corpus has them.

Everything is expressed with built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.storage import HashFilter, stored
from marketlane.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "term")
TERM = KINDS.index("term")

# The patterns find what these plain ones find, from left to right:
#   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+     ip [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card [0-9]([ -]?[0-9])+                                    phone \+[0-9][ ().0-9-]+[0-9]
# Starting only where a run starts and never giving characters back keeps them linear on long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9]){13,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_PART = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
WORD = r"\p{L}[\p{L}\p{N}'’-]{2,}+"

#: Characters on either side of a protected value whose words are weighed.
REACH = 80
#: A word is weighed once it stands near the same value in this many different contexts.
LEAST_CONTEXTS = 2
#: Share of a value's information that a word may reveal before it is generalised, and before it is removed.
GENERALISE, REMOVE = 0.6, 0.9

_SPANS = "array<struct<start: int, kind: int, end: int>>"


def pattern_spans(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """All matches as an array of ``(start, kind, end)`` in code points, end exclusive.

    A match's place follows from the lengths of the matches and gaps before it.
    ``keep`` is a condition on the matched string.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    place = F.struct(F.lit(0).alias("at"), F.lit(None).cast(_SPANS).alias("found"))

    def add(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        found = F.coalesce(seen["found"], F.array().cast(_SPANS))
        wanted = F.lit(True) if keep is None else keep(pair["match"])
        return F.struct(end.alias("at"), F.when(wanted, F.concat(found, span)).otherwise(found).alias("found"))

    pairs = F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    return F.coalesce(F.aggregate(pairs, place, add)["found"], F.array().cast(_SPANS))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def identifier_spans(text: Column) -> Column:
    """Emails, addresses, cards and phones of a text in order of place, then kind."""
    none = F.array().cast(_SPANS)

    def found(hint: Column, pattern: str, kind: str, keep=None) -> Column:
        return F.when(hint, pattern_spans(text, pattern, KINDS.index(kind), keep)).otherwise(none)

    return F.array_sort(F.concat(
        found(text.contains("@"), EMAIL, "email"),
        found(text.rlike(ADDRESS), ADDRESS, "ip", lambda m: m.rlike(rf"^{_PART}(\.{_PART}){{3}}$")),
        found(text.rlike(CARD), CARD, "card",
              lambda m: (F.length(_digits(m)) <= 19) & F.call_function("luhn_check", _digits(m))),
        found(text.contains("+"), PHONE, "phone", lambda m: F.length(_digits(m)).between(10, 15))))


def _words_near(text: Column, spans: Column, span: Column) -> Column:
    """Words within reach of a span as ``(start, kind, end)``: neither cut off by the window nor part of a span."""
    first = F.greatest(span["start"] - REACH, F.lit(0))
    window = F.substring(text, first + 1, span["end"] - first + REACH)
    words = F.transform(pattern_spans(window, WORD, TERM), lambda w: F.struct(
        (w["start"] + first).alias("start"), w["kind"].alias("kind"), (w["end"] + first).alias("end")))
    return F.filter(words, lambda w: (
        ((w["start"] > first) | (first == 0))
        & ((w["end"] < first + F.length(window)) | (w["end"] == F.length(text)))
        & ~F.exists(spans, lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"]))))


def _piece(text: Column, span: Column) -> Column:
    return F.lower(F.substring(text, span["start"] + 1, span["end"] - span["start"]))


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def disclosing_terms(docs: DataFrame, near: DataFrame) -> DataFrame:
    """``(value, term, disclosure)`` for the words that reveal a protected value too well.

    The disclosure of value v by term t is their pointwise mutual information as
    a share of v's own information: ``log(n(t,v) n / (n(t) n(v))) / log(n / n(v))``,
    with document counts over the whole corpus. 1 means that t occurs only with v.
    """
    pairs = (near.groupBy("value", "term")
             .agg(F.count_distinct("context").alias("contexts"), F.count_distinct(F.struct("doc_id", "text_key")).alias("both"))
             .where(F.col("contexts") >= LEAST_CONTEXTS))
    values = near.groupBy("value").agg(F.count_distinct(F.struct("doc_id", "text_key")).alias("with_value"))
    terms = docs.select(F.explode(_distinct_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    total = docs.agg(F.count("*").alias("total"))
    share = (F.log(F.col("both") * F.col("total") / (F.col("with_term") * F.col("with_value")))
             / F.log(F.col("total") / F.col("with_value")))
    return (pairs.join(values, "value").join(terms, "term").join(F.broadcast(total))  # one row
            .where(F.col("with_value") < F.col("total"))
            .select("value", "term", share.alias("disclosure")).where(F.col("disclosure") >= GENERALISE))


def term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(_id, _key, terms)`` with every place of the ``terms`` in the texts that have any.

    Bitmaps rule out most other words and texts before they are shuffled.
    """
    spark = docs.sparkSession
    listed = HashFilter(terms.select(F.xxhash64("term")), bits=24).column(spark, F.xxhash64("term"))
    held = stored(docs.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"),
                              F.explode(_distinct_words(F.col("text"))).alias("term"))
                  .where(listed).join(terms, "term")
                  .groupBy("_id", "_key").agg(F.collect_set(F.struct("term", "disclosure")).alias("held")), "revealing-words")
    having = HashFilter(held.select("_key"), bits=24).column(spark, F.col("text_key"))
    disclosure = F.map_from_entries("held")
    spans = pattern_spans(F.col("text"), WORD, TERM, lambda m: F.map_contains_key(F.col("held"), F.lower(m)))
    weighed = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        F.element_at("held", _piece(F.col("text"), s)).alias("disclosure")))
    return (docs.where(having).join(held, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
            .withColumn("held", disclosure).withColumn("spans", spans)
            .select("_id", "_key", weighed.alias("terms")).groupBy("_id", "_key").agg(F.first("terms").alias("terms")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, identifiers, terms)`` for every row of ``docs``.

    ``identifiers`` are the patterned spans and ``terms`` the spans of disclosing
    words with their ``disclosure``, near an identifier or not, both in order of place. ``text_key`` is a hash
    of the text and tells rows apart that share an id. A null text counts as empty
    and has no spans; repeated rows each get theirs.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    found = docs.withColumn("identifiers", identifier_spans(F.col("text")))
    nearby = F.transform("identifiers", lambda s: F.struct(
        F.xxhash64(_piece(F.col("text"), s)).alias("value"),
        F.transform(_words_near(F.col("text"), F.col("identifiers"), s), lambda w: _piece(F.col("text"), w)).alias("words")))
    found = stored(found.select("doc_id", "text_key", "identifiers", nearby.alias("nearby")), "personal-data")

    near = (found.select("doc_id", "text_key", F.explode("nearby").alias("near"))
            .select("doc_id", "text_key", "near.value", F.xxhash64("near.words").alias("context"),
                    F.explode("near.words").alias("term")))
    terms = stored(disclosing_terms(docs, near).groupBy("term").agg(F.max("disclosure").alias("disclosure")), "disclosing-terms")
    flagged = term_spans(docs, terms)
    apart = F.filter("terms", lambda t: ~F.exists("identifiers", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    none = F.array().cast("array<struct<start: int, kind: int, end: int, disclosure: double>>")
    return (found.join(flagged, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
            .select("doc_id", "text_key", "identifiers", F.coalesce(apart, none).alias("terms")))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data taken out of ``text``.

    Identifiers become their kind in brackets, revealing words become ``[word]``,
    and the most revealing ones are removed. Null texts stay null; all other
    columns stay as they are.
    """
    found = (find_personal_data(docs).dropDuplicates(["doc_id", "text_key"])
             .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "identifiers", "terms"))
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS[:TERM]])
    cuts = F.array_sort(F.concat(
        F.transform("identifiers", lambda s: F.struct(s["start"], s["end"], names[s["kind"]].alias("put"))),
        F.transform("terms", lambda s: F.struct(
            s["start"], s["end"], F.when(s["disclosure"] >= REMOVE, "").otherwise("[word]").alias("put")))))

    def cut(done: Column, span: Column) -> Column:
        inside = span["start"] < done["at"]  # overlaps the span before
        kept = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(inside, done["out"]).otherwise(F.concat(done["out"], kept, span["put"])).alias("out"))

    clean = F.aggregate(cuts, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    return (docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (key == F.col("_key")), "left")
            .withColumn("text", clean).select(*docs.columns))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many identifiers of each kind it holds and where all spans lie."""
    found = find_personal_data(read_table(spark, root, "documents"))
    terms = F.transform("terms", lambda t: F.struct(t["start"], t["kind"], t["end"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("identifiers", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    counts = map(count, KINDS[:TERM])
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("identifiers")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("identifiers", terms))).alias("spans"))
