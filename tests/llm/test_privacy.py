"""Personal data: spans against Python's regular expressions, disclosure and sanitised texts.

All addresses, numbers and names are made up for the tests.
"""

import hashlib
import random
import re

from marketlane.llm.privacy import document_personal_data, find_personal_data, sanitise


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def digits(match):
    return re.sub("[^0-9]", "", match)


RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
]


def plain_spans(text):
    found = [(m.start(), k, m.end()) for k, (_, pattern, keep) in enumerate(RULES)
             for m in re.finditer(pattern, text or "") if keep(m[0])]
    return ",".join(f"{RULES[k][0]}:{a}:{b}" for a, k, b in sorted(found))


CASES = [
    None, "", "no data", "a@b.c_d@e.f.g h@i", "x@y.z.", "ü😀 mail jo.e+1@ex-ample.org, 10.0.0.255 and 10.0.0.256",
    "1.2.3.4.5.6.7.8", "001.002.003.004", "4111 1111 1111 1111 or 4111-1111-1111-1112", "4111  1111111111111111",
    "+1 (555) 010-9999.", "+49.30.1234567 +12 +1234567890123456", "+1.2.3.44 555 1234", "7" * 5000, "a." * 5000 + "@b.c",
    "0000 0000 0000 00", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0",
]


def test_spans_equal_python_regex(spark):
    rng = random.Random(4)
    made = ["".join(rng.choices("0123456789.+- ()@ab_", k=rng.randint(5, 60))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(CASES + made)), "doc_id long, text string")
    for row in find_personal_data(docs.selectExpr("doc_id", "text", "1 as kind")).collect():
        got = ",".join(f"{RULES[s.kind][0]}:{s.start}:{s.end}" for s in row.identifiers)
        assert got == plain_spans((CASES + made)[row.doc_id]), (CASES + made)[row.doc_id][:80]


def test_words_that_reveal_a_value(spark):
    filler = "the river runs past old stone walls toward quiet fields"
    texts = [f"Write to Quillon {w} via quil@ex.org {w} the river" for w in ("today", "later", "again")]
    docs = spark.createDataFrame(list(enumerate(texts + [filler] * 60)), "doc_id long, text string")
    rows = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert all((9, 16) in [(t.start, t.end) for t in rows[i].terms] for i in range(3))
    assert not any(rows[i].terms for i in range(3, 63))
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    assert "Quillon" not in clean[0] and "[email]" in clean[0] and clean[0].endswith("the river")
    assert clean[5] == filler


def test_revealing_words_go_wherever_they_stand(spark):
    filler = "the river runs past old stone walls toward quiet fields"
    texts = [f"Write to Quillon {w} via quil@ex.org {w} the river. {filler * 5} Quillon" for w in ("today", "later", "again")]
    texts += [f"{filler} QUILLON, quillon@other.org"] + [filler] * 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in sanitise(docs.union(docs.limit(1))).collect()}
    assert not [t for t in clean.values() if "quillon" in t.lower()]
    assert clean[3].startswith(filler) and clean[3].endswith("[email]") and clean[9] == filler


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a@b.cd"), (1, "a@b.cd"), (1, "none"), (None, "x 1.1.1.1"), (2, None)],
                                 "doc_id long, text string")
    assert sorted(len(r.identifiers) for r in find_personal_data(docs).collect()) == [0, 0, 1, 1, 1]
    assert sorted(str(r.text) for r in sanitise(docs).collect()) == ["None", "[email]", "[email]", "none", "x [ip]"]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_job_digests(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = document_personal_data(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        plain = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(plain.encode()).hexdigest()
        assert set(filter(None, plain.split(","))) <= set(r.spans.split(","))
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(list(filter(None, plain.split(","))))
