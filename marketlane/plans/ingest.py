"""Bar ingestion: fetch requests, replies, landed raw files and the weekly feature job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions.naming import is_pair, raw_file_name, ticker_slug
from marketlane.functions.timefmt import iso_date_text, normalize_date
from marketlane.operators import profile
from marketlane.operators.intervals import fewest_ranges
from marketlane.operators.rolling import feature_table
from marketlane.operators.series import series_bars
from marketlane.plans.store import overwrite_series, replacing
from marketlane.schemas import RAW_BAR_CSV, SERIES_KEYS
from marketlane.session import fresh_dir
from marketlane.sources import replies, tables

BAR_FIELDS = ["v", "vw", "o", "c", "h", "l", "t", "n"]
REQUEST_KEYS = ["ticker", "multiplier", "timespan"]
# Neutral defaults; pass the real service and lake roots as parameters.
DEFAULT_BASE_URL = "https://bars.example.com"
DEFAULT_RAW_ROOT = "s3a://market-lake"
#: Rows of a landed file, and what a landed raw file holds; the series come from its folders.
RAW_FILE_ROWS = 5_000_000
RAW_SCHEMA = ("row_index long, v double, vw double, o double, c double, h double, l double, t long, n long, request_id long, "
              "symbol string, multiplier int, timespan string")


# ---- request table ----------------------------------------------------------

def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    """The free-text request dates as calendar dates, null when not a real date."""
    r = tables.bar_requests(spark, root)
    return r.select("request_id", normalize_date("start_text").alias("start_date"),
                    normalize_date("end_text").alias("end_date"))


def bar_request_urls(spark: SparkSession, root: str, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """The range URL of each request, adjusted and ascending; null when a date is unreadable."""
    r = tables.bar_requests(spark, root)
    s = iso_date_text(normalize_date("start_text"))
    e = iso_date_text(normalize_date("end_text"))
    url = F.concat(F.lit(f"{base}/v2/aggs/ticker/"), F.col("ticker"), F.lit("/range/"),
                   F.col("multiplier").cast("string"), F.lit("/"), F.col("timespan"), F.lit("/"),
                   s, F.lit("/"), e, F.lit("?adjusted=true&sort=asc"))
    return r.select("request_id", s.alias("start_date"), e.alias("end_date"), url.alias("url"))


def ticker_slug_table(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct requested ticker with its kind and file-name slug."""
    t = tables.bar_requests(spark, root).select("ticker").distinct()
    return t.select("ticker", F.when(is_pair("ticker"), "pair").otherwise("share").alias("kind"),
                    ticker_slug("ticker").alias("slug"))


def dataset_paths(spark: SparkSession, root: str, lake: str = DEFAULT_RAW_ROOT) -> DataFrame:
    """The raw file name and landing URI of every requested series."""
    s = tables.bar_requests(spark, root).select(*REQUEST_KEYS).distinct()
    name = raw_file_name("ticker", "multiplier", "timespan")
    return s.select(*REQUEST_KEYS, name.alias("file_name"),
                    F.concat(F.lit(f"{lake}/raw/"), name).alias("uri"))


CATEGORICAL = ["ticker", "timespan", "multiplier"]


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per category of the categorical request columns."""
    return profile.category_counts(tables.bar_requests(spark, root), CATEGORICAL)


def top_categories(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each categorical request column."""
    return profile.top_categories(profile.category_counts(tables.bar_requests(spark, root), CATEGORICAL), k)


def distinct_categories(spark: SparkSession, root: str, cap: int = 10) -> DataFrame:
    """Distinct values of each categorical request column, their number and the capped number."""
    return profile.distinct_categories(profile.category_counts(tables.bar_requests(spark, root), CATEGORICAL), cap)


# ---- replies ----------------------------------------------------------------

def bar_page_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per bar of every successful reply, where it came from, no de-duplication."""
    p = replies.parsed_replies(tables.bar_pages(spark, root)).where(
        F.col("_ok") & F.col("_results").isNotNull())
    flat = replies.flatten_pages(p)
    return flat.select("page_id", "request_id", F.col("pos").cast("int").alias("pos"), *BAR_FIELDS)


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per request: replies, rate-limit waits, bars received and the final outcome."""
    req = tables.bar_requests(spark, root).select("request_id")
    p = replies.parsed_replies(tables.bar_pages(spark, root))
    per_page = (p.where(F.col("_ok"))
                 .withColumn("_n", F.coalesce(F.size("_results"), F.lit(0)))
                 .dropDuplicates(["request_id", "page_no"])
                 .groupBy("request_id").agg(F.sum("_n").alias("_bars")))
    stats = p.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("replies"),
        F.count(F.when(F.col("http_status") == 429, 1)).alias("rate_limited"),
        F.max(F.when(F.col("http_status") == 401, 1).otherwise(0)).alias("_unauth"),
        F.max(F.when((F.col("http_status") == 200) & F.col("_json").isNull(), 1).otherwise(0)).alias("_bad"))
    j = req.join(stats, "request_id", "left").join(per_page, "request_id", "left")
    bars = F.coalesce(F.col("_bars"), F.lit(0)).cast("bigint")
    outcome = (F.when(F.col("_unauth") == 1, "unauthorized").when(F.col("_bad") == 1, "malformed")
                .when(bars == 0, "empty").otherwise("ok"))
    return j.select("request_id", F.coalesce("replies", F.lit(0)).cast("bigint").alias("replies"),
                    F.coalesce("rate_limited", F.lit(0)).cast("bigint").alias("rate_limited"),
                    bars.alias("bars"), outcome.alias("outcome"))


def fetch_coverage(spark: SparkSession, root: str) -> DataFrame:
    """The days asked for per series as the fewest ranges, each fetched already or to be fetched again.

    A request succeeded when it has a successful reply, was never refused, and all its
    successful replies can be read.
    """
    pages = replies.parsed_replies(tables.bar_pages(spark, root))
    answered = pages.groupBy("request_id").agg(F.bool_or("_ok").alias("_answered")).join(replies.request_status(pages), "request_id")
    done = F.coalesce(F.col("_answered") & (F.col("_unauth") == 0) & (F.col("_malformed") == 0), F.lit(False))
    asked = (tables.bar_requests(spark, root).join(answered, "request_id", "left")
             .select(*REQUEST_KEYS, normalize_date("start_text").alias("first"), normalize_date("end_text").alias("last"),
                     done.alias("fetched")))
    return fewest_ranges(asked, REQUEST_KEYS, "fetched").select(
        *REQUEST_KEYS, F.col("first").alias("start_date"), F.col("last").alias("end_date"),
        (F.datediff("last", "first") + 1).cast("bigint").alias("days"), "fetched")


def stock_bar_scan(spark: SparkSession, root: str) -> DataFrame:
    """Daily share bars from the first successful reply of each share request, no paging."""
    req = (tables.bar_requests(spark, root)
           .where(~is_pair("ticker") & (F.col("multiplier") == 1) & (F.col("timespan") == "day"))
           .select("request_id", "ticker"))
    p = replies.parsed_replies(tables.bar_pages(spark, root)).where(
        F.col("_ok") & F.col("_results").isNotNull())
    first = (p.join(req.select("request_id"), "request_id", "left_semi")
              .withColumn("_o", F.struct("page_no", "page_id"))
              .groupBy("request_id").agg(F.min_by("_results", "_o").alias("_results")))
    flat = first.join(req, "request_id").select(
        "request_id", "ticker", F.posexplode("_results").alias("row_index", "_b"))
    return flat.select("request_id", "ticker", F.col("row_index").cast("bigint"),
                       *[F.col(f"_b.{f}").alias(f) for f in BAR_FIELDS])


def landed_bars(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Bars of every request that landed, and the quarantined requests with their reason.

    A request with any refused (401) or unparseable successful reply lands
    nothing; repeated replies of a page count once; bars are numbered per
    request by page then position and otherwise kept as received.
    """
    req = tables.bar_requests(spark, root)
    p = replies.parsed_replies(tables.bar_pages(spark, root))
    status = replies.request_status(p)
    reason = replies.quarantine_reason(F.col("_unauth"), F.col("_malformed"))
    quarantined = status.where(reason.isNotNull()).select("request_id", reason.alias("reason"))
    good = replies.unique_pages(p).join(quarantined.select("request_id"), "request_id", "left_anti")
    bars = replies.number_request_bars(good)
    out = bars.join(req.select("request_id", *REQUEST_KEYS), "request_id").select(
        "request_id", *REQUEST_KEYS, F.col("row_index").cast("bigint"), *BAR_FIELDS)
    return out, quarantined


def land_raw(bars: DataFrame, raw_dir: str) -> DataFrame:
    """Write headed CSV under each series, the unnamed 0-based index first; return all rows of the raw area.

    Series in ``bars`` are replaced with all their requests, others stay (dynamic
    partition overwrite). A series' rows lie in one file, or in more if it is very long.
    """
    out = bars.select(F.col("ticker").alias("symbol"), "multiplier", "timespan",
                      F.col("row_index").alias(""), *BAR_FIELDS, "request_id")
    spread = F.floor(F.col("") / RAW_FILE_ROWS)
    files = out.repartition(*SERIES_KEYS, spread).sortWithinPartitions(*SERIES_KEYS, "request_id", "")
    (replacing(files, raw_dir).option("maxRecordsPerFile", RAW_FILE_ROWS)
        .option("header", True).partitionBy(*SERIES_KEYS).csv(raw_dir))
    return bars.sparkSession.read.schema(RAW_SCHEMA).option("header", True).csv(raw_dir)


def land_bar_pages(spark: SparkSession, root: str, raw_dir: str | None = None) -> DataFrame:
    """Flatten replies into numbered bar rows, land them by series and return the raw area's rows.

    Requests with a refused or malformed reply are quarantined beside the raw area.
    """
    base = raw_dir or fresh_dir(spark, "raw-bars")
    bars, quarantined = landed_bars(spark, root)
    quarantined.write.mode("overwrite").parquet(f"{base}-quarantine")
    return land_raw(bars, base).withColumnRenamed("symbol", "ticker").select(
        "request_id", *REQUEST_KEYS, "row_index", *BAR_FIELDS)


def weekly_bar_features(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The scheduled job: replies to landed raw bars to the stored rolling feature table.

    Steps: parse and validate every reply, quarantine refused and malformed
    requests, land raw bars per request and series, take per series and bar
    the reply of the latest request, compute the rolling features and store
    them partitioned by series (replacing only those series). Returns the
    stored feature table read back; a rerun rewrites identical files.
    """
    base = out_dir or fresh_dir(spark, "weekly")
    bars, quarantined = landed_bars(spark, root)
    quarantined.write.mode("overwrite").parquet(f"{base}/quarantine")
    raw = land_raw(bars, f"{base}/raw")
    req = tables.bar_requests(spark, root).select("request_id", "requested_at")
    sb = series_bars(raw.join(req, "request_id"), keys=["symbol", "multiplier", "timespan"],
                     latest=("requested_at", "request_id", "row_index"))
    feats = feature_table(sb)
    overwrite_series(feats, f"{base}/features")
    stored = spark.read.schema(feats.schema).parquet(f"{base}/features")
    return stored.withColumnRenamed("symbol", "ticker").select(
        "ticker", "multiplier", "timespan", *[c for c in feats.columns if c not in SERIES_KEYS])


def bar_file_features(spark: SparkSession, path: str, symbol: str, multiplier: int, timespan: str) -> DataFrame:
    """The rolling feature table of one bar CSV, or of a folder of them, that holds a single series.

    Of bars with the same time the last row counts.
    """
    series = {"symbol": F.lit(symbol), "multiplier": F.lit(multiplier), "timespan": F.lit(timespan)}
    raw = spark.read.schema(RAW_BAR_CSV).option("header", True).csv(path).withColumns(series)
    return feature_table(series_bars(raw, latest=("row_index",)))


# ---- CSV round trip ---------------------------------------------------------

def write_bar_csv(bars: DataFrame, path: str) -> None:
    """Headed CSV per load under its series folders, unnamed index column first.

    Doubles are written with every digit (shortest round-trip form) and NaN
    as ``NaN``; an empty field is null.
    """
    out = bars.select(*SERIES_KEYS, "load_id", F.col("row_index").alias(""), *BAR_FIELDS)
    (out.repartition(*SERIES_KEYS, "load_id").write.mode("overwrite").option("header", True)
        .option("nullValue", "").option("nanValue", "NaN")
        .partitionBy(*SERIES_KEYS, "load_id").csv(path))


def read_bar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed bar CSVs with the declared schema; the unnamed first column is the row index."""
    from pyspark.sql import types as T
    schema = T.StructType(list(RAW_BAR_CSV.fields) + [
        T.StructField("symbol", T.StringType()), T.StructField("multiplier", T.IntegerType()),
        T.StructField("timespan", T.StringType()), T.StructField("load_id", T.LongType())])
    return (spark.read.schema(schema).option("header", True).option("nullValue", "")
            .option("nanValue", "NaN").option("enforceSchema", True).csv(path))


def bar_csv_roundtrip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write every landed bar row to CSV and read it back unchanged."""
    out = path or fresh_dir(spark, "bar-csv")
    write_bar_csv(tables.bars(spark, root), out)
    back = read_bar_csv(spark, out)
    return back.select("load_id", "row_index", *SERIES_KEYS, *BAR_FIELDS)
