"""Parsing landed HTTP replies of the bar service.

Bodies are parsed once with ``try_parse_json`` (null when the text is not
JSON, for example a reply cut off in transit) and fields are read with
declared types, so an absent key is a null of the right type and nothing is
inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAR_RESULTS_TYPE = "array<struct<v double, vw double, o double, c double, h double, l double, t bigint, n bigint>>"


def parsed_replies(pages: DataFrame) -> DataFrame:
    """Pages with ``_json`` (variant, null when unparseable), ``_ok`` and ``_results``."""
    js = F.try_parse_json("body")
    return (pages.withColumn("_json", js)
                 .withColumn("_ok", (F.col("http_status") == 200) & F.col("_json").isNotNull())
                 .withColumn("_results", F.when(F.col("_ok"), F.try_variant_get("_json", "$.results", BAR_RESULTS_TYPE))))


def request_status(parsed: DataFrame) -> DataFrame:
    """Per request: whether it was refused (401) or had an unparseable 200 reply."""
    return (parsed.groupBy("request_id")
                  .agg(F.max(F.when(F.col("http_status") == 401, 1).otherwise(0)).alias("_unauth"),
                       F.max(F.when((F.col("http_status") == 200) & F.col("_json").isNull(), 1)
                             .otherwise(0)).alias("_malformed")))


def quarantine_reason(unauth: Column, malformed: Column) -> Column:
    return (F.when(unauth == 1, F.lit("unauthorized"))
             .when(malformed == 1, F.lit("malformed")))


def unique_pages(parsed: DataFrame) -> DataFrame:
    """Usable replies with results, one per (request, page number): the first received copy."""
    w = Window.partitionBy("request_id", "page_no").orderBy("page_id")
    return (parsed.where(F.col("_ok") & F.col("_results").isNotNull())
                  .withColumn("_rk", F.row_number().over(w))
                  .where(F.col("_rk") == 1).drop("_rk"))


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per bar element with its 0-based position ``pos`` in the reply."""
    return (pages.select("*", F.posexplode("_results").alias("pos", "_bar"))
                 .select(*[c for c in pages.columns if not c.startswith("_")], "pos",
                         *[F.col(f"_bar.{f}").alias(f) for f in ["v", "vw", "o", "c", "h", "l", "t", "n"]]))


def number_request_bars(pages: DataFrame) -> DataFrame:
    """Bars of each request numbered from 0 by page number, then position.

    Offsets come from a running sum of page sizes over the small page table,
    so the bars themselves are never sorted.
    """
    sized = pages.withColumn("_size", F.size("_results"))
    w = Window.partitionBy("request_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    with_off = sized.withColumn("_off", F.coalesce(F.sum("_size").over(w), F.lit(0)).cast("bigint"))
    bars = flatten_pages(with_off.withColumnRenamed("_off", "offset_"))
    return bars.withColumn("row_index", F.col("offset_") + F.col("pos")).drop("offset_")
