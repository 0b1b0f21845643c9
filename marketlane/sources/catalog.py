"""Parsing landed catalog replies: author search hits and works listing pages.

Documents are parsed into variants with ``try_parse_json`` (null for text
that is not JSON). Variant access tells an absent field (SQL null from
``variant_get``) from an explicit JSON null (a variant null), which the
author counts need: absent means 0, an explicit null stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlane.schemas import AUTHOR_COUNTS

NUMERIC_VARIANT = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def _field(js: Column, name: str) -> Column:
    return F.variant_get(js, f"$.{name}", "variant")


def count_field(js: Column, name: str, dtype: str) -> Column:
    """A numeric field: 0 when absent, null when JSON null, else the value as ``dtype``."""
    sub = _field(js, name)
    return (F.when(sub.isNull(), F.lit(0).cast(dtype))
             .when(F.is_variant_null(sub), F.lit(None).cast(dtype))
             .otherwise(F.try_variant_get(js, f"$.{name}", dtype)))


def unwrap_text(js: Column, name: str) -> Column:
    """A text field given as a string or as an object with ``value``; null otherwise."""
    sub = _field(js, name)
    is_obj = F.schema_of_variant(sub).startswith("OBJECT")
    return F.when(is_obj, F.try_variant_get(sub, "$.value", "string")) \
            .otherwise(F.try_variant_get(sub, "$", "string"))


def parsed_hits(hits: DataFrame) -> DataFrame:
    """Hits with ``_doc`` (variant) and ``_ok`` (the doc is a JSON object)."""
    js = F.try_parse_json("doc")
    return (hits.withColumn("_doc", js)
                .withColumn("_ok", F.col("_doc").isNotNull() &
                            F.schema_of_variant("_doc").startswith("OBJECT")))


def author_columns(js: Column) -> list[Column]:
    """The 16 author columns of a search hit document."""
    return [
        F.try_variant_get(js, "$.key", "string").alias("author_id"),
        F.try_variant_get(js, "$.name", "string").alias("name"),
        F.try_variant_get(js, "$.top_subjects", "array<string>").alias("top_subjects"),
        *[count_field(js, name, dtype).alias(name) for name, dtype in AUTHOR_COUNTS],
    ]


def latest_hit_per_author(parsed: DataFrame) -> DataFrame:
    """One row per author key: the hit with the latest ``received_at``, then the largest ``hit_id``.

    Also ``hits``, ``queries`` (distinct query ids) and ``best_rank`` over all
    of the author's hits. One grouped aggregate with partial aggregation.
    """
    ok = parsed.where(F.col("_ok")).withColumn("author_id", F.try_variant_get("_doc", "$.key", "string"))
    ok = ok.where(F.col("author_id").isNotNull())
    order = F.struct("received_at", "hit_id")
    return ok.groupBy("author_id").agg(
        F.max_by("doc", order).alias("_latest"),
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("query_id").alias("queries"),
        F.min("hit_rank").alias("best_rank"))


def parsed_work_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``_body`` (variant) and ``_ok``: status 200 and a body that parses."""
    js = F.try_parse_json("body")
    return (pages.withColumn("_body", js)
                 .withColumn("_ok", (F.col("http_status") == 200) & F.col("_body").isNotNull()))


def first_usable_pages(parsed: DataFrame) -> DataFrame:
    """One usable reply per (author, offset): the earliest received, then the smallest page id."""
    w = Window.partitionBy("author_key", "page_offset").orderBy("received_at", "page_id")
    return (parsed.where(F.col("_ok")).withColumn("_rk", F.row_number().over(w))
                  .where(F.col("_rk") == 1).drop("_rk"))


def work_entries(pages: DataFrame) -> DataFrame:
    """One row per element of ``entries`` with the unwrapped work fields."""
    e = pages.select("*", F.explode(F.try_variant_get("_body", "$.entries", "array<variant>")).alias("_e"))
    js = F.col("_e")
    return e.select(
        *[c for c in pages.columns if not c.startswith("_")],
        F.try_variant_get(js, "$.key", "string").alias("work_key"),
        F.try_variant_get(js, "$.title", "string").alias("title"),
        unwrap_text(js, "description").alias("desc"),
        F.try_variant_get(js, "$.subjects", "array<string>").alias("subjects"),
        unwrap_text(js, "created").alias("date_created"),
        unwrap_text(js, "last_modified").alias("date_modified"))


def author_sizes(parsed: DataFrame, numeric_only: bool = False) -> DataFrame:
    """Per author with a usable reply: ``size`` from the latest received, then largest page id."""
    size_v = F.variant_get("_body", "$.size", "variant")
    usable = parsed.where(F.col("_ok"))
    if numeric_only:
        usable = usable.where(F.schema_of_variant(size_v).rlike(NUMERIC_VARIANT))
    order = F.struct("received_at", "page_id")
    return (usable.withColumn("_size", F.try_variant_get("_body", "$.size", "bigint"))
                  .groupBy("author_key").agg(F.max_by("_size", order).alias("size")))
