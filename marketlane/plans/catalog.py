"""Catalog jobs: author search hits and works listings to author and work tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlane.functions.naming import legacy_search_term, url_query_term
from marketlane.operators import profile
from marketlane.schemas import AUTHOR_COUNTS
from marketlane.session import fresh_dir
from marketlane.sources import catalog, tables

WORK_COLUMNS = ["author_id", "work_key", "title", "desc", "subjects", "date_created", "date_modified"]
PAGE_SIZE = 50


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    """The query term sent for each searched name, legacy and URL-encoded."""
    q = tables.author_queries(spark, root)
    return q.select("query_id", "name", legacy_search_term("name").alias("term"),
                    url_query_term("name").alias("url_term"))


def catalog_authors(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The 16-column author table, one row per parseable hit, stored and exported as CSV.

    Hits that do not parse are quarantined.
    """
    base = out_dir or fresh_dir(spark, "authors")
    p = catalog.parsed_hits(tables.author_hits(spark, root))
    p.where(~F.col("_ok")).select("hit_id", "query_id", "doc").write.mode("overwrite").parquet(f"{base}/quarantine")
    return export(p.where(F.col("_ok")).select("hit_id", "query_id", *catalog.author_columns(F.col("_doc"))), f"{base}/authors")


def export(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` once as Parquet, write the CSV from it and return the stored rows."""
    df.write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    write_csv(stored, f"{path}-csv")
    return stored


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV with list columns written as JSON text; quotes in texts are doubled."""
    cols = [F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name)
            for f in df.schema.fields]
    df.select(*cols).write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def _works(spark: SparkSession, root: str) -> DataFrame:
    pages = catalog.first_usable_pages(catalog.parsed_work_pages(tables.work_pages(spark, root)))
    return catalog.work_entries(pages).withColumnRenamed("author_key", "author_id")


def catalog_works(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per listed work with its true author id and unwrapped text fields, stored and exported as CSV.

    Refused and malformed replies are quarantined.
    """
    base = out_dir or fresh_dir(spark, "works")
    p = catalog.parsed_work_pages(tables.work_pages(spark, root))
    (p.where(~F.col("_ok")).select("page_id", "author_key", "page_offset", "http_status")
      .write.mode("overwrite").parquet(f"{base}/quarantine"))
    return export(_works(spark, root).select(*WORK_COLUMNS, "page_offset"), f"{base}/works")


def author_work_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Each author's declared work count, and whether the lookup failed."""
    p = catalog.parsed_work_pages(tables.work_pages(spark, root))
    keys = p.select("author_key").distinct()
    sizes = catalog.author_sizes(p, numeric_only=True)
    out = keys.join(sizes, "author_key", "left")
    return out.select("author_key", "size", F.col("size").isNull().alias("failed"))


def expected_offsets(size: F.Column, page: int = PAGE_SIZE) -> F.Column:
    """Offsets ``0, page, ...`` up to ``size - size % page`` inclusive."""
    last = size - size % page
    return F.sequence(F.lit(0).cast("bigint"), last.cast("bigint"), F.lit(page).cast("bigint"))


def missing_work_pages(spark: SparkSession, root: str) -> DataFrame:
    """Listing offsets each author needs that have no usable landed reply."""
    p = catalog.parsed_work_pages(tables.work_pages(spark, root))
    sizes = catalog.author_sizes(p).where(F.col("size").isNotNull() & (F.col("size") >= 0))
    need = (sizes.select("author_key", "size", F.explode(expected_offsets(F.col("size"))).alias("_off"))
                 .withColumn("page_offset", F.col("_off").cast("int")).drop("_off"))
    have = p.where(F.col("_ok")).select("author_key", "page_offset").distinct()
    return need.join(have, ["author_key", "page_offset"], "left_anti").select("author_key", "page_offset", "size")


def work_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Declared work count against distinct works landed, per author."""
    p = catalog.parsed_work_pages(tables.work_pages(spark, root))
    sizes = catalog.author_sizes(p)
    usable = p.where(F.col("_ok"))
    works = (catalog.work_entries(usable).groupBy("author_key")
                    .agg(F.count_distinct("work_key").alias("works")))
    pages = usable.groupBy("author_key").agg(F.count_distinct("page_offset").alias("pages"))
    out = sizes.join(pages, "author_key").join(works, "author_key", "left")
    w = F.coalesce(F.col("works"), F.lit(0)).cast("bigint")
    return out.select("author_key", "size", w.alias("works"), F.col("pages").cast("bigint"),
                      F.coalesce(w == F.col("size"), F.lit(False)).alias("complete"))


def distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """One row per author key with its latest name and work count and how it was found."""
    a = catalog.latest_hit_per_author(catalog.parsed_hits(tables.author_hits(spark, root)))
    js = F.try_parse_json("_latest")
    return a.select("author_id", F.try_variant_get(js, "$.name", "string").alias("name"),
                    catalog.count_field(js, "work_count", "bigint").alias("work_count"),
                    F.col("hits").cast("bigint"), F.col("queries").cast("bigint"),
                    F.col("best_rank").cast("int"))


def subject_top_categories(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` subjects with the most works, and the distinct subject count capped at ``k``.

    The capped count equals the number of ranked rows, so no separate global
    count is needed; the ranking is a distributed top-k.
    """
    p = catalog.parsed_work_pages(tables.work_pages(spark, root)).where(F.col("_ok"))
    e = catalog.work_entries(p).where(F.col("work_key").isNotNull())
    works = e.groupBy("author_key", "work_key").agg(F.first("subjects", ignorenulls=True).alias("subjects"))
    subj = works.select(F.explode(F.array_distinct(F.filter("subjects", lambda s: s.isNotNull()))).alias("subject"))
    counts = subj.groupBy("subject").agg(F.count(F.lit(1)).alias("works"))
    top = counts.orderBy(F.col("works").desc(), F.col("subject").asc()).limit(k)
    w = Window.orderBy(F.col("works").desc(), F.col("subject").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "subject",
                      F.col("works").cast("bigint"),
                      F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint").alias("distinct_capped"))


def author_rating_box_summary(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of author counts and ratings across distinct authors."""
    a = catalog.latest_hit_per_author(catalog.parsed_hits(tables.author_hits(spark, root)))
    js = F.try_parse_json("_latest")
    cols = ["work_count", "ratings_average", "ratings_count", "readinglog_count"]
    types = dict(AUTHOR_COUNTS)
    wide = a.select("author_id", *[catalog.count_field(js, c, types[c]).cast("double").alias(c) for c in cols])
    long = profile.long_values(wide, ["author_id"], cols, drop_missing=True)
    return profile.box_summary(long, ["column_name"], with_count=True)


def catalog_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The catalog job end to end, writing its side tables and returning the named works table.

    Steps: search terms from names; the author table; work counts with failed
    lookups; missing listing pages; the works table with each author's latest
    name and how many searches found it. Outputs land under ``out_dir``.
    """
    base = out_dir or fresh_dir(spark, "catalog")
    search_terms(spark, root).write.mode("overwrite").parquet(f"{base}/search_terms")
    catalog_authors(spark, root, f"{base}/authors")
    author_work_sizes(spark, root).write.mode("overwrite").parquet(f"{base}/work_sizes")
    missing_work_pages(spark, root).write.mode("overwrite").parquet(f"{base}/missing_pages")
    authors = distinct_authors(spark, root).select(
        F.col("author_id").alias("_aid"), F.col("name").alias("author_name"), "queries")
    works = (_works(spark, root).where(F.col("work_key").isNotNull())
             .withColumn("_rk", F.row_number().over(
                 Window.partitionBy("author_id", "work_key").orderBy("page_offset")))
             .where(F.col("_rk") == 1).drop("_rk"))
    out = works.join(authors, works["author_id"] == authors["_aid"], "left").select(
        "author_id", "author_name", F.coalesce("queries", F.lit(0)).cast("bigint").alias("queries"),
        "work_key", "title", "desc", "subjects", "date_created", "date_modified")
    return export(out, f"{base}/works")
