"""A stored table as an ordered feed: files that a stream reads in the order of arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.operators.ranks import running_rows
from marketlane.session import path_exists

PART_ROWS = 5_000_000
LEAST_PARTS = 2
#: Files of a part in a feed, and rows that each should have at least for a part to be split.
PART_FILES, FILE_ROWS = 8, 1000


def ordered_parts(df: DataFrame, order: list[Column | str], folder: str, part_rows: int = PART_ROWS) -> list[DataFrame]:
    """Cut ``df`` into parts, each later in ``order`` than the one before.

    Rows that are equal in ``order`` stay in one part. Only their counts are sorted; the rows go from where they
    are read straight into the files of their part in ``folder``, so even a part of one large load is written by many tasks.
    """
    names = [f"_order{i}" for i in range(len(order))]
    rows = df.withColumns({n: F.col(c) if isinstance(c, str) else c for n, c in zip(names, order)})
    counts = rows.groupBy(*names).agg(F.count("*").alias("_rows")).withColumn("_all", F.lit(0))
    size = F.least(F.lit(part_rows), F.ceil(F.col("_n") / LEAST_PARTS))
    parts = running_rows(counts, ["_all"], names, F.col("_rows")).select(*names, F.floor((F.col("_upto") - 1) / size).alias("_part"))
    rows.join(parts, names).drop(*names).write.mode("overwrite").partitionBy("_part").parquet(folder)
    numbers = sorted(r["_part"] for r in parts.select("_part").distinct().collect())
    return [df.sparkSession.read.schema(df.schema).parquet(f"{folder}/_part={k}") for k in numbers]


def append_to_feed(rows: DataFrame, feed: str, files: int = 1) -> None:
    """Add ``files`` files to a feed. Streams read a feed's files by their age."""
    rows.repartition(files).write.mode("append").parquet(feed)


def write_feed(df: DataFrame, order: list[Column | str], feed: str, part_rows: int = PART_ROWS) -> int:
    """Write ``df`` as a feed in ``order``, unless the feed is there already; returns how many files a part has."""
    files = PART_FILES if df.count() >= LEAST_PARTS * PART_FILES * FILE_ROWS else 1
    if not path_exists(df.sparkSession, f"{feed}-staged/_SUCCESS"):
        for part in ordered_parts(df, order, f"{feed}-staged", part_rows):
            append_to_feed(part, feed, files)
    return files


def read_feed(spark: SparkSession, feed: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """The feed as a stream of at most ``files_per_batch`` files a batch, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed)
