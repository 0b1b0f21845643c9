"""Readers for the landed Parquet tables.

Each table is one Parquet dataset named ``<root>/<name>.parquet``. Column
selection and filters applied afterwards are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bars")


def ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticks")


def bar_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_requests")


def bar_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_pages")


def author_queries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "author_queries")


def author_hits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "author_hits")


def work_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "work_pages")


def trading_sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trading_sessions")
