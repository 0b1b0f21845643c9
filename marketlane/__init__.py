"""marketlane: market-bar and book-catalog analytics as Spark DataFrame jobs.

The library turns raw bar replies, landed bar files, trade ticks and catalog
search replies into clean tables, rolling statistics, profiles, sequence
windows and forecasts. Every operator is a ``DataFrame -> DataFrame`` function
that composes with ``df.transform``; the ``plans`` package wires them into
table-level jobs that take a SparkSession and a folder of Parquet tables.
"""

__all__ = ["session", "schemas"]
