"""Positions and exact quantiles of groups of any size.

A group is not sorted in one task: rows are range-partitioned by group and value,
so that a large group spans many partitions, and numbered from the partitions' row
counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlane.session import shared_root


def running_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], rows: Column) -> DataFrame:
    """Add ``_upto``, the sum of ``rows`` in a group up to each row by ``order``, and ``_n``, that of the whole group."""
    shared_root(df.sparkSession)
    parts = df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*keys)
    before = F.sum("_held").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    counts = (parts.groupBy("_part", *keys).agg(F.sum(rows).alias("_held"))
              .withColumns({"_before": F.coalesce(before, F.lit(0)), "_n": F.sum("_held").over(group)}))
    here = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (parts.withColumn("_here", F.sum(rows).over(here)).join(counts, ["_part", *keys])
            .withColumn("_upto", F.col("_before") + F.col("_here")).drop("_part", "_here", "_held", "_before"))


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add each row's 0-based ``_pos`` in its group by ``order`` and the group's row count ``_n``."""
    return running_rows(df, keys, order, F.lit(1)).withColumn("_pos", F.col("_upto") - 1).drop("_upto")


def value_positions(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys``, each distinct value, the first and last ``_from``, ``_to`` of its 0-based positions and the group's count ``_n``.

    Equal values are counted before anything is sorted, so they cost as much as one.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_rows"))
    return running_rows(counts, keys, [value], F.col("_rows")).select(
        *keys, value, (F.col("_upto") - F.col("_rows")).alias("_from"), (F.col("_upto") - 1).alias("_to"), "_n")


def quantiles(df: DataFrame, keys: Sequence[str], value: str, shares: Sequence[float], name: str = "_q") -> DataFrame:
    """``keys`` and an array of the exact quantiles of ``value``, interpolated at ``share * (n - 1)``; nulls are skipped."""
    def at(position: Column) -> Column:
        return F.max(F.when((F.col("_from") <= position) & (position <= F.col("_to")), F.col(value)))

    def between(k: int, share: float) -> Column:
        place = F.lit(share) * (F.col("_n") - 1)
        over = place - F.floor(place)
        return F.when(over == 0, F.col(f"_low{k}")).otherwise(
            (F.ceil(place) - place) * F.col(f"_low{k}") + over * F.col(f"_high{k}"))

    places = [F.lit(s) * (F.col("_n") - 1) for s in shares]
    found = value_positions(df, keys, value).groupBy(*keys).agg(
        F.max("_n").alias("_n"), *[at(F.floor(p)).alias(f"_low{k}") for k, p in enumerate(places)],
        *[at(F.ceil(p)).alias(f"_high{k}") for k, p in enumerate(places)])
    return found.select(*keys, F.array(*[between(k, s) for k, s in enumerate(shares)]).alias(name))


def tile(position: Column, rows: Column, tiles: int) -> Column:
    """Number 1 to ``tiles`` of a 0-based position when ``rows`` rows are cut into tiles of nearly equal size.

    Earlier tiles take the remainder.
    """
    size, longer = F.floor(rows / tiles), rows % tiles
    head = longer * (size + 1)
    return F.when(position < head, F.floor(position / (size + 1)) + 1).otherwise(
        longer + F.floor((position - head) / F.greatest(size, F.lit(1))) + 1).cast("int")
