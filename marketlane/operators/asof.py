"""Joining two time series by the latest earlier row, for series of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlane.operators.series import time_block


def join_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, block_ms: int) -> DataFrame:
    """Every row of ``left`` with the latest row of ``right`` at or before its ``time``, as the struct ``latest``.

    Both have ``keys`` and ``time`` (in epoch milliseconds); ``right`` holds one row for each of
    them. Times are cut into blocks of ``block_ms``. A row finds its match in its own
    block or else takes the last one of the blocks before, so no key's rows meet in one task.
    """
    here = [*keys, "_block"]
    block = time_block(time, block_ms)
    offered = right.select(*keys, time, F.struct(*right.columns).alias("_match"))
    rows = (left.withColumn("_mine", F.lit(True)).unionByName(offered, allowMissingColumns=True)
            .withColumn("_block", block))
    so_far = Window.partitionBy(*here).orderBy(time, F.col("_mine").asc_nulls_first())
    found = rows.withColumn("_found", F.last("_match", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))

    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*here).agg(F.max_by("_match", F.when(F.col("_match").isNotNull(), F.col(time))).alias("_last"))
               .select(*here, F.last("_last", ignorenulls=True).over(before).alias("_carried")))
    return (found.where("_mine").join(carried, here)
            .select(*left.columns, F.coalesce("_found", "_carried").alias("latest")))
