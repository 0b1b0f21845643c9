"""Ordering, numbering and per-series top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlane.operators.series import BLOCK, framed
from marketlane.schemas import SERIES_KEYS


def number_rows(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS, start: int = 1,
                name: str = "rn") -> DataFrame:
    """Number each series' rows by ascending ``t``, from ``start``.

    Positions come from per-block counts and in-block row numbers, so a long
    series is numbered by many tasks.
    """
    out = framed(bars, lambda df, w: df, keys=keys, with_pos=True)
    return out.withColumn(name, F.col("_pos") + start).drop("_pos")


def top_k(df: DataFrame, k: int, order: Sequence[Column], keys: Sequence[str] = SERIES_KEYS,
          block: str | None = BLOCK) -> DataFrame:
    """The first ``k`` rows of each group by ``order``.

    Two stages: the top ``k`` within each (group, block) in parallel, then the
    top ``k`` among those few candidates per group. Without a block column
    this is a single ranking per group.
    """
    cand = df
    if block and block in df.columns:
        wb = Window.partitionBy(*keys, block).orderBy(*order)
        cand = df.withColumn("_rk", F.row_number().over(wb)).where(F.col("_rk") <= k).drop("_rk")
    w = Window.partitionBy(*keys).orderBy(*order)
    return cand.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= k).drop("_rk")
