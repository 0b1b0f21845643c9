"""Audits of landed bar files: restated bars and per-series dirt counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.operators.series import nan_to_null
from marketlane.schemas import RESTATE_FIELDS, SERIES_KEYS


def restatements(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                 fields: Sequence[str] = RESTATE_FIELDS) -> DataFrame:
    """Bars whose latest load differs from their earliest load.

    Earliest: smallest ``loaded_at``, then ``load_id``, then ``row_index``; latest
    the opposite. Nulls compare equal, and so do NaNs. One grouped aggregate
    per bar key with map-side partial aggregation.
    """
    vals = F.struct(*[F.col(f) for f in fields], F.col("load_id"))
    order = F.struct("loaded_at", "load_id", "row_index")
    g = (bars.groupBy(*keys, "t")
             .agg(F.count_distinct("load_id").alias("_loads"),
                  F.min_by(vals, order).alias("_old"), F.max_by(vals, order).alias("_new"))
             .where(F.col("_loads") >= 2))
    diffs = [F.when(~F.col(f"_old.{f}").eqNullSafe(F.col(f"_new.{f}")), F.lit(f)) for f in fields]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    return (g.withColumn("changed_fields", changed)
             .where(F.size("changed_fields") > 0)
             .select(*keys, "t", F.col("_old.load_id").alias("first_load_id"),
                     F.col("_new.load_id").alias("last_load_id"),
                     F.col("_old.c").alias("old_c"), F.col("_new.c").alias("new_c"),
                     "changed_fields"))


def quality_report(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                   fields: Sequence[str] = RESTATE_FIELDS) -> DataFrame:
    """Per series: rows, exact repeats, loads, bars, restated bars, missing closes, zero volumes.

    Equal rows are counted first, then the rows of each bar time, then the bars of
    each series; the latest load speaks for a bar's close and volume.
    """
    values, order = F.struct(*fields), F.struct("loaded_at", "load_id", "row_index")
    per_bar = (bars.groupBy(*bars.columns).agg(F.count(F.lit(1)).alias("_times"))
                   .groupBy(*keys, "t")
                   .agg(F.sum("_times").alias("_rows"), F.sum(F.col("_times") - 1).alias("_repeats"),
                        ((F.min("load_id") != F.max("load_id")) & (F.min(values) != F.max(values))).alias("_restated"),
                        F.max_by(F.struct("c", "v"), order).alias("_last")))
    report = per_bar.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"), F.sum("_repeats").alias("repeated_rows"), F.count(F.lit(1)).alias("bars"),
        F.count_if("_restated").alias("restated"),
        F.count_if(nan_to_null(F.col("_last.c")).isNull()).alias("missing_close"),
        F.count_if(F.col("_last.v") == 0).alias("zero_volume"))
    loads = bars.groupBy(*keys).agg(F.count_distinct("load_id").alias("loads"))
    return report.join(loads, list(keys)).select(
        *keys, "rows", "repeated_rows", "loads", "bars", "restated", "missing_close", "zero_volume")
