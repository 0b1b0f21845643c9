"""Column profiles: summaries, quantiles, box-plot numbers, fences and categories.

Numeric profiles run on a long table ``(keys..., column_name, value)`` built
with ``unpivot``, so every statistic of every column is one grouped
aggregation. Percentiles are exact, interpolated at position ``q * (n - 1)``
and found from positions, so a large group spans many tasks; null and NaN values
are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlane.operators.ranks import quantiles
from marketlane.operators.series import nan_to_null


def long_values(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                name: str = "column_name", value: str = "value",
                drop_missing: bool = False) -> DataFrame:
    """One row per input row and profiled column, NaN read as null."""
    out = (df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
             .unpivot(list(ids), list(columns), name, value)
             .withColumn(value, nan_to_null(value)))
    return out.where(F.col(value).isNotNull()) if drop_missing else out


def describe(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """count, mean, sample deviation, extremes and interpolated quartiles per group."""
    stats = long.groupBy(*keys).agg(
        F.count(value).alias("count"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"), F.max(value).alias("max"))
    return (stats.join(quantiles(long, keys, value, [0.25, 0.5, 0.75]), list(keys), "left")
                 .select(*keys, "count", "mean", "std", "min", F.col("_q")[0].alias("p25"),
                         F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max"))


BOX_QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def box_summary(long: DataFrame, keys: Sequence[str], value: str = "value",
                with_count: bool = False) -> DataFrame:
    """Seven percentiles rounded to 2 places and the two unrounded fences, per group."""
    agg = (long.where(F.col(value).isNotNull()).groupBy(*keys)
               .agg(F.count(value).alias("n"), F.min(value).alias("_min"), F.max(value).alias("_max"))
               .join(quantiles(long, keys, value, BOX_QUANTILES), list(keys)))
    p25, p75 = F.col("_q")[1], F.col("_q")[3]
    iqr = p75 - p25
    cols = [*keys]
    if with_count:
        cols.append("n")
    return agg.select(
        *cols,
        F.round("_min", 2).alias("min"),
        F.round(F.col("_q")[0], 2).alias("p05"),
        F.round(p25, 2).alias("p25"),
        F.round(F.col("_q")[2], 2).alias("p50"),
        F.round(p75, 2).alias("p75"),
        F.round(F.col("_q")[4], 2).alias("p95"),
        F.round("_max", 2).alias("max"),
        (p25 - 1.5 * iqr).alias("lower_whisker"),
        (p75 + 1.5 * iqr).alias("upper_whisker"))


def with_fences(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Attach the group's quartiles and interquartile fences to each non-missing value.

    One row per group is joined back; adaptive execution broadcasts those rows when
    they measure small.
    """
    out = long.where(F.col(value).isNotNull()).join(quantiles(long, keys, value, [0.25, 0.75]), list(keys))
    iqr = F.col("q3") - F.col("q1")
    return (out.withColumn("q1", F.col("_q")[0]).withColumn("q3", F.col("_q")[1]).drop("_q")
               .withColumn("lower", F.col("q1") - 1.5 * iqr)
               .withColumn("upper", F.col("q3") + 1.5 * iqr))


def outliers(fenced: DataFrame, value: str = "value", inclusive: bool = True) -> DataFrame:
    """Values at or beyond the fences (strictly beyond with ``inclusive=False``)."""
    v = F.col(value)
    cond = (v <= F.col("lower")) | (v >= F.col("upper")) if inclusive else \
        (v < F.col("lower")) | (v > F.col("upper"))
    return fenced.where(cond)


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, value, count`` for each non-null category, values as text."""
    long = (df.select(*[F.col(c).cast("string").alias(c) for c in columns])
              .unpivot([], list(columns), "column_name", "value")
              .where(F.col("value").isNotNull()))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def top_categories(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values per column; ties by value in code-point order."""
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k)
                  .select("column_name", "rank", "value", "count"))


def distinct_categories(counts: DataFrame, cap: int = 10) -> DataFrame:
    """Sorted distinct values per column, their number, and that number capped."""
    return (counts.groupBy("column_name")
                  .agg(F.array_sort(F.collect_list("value")).alias("distinct_values"))
                  .withColumn("n_distinct", F.size("distinct_values").cast("bigint"))
                  .withColumn("n_capped", F.least(F.col("n_distinct"), F.lit(cap)).cast("bigint")))


def time_grid(first_ms: Column, last_ms: Column, n: Column, every: int = 50) -> Column:
    """Indices ``0, every, ...`` below ``n`` of ``n`` instants spread evenly from first to last.

    Returns ``array<struct<grid_index, instant>>``; instants are truncated to
    whole microseconds with exact decimal arithmetic.
    """
    idx = F.sequence(F.lit(0).cast("bigint"), (n - 1).cast("bigint"), F.lit(every).cast("bigint"))
    span_us = ((last_ms - first_ms) * 1000).cast("decimal(38,0)")
    first_us = (first_ms * 1000).cast("bigint")

    def point(i):
        step = F.when(n > 1, F.floor((i.cast("decimal(38,0)") * span_us) / (n - 1).cast("decimal(38,0)")))
        return F.struct(i.alias("grid_index"),
                        F.timestamp_micros(first_us + F.coalesce(step, F.lit(0)).cast("bigint")).alias("instant"))
    return F.transform(idx, point)
