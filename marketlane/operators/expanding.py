"""Statistics of a series from its start up to each bar, for series of any length.

A frame that only grows need not be held by one task. Counts, sums of powers and
extremes of time blocks add up, so each block starts from the totals of those
before it. A running median can't be added up, but within a block it moves by at
most half as many ranks as the block has bars: besides its own bars, a block needs
only the earlier values around the median it starts from. Counts by time block and
value range say which those are.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlane.operators.ranks import with_positions
from marketlane.operators.series import BLOCK, nan_to_null
from marketlane.schemas import SERIES_KEYS

MOMENT_NAMES = ["n_close", "max_close", "min_close", "avg_close", "range_close", "std_close", "skew_close", "kurt_close"]
#: Time blocks that share one task for the median, and how many values a value range holds.
WIDE, RANGE_ROWS = 16, 1 << 16


def _moved(n: Column, sums: list[Column], by: Column) -> list[Column]:
    """Sums of the first four powers of ``x - a`` as sums of powers of ``x - a + by``."""
    s1, s2, s3, s4 = sums
    return [s1 + n * by, s2 + 2 * by * s1 + n * by ** 2, s3 + 3 * by * s2 + 3 * by ** 2 * s1 + n * by ** 3,
            s4 + 4 * by * s3 + 6 * by ** 2 * s2 + 4 * by ** 3 * s1 + n * by ** 4]


def expanding_moments(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS, value: str = "c",
                      names: Sequence[str] = MOMENT_NAMES) -> DataFrame:
    """Add count, extremes, mean, range, deviation, skewness and kurtosis of ``value`` up to each bar.

    ``bars`` holds one row per series and ``t`` with its time block. Null and NaN are skipped.
    Powers are taken of distances from the series' first value, which stays in every
    frame, so that they lose no precision in series that drift far.
    """
    part = [*keys, BLOCK]
    so_far = Window.partitionBy(*part).orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    d = F.col("_x") - F.col("_head")
    powers = [d ** k for k in range(1, 5)]
    rows = bars.withColumn("_x", nan_to_null(value)).withColumn("_head", F.first("_x", ignorenulls=True).over(so_far))

    totals = rows.groupBy(*part).agg(F.count("_x").alias("_n"), F.max("_head").alias("_head"), F.max("_x").alias("_max"),
                                     F.min("_x").alias("_min"), *[F.coalesce(F.sum(p), F.lit(0.0)).alias(f"_s{k}")
                                                                  for k, p in enumerate(powers, 1)])
    by_time = Window.partitionBy(*keys).orderBy(BLOCK)
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_base", F.first("_head", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    away = F.coalesce(F.col("_head") - F.col("_base"), F.lit(0.0))
    moved = _moved(F.col("_n"), [F.col(f"_s{k}") for k in range(1, 5)], away)
    carried = totals.select(*part, "_base", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
                            F.max("_max").over(before).alias("_max0"), F.min("_min").over(before).alias("_min0"),
                            *[F.coalesce(F.sum(s).over(before), F.lit(0.0)).alias(f"_c{k}") for k, s in enumerate(moved, 1)])

    here = rows.withColumns({"_n": F.count("_x").over(so_far), "_max": F.max("_x").over(so_far), "_min": F.min("_x").over(so_far),
                             **{f"_s{k}": F.coalesce(F.sum(p).over(so_far), F.lit(0.0)) for k, p in enumerate(powers, 1)}})
    moved = _moved(F.col("_n"), [F.col(f"_s{k}") for k in range(1, 5)], away)
    whole = here.join(carried, part).withColumns({f"_t{k}": F.col(f"_c{k}") + s for k, s in enumerate(moved, 1)})

    n, t1, t2, t3, t4 = F.col("_n0") + F.col("_n"), *[F.col(f"_t{k}") for k in range(1, 5)]
    high, low = F.greatest("_max0", "_max"), F.least("_min0", "_min")  # both skip nulls
    mean = t1 / n
    m2 = F.when(high > low, t2 - mean * t1).otherwise(0.0)
    m3 = t3 - 3 * mean * t2 + 2 * n * mean ** 3
    m4 = t4 - 4 * mean * t3 + 6 * mean ** 2 * t2 - 3 * n * mean ** 4
    stats = [n, high, low, F.when(n > 0, F.col("_base") + mean), high - low, F.when(n > 1, F.sqrt(m2 / (n - 1))),
             F.when(high > low, F.sqrt(n) * m3 / m2 ** 1.5), F.when(high > low, n * m4 / m2 ** 2 - 3)]
    return whole.select(*bars.columns, *[s.alias(name) for s, name in zip(stats, names)])


def running_medians(values: np.ndarray, low: list[float], high: list[float], lead: int) -> np.ndarray:
    """The median after each of ``values``, given those before them; NaN is skipped.

    ``low`` holds the largest earlier values up to the median, negated, and ``high`` the smallest
    ones above it, both as heaps; ``lead`` says how many more the lower half has (0 or 1).
    """
    out = np.full(len(values), np.nan)
    for i, x in enumerate(values.tolist()):
        if x == x:
            if low and x > -low[0]:
                heapq.heappush(high, x)
                lead -= 1
            else:
                heapq.heappush(low, -x)
                lead += 1
            if lead > 1:
                heapq.heappush(high, -heapq.heappop(low))
                lead -= 2
            elif lead < 0:
                heapq.heappush(low, -heapq.heappop(high))
                lead += 2
        if low:
            out[i] = -low[0] if lead else 0.5 * (-low[0]) + 0.5 * high[0]
    return out


def _values_near_median(rows: DataFrame, blocks: DataFrame, keys: list[str], range_rows: int) -> DataFrame:
    """``_key0.., _for, _near, _below, _n0``: for each block, the earlier values that its running median can reach.

    ``_below`` counts the earlier values under all of these, ``_n0`` all earlier ones. The counts
    by block and value range have as many rows as a series has blocks times ranges.
    """
    later = blocks.where("_n0 > 0").select(*keys).distinct()
    ranged = (with_positions(rows.join(later, keys, "left_semi").where("_x is not null"), keys, ["_x", "t"])
              .withColumn("_range", F.floor(F.col("_pos") / range_rows)).drop("_pos", "_n"))
    counts = ranged.groupBy(*keys, "_range", "_wide").agg(F.count("*").alias("_rows"))
    grid = counts.select(*keys, "_range").distinct().join(blocks, keys).join(counts, [*keys, "_range", "_wide"], "left")
    earlier = Window.partitionBy(*keys, "_range").orderBy("_wide").rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy(*keys, "_wide").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    held = (grid.withColumn("_held", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
            .withColumn("_below", F.coalesce(F.sum("_held").over(lower), F.lit(0))))
    reach = F.col("_own") / 2 + 2
    wanted = (held.where((F.col("_held") > 0) & (F.col("_below") <= F.col("_n0") / 2 + reach)
                         & (F.col("_below") + F.col("_held") >= F.col("_n0") / 2 - reach))
              .withColumn("_below", F.min("_below").over(Window.partitionBy(*keys, "_wide")))
              .select(*keys, "_range", F.col("_wide").alias("_for"), "_below", "_n0"))
    return (ranged.join(wanted, [*keys, "_range"]).where(F.col("_wide") < F.col("_for"))
            .select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_for", F.col("_x").alias("_near"), "_below", "_n0"))


def expanding_median(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS, value: str = "c", name: str = "median_close",
                     wide: int = WIDE, range_rows: int = RANGE_ROWS) -> DataFrame:
    """``keys``, ``t`` and the interpolated median of ``value`` up to each bar; null before the first value."""
    keys = list(keys)
    rows = bars.select(*keys, "t", nan_to_null(value).alias("_x"), F.floor(F.col(BLOCK) / wide).alias("_wide"))
    types = dict(bars.dtypes)
    schema = ", ".join(f"{k} {types[k]}" for k in keys) + f", t long, {name} double"

    def medians(own: pa.Table, low: list[float], high: list[float], lead: int) -> pa.Table:
        own = own.sort_by("t")
        found = running_medians(own["_x"].to_numpy(), low, high, lead)
        return own.select([*keys, "t"]).append_column(name, pa.array(found, from_pandas=True))

    def alone(own: pa.Table) -> pa.Table:
        return medians(own, [], [], 0)

    def continued(own: pa.Table, near: pa.Table) -> pa.Table:
        if not len(near):
            return alone(own)
        total = near["_n0"][0].as_py()
        values = np.sort(near["_near"].to_numpy())
        half = (total + 1) // 2 - near["_below"][0].as_py()
        return medians(own, (-values[:half][::-1]).tolist(), values[half:].tolist(), total % 2)

    by_time = Window.partitionBy(*keys).orderBy("_wide").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(*keys, "_wide").agg(F.count("_x").alias("_own"))
              .withColumn("_n0", F.coalesce(F.sum("_own").over(by_time), F.lit(0))))
    if blocks.where("_n0 > 0").isEmpty():  # every series fits a block
        return rows.groupBy(*keys, "_wide").applyInArrow(alone, schema)
    near = _values_near_median(rows, blocks, keys, range_rows)
    return rows.groupBy(*keys, "_wide").cogroup(near.groupBy(*near.columns[:len(keys)], "_for")).applyInArrow(continued, schema)


def expanding_close_stats(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The moments and the median of the close from the start of each series up to each bar."""
    return expanding_moments(bars, keys).join(expanding_median(bars, keys), [*keys, "t"])
