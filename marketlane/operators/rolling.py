"""Rolling and time-span statistics of a series' close.

The eight statistics over a frame of closes: maximum, minimum, mean, range
(maximum minus minimum), interpolated median, sample standard deviation,
population skewness and population excess kurtosis. Null and NaN closes are
skipped but keep their row and frame slot. Deviation needs two closes;
skewness and kurtosis are null at zero variance (Spark's behaviour).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlane.functions.stats import array_median
from marketlane.functions.timefmt import epoch_to_seconds
from marketlane.operators.series import framed, nan_to_null
from marketlane.schemas import LONG_NAMES, SERIES_KEYS

ROLLING_NAMES = ["moving_max_close", "moving_min_close", "moving_avg_close", "range_close",
                 "moving_median_close", "moving_std_close", "moving_skew_close", "moving_kurt_close"]
PLAIN_NAMES = ["max_close", "min_close", "avg_close", "range_close",
               "median_close", "std_close", "skew_close", "kurt_close"]


def close_stats(df: DataFrame, frame: Window, value: str = "c",
                names: Sequence[str] = ROLLING_NAMES) -> DataFrame:
    """Add the eight frame statistics of ``value`` under ``names``. Frames are short: the median sorts their values."""
    x = nan_to_null(value)
    mx, mn, avg, rng, med, std, skew, kurt = names
    out = (df.withColumn("_x", x)
             .withColumn(mx, F.max("_x").over(frame))
             .withColumn(mn, F.min("_x").over(frame))
             .withColumn(avg, F.avg("_x").over(frame))
             .withColumn(rng, F.col(mx) - F.col(mn))
             .withColumn(med, array_median(F.array_sort(F.collect_list("_x").over(frame)))))
    return (out.withColumn(std, F.stddev_samp("_x").over(frame))
               .withColumn(skew, F.skewness("_x").over(frame))
               .withColumn(kurt, F.kurtosis("_x").over(frame))
               .drop("_x"))


def rolling_close_stats(bars: DataFrame, size: int = 6, value: str = "c",
                        keys: Sequence[str] = SERIES_KEYS, names: Sequence[str] = ROLLING_NAMES,
                        blocked: bool = True) -> DataFrame:
    """The statistics over the bar and the ``size - 1`` bars before it, counted in rows.

    The frame spans market gaps; the first bars of a series use shorter frames.
    ``bars`` holds one row per series and ``t`` with a ``_block`` column.
    """
    def compute(df, w):
        return close_stats(df, w.rowsBetween(1 - size, 0), value, names)
    return framed(bars, compute, keys=keys, before=size - 1, blocked=blocked)


def feature_table(bars: DataFrame, size: int = 6, keys: Sequence[str] = SERIES_KEYS,
                  blocked: bool = True) -> DataFrame:
    """The 17-column feature table plus series keys: long names, whole-second time, statistics."""
    stats = rolling_close_stats(bars, size=size, keys=keys, blocked=blocked)
    return stats.select(
        *keys,
        F.col("t").alias(LONG_NAMES["t"]),
        *[F.col(c).alias(LONG_NAMES[c]) for c in ["v", "vw", "o", "c", "h", "l", "n"]],
        epoch_to_seconds("t").alias("new_datetime"),
        *ROLLING_NAMES)


def time_span_close_stats(bars: DataFrame, span_ms: int = 86_400_000,
                          keys: Sequence[str] = SERIES_KEYS, block_spans: int = 64,
                          ahead_ms: int = 0) -> DataFrame:
    """The statistics over bars with ``t`` in ``(t - span, t + ahead]``, plus ``frame_rows``.

    Partitioned by series and time block of ``block_spans`` spans; each bar is
    copied into the next block when it lies within ``span`` of that block's
    start, and into the block before when it lies within ``ahead`` of that block's
    end, so every frame is complete inside one block.
    """
    width = F.lit(max(span_ms, ahead_ms) * block_spans)
    blk = F.floor(F.col("t") / width).cast("bigint")
    own = bars.drop("_block").withColumn("_block", blk).withColumn("_halo", F.lit(False))
    nxt = (own.where(F.col("t") > (F.col("_block") + 1) * width - span_ms)
              .withColumn("_block", F.col("_block") + 1).withColumn("_halo", F.lit(True)))
    both = own.unionByName(nxt)
    if ahead_ms:
        both = both.unionByName(own.where(F.col("t") <= F.col("_block") * width + ahead_ms)
                                .withColumn("_block", F.col("_block") - 1).withColumn("_halo", F.lit(True)))
    w = (Window.partitionBy(*keys, "_block").orderBy("t")
         .rangeBetween(-(span_ms - 1), ahead_ms))
    out = close_stats(both, w, "c", PLAIN_NAMES).withColumn(
        "frame_rows", F.count(F.lit(1)).over(w))
    return out.where(~F.col("_halo")).drop("_halo", "_block")


def close_differences(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                      blocked: bool = True) -> DataFrame:
    """First and second differences of the close over consecutive rows of a series."""
    def compute(df, w):
        c0 = nan_to_null("c")
        c1 = nan_to_null(F.lag("c", 1).over(w))
        c2 = nan_to_null(F.lag("c", 2).over(w))
        return df.withColumn("d1", c0 - c1).withColumn("d2", c0 - 2 * c1 + c2)
    return framed(bars, compute, keys=keys, before=2, blocked=blocked)


def volume_entropy(bars: DataFrame, size: int = 6, keys: Sequence[str] = SERIES_KEYS,
                   blocked: bool = True) -> DataFrame:
    """Shannon entropy (natural log) of the volume shares within the rolling frame.

    ``-sum(p ln p)`` with ``p = v / S`` equals ``ln S - sum(v ln v) / S``; a zero
    volume adds nothing. Null when ``S`` is 0 or any volume is negative.
    """
    def compute(df, w):
        f = w.rowsBetween(1 - size, 0)
        v = F.col("v")
        s = F.sum(v).over(f)
        vlnv = F.sum(F.when(v > 0, v * F.log(v)).otherwise(F.lit(0.0))).over(f)
        neg = F.max(F.when(v < 0, 1).otherwise(0)).over(f)
        ent = F.when((neg == 0) & (s != 0), F.log(s) - vlnv / s)
        return df.withColumn("entropy", ent)
    return framed(bars, compute, keys=keys, before=size - 1, blocked=blocked)
