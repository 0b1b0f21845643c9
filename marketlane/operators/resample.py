"""Trade ticks to time bars.

Bars are grouped aggregates with map-side partial aggregation: a symbol that
holds a large share of all ticks is reduced on every input partition before
its rows are shuffled, so no task sees more than one partial row per bar and
input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.functions.timefmt import epoch_millis

FOUR_HOURS_MS = 14_400_000
LATE_AFTER_SECONDS = 600


def bar_start(ts: Column | str, length_ms: int = FOUR_HOURS_MS) -> Column:
    """Epoch milliseconds of a timestamp floored to a multiple of the bar length (UTC)."""
    ms = epoch_millis(ts)
    return (F.floor(ms / F.lit(length_ms)) * F.lit(length_ms)).cast("bigint")


def delay_seconds(ticks: DataFrame) -> Column:
    """Arrival delay of a tick in seconds, fractions kept."""
    return (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)


def unique_ticks(ticks: DataFrame) -> DataFrame:
    """One row per ``tick_id``; repeated deliveries are identical copies.

    ``distinct`` over the columns in use is a hash aggregation, which needs no sort.
    """
    return ticks.select("tick_id", "symbol", "event_time", "price", "size").distinct()


def trade_order() -> Column:
    """One number that orders ticks by ``(event_time, tick_id)``.

    A struct would do, but hash aggregation can't hold one while it looks for the
    first and last tick.
    """
    micros = F.unix_micros("event_time").cast("decimal(18,0)")
    return (micros * F.lit("1" + 19 * "0").cast("decimal(20,0)") + F.col("tick_id").cast("decimal(20,0)")).cast("decimal(38,0)")


def bar_aggregates(order: Column) -> list[Column]:
    """o, h, l, c, v, vw, n of priced ticks; ``order`` breaks open/close ties."""
    size = F.coalesce(F.col("size"), F.lit(0.0))
    v = F.sum(size)
    return [
        F.min_by("price", order).alias("o"),
        F.max("price").alias("h"),
        F.min("price").alias("l"),
        F.max_by("price", order).alias("c"),
        v.alias("v"),
        F.when(v != 0, F.sum(F.col("price") * size) / v).alias("vw"),
        F.count(F.lit(1)).alias("n"),
    ]


def tick_bars(ticks: DataFrame, length_ms: int = FOUR_HOURS_MS) -> DataFrame:
    """Bars of ``length_ms`` per symbol from unique, priced ticks.

    Open and close are the first and last price by ``(event_time, tick_id)``;
    volume treats a missing size as 0; the weighted price is null at zero volume.
    """
    priced = unique_ticks(ticks).where(F.col("price").isNotNull())
    return (priced.withColumn("t", bar_start("event_time", length_ms))
                  .groupBy("symbol", "t").agg(*bar_aggregates(trade_order()))
                  .select("symbol", "t", "o", "h", "l", "c", "v", "vw", "n"))


def late_report(ticks: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per symbol and UTC day: unique ticks, repeated deliveries, late ticks and the largest delay.

    Two grouped aggregates: per tick id first (collapsing copies), then per
    symbol and day, both with partial aggregation.
    """
    d = delay_seconds(ticks)
    per_tick = (ticks.withColumn("day", F.to_date("event_time"))
                     .withColumn("_d", d)
                     .groupBy("symbol", "day", "tick_id")
                     .agg(F.count(F.lit(1)).alias("_k"), F.max("_d").alias("_d")))
    return (per_tick.groupBy("symbol", "day")
                    .agg(F.count(F.lit(1)).alias("ticks"),
                         F.sum(F.col("_k") - 1).cast("bigint").alias("repeats"),
                         F.count(F.when(F.col("_d") > late_after, 1)).alias("late"),
                         F.max("_d").alias("max_delay_seconds")))


def approx_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th price percentiles per symbol and UTC day.

    ``percentile_approx`` merges fixed-size sketches, so a hot symbol costs no
    more memory than a cold one; the rank error is about ``n / accuracy``.
    """
    priced = unique_ticks(ticks).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95)), accuracy)
    return (priced.withColumn("day", F.to_date("event_time"))
                  .groupBy("symbol", "day")
                  .agg(F.count("price").alias("n"), q.alias("_q"))
                  .select("symbol", "day", "n", F.col("_q")[0].alias("p05"),
                          F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")))
