"""Market analysis: monthly reports, gaps against the trading calendar, and daily context for intraday bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlane.operators.asof import join_latest
from marketlane.operators.intervals import SLOT_BITS, explode_slots, slot_bits, slot_start
from marketlane.operators.rolling import rolling_close_stats
from marketlane.operators.series import DEFAULT_BLOCK_BARS, bar_block, framed, interval_ms, series_bars
from marketlane.schemas import SERIES_KEYS
from marketlane.session import fresh_dir
from marketlane.sources import tables

DAY_MS = 86_400_000
#: Intraday bars that share a block when they look for their daily bar.
CONTEXT_DAYS = 64


def monthly_report(bars: DataFrame, block_bars: int = DEFAULT_BLOCK_BARS) -> DataFrame:
    """Prices, volume, return, volatility and deepest fall of every series and UTC month.

    Each stretch of a month keeps its highest price and its deepest fall. Stretches are put
    together in order: a later one may also fall from the highest price before it.
    """
    valid = bars.dropna(subset=["v", "o", "c", "h", "l"]).where("c > 0")  # drops NaN, too
    month = F.trunc(F.timestamp_millis("t").cast("date"), "month")
    rows = (framed(valid, lambda df, w: df.withColumn("_change", F.log(F.col("c") / F.lag("c").over(w))), before=1)
            .withColumns({"month": month, "_block": bar_block(block_bars)}))
    stretch = Window.partitionBy(*SERIES_KEYS, "_block", "month").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    parts = rows.withColumn("_fall", 1 - F.col("c") / F.max("c").over(stretch)).groupBy(*SERIES_KEYS, "_block", "month").agg(
        F.count("*").alias("bars"), F.min_by("o", "t").alias("open"), F.max("h").alias("high"), F.min("l").alias("low"),
        F.max_by("c", "t").alias("close"), F.sum("v").alias("volume"), F.max("c").alias("_top"), F.min("c").alias("_bottom"),
        F.max("_fall").alias("_fall"), F.count("_change").alias("_n"), F.sum("_change").alias("_s1"),
        F.sum(F.col("_change") ** 2).alias("_s2"))
    earlier = Window.partitionBy(*SERIES_KEYS, "month").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    n, s1, s2 = F.sum("_n"), F.sum("_s1"), F.sum("_s2")  # changes lie around 0, so their squares may be added up as they are
    months = parts.withColumn("_fall", F.greatest("_fall", 1 - F.col("_bottom") / F.max("_top").over(earlier))).groupBy(
        *SERIES_KEYS, "month").agg(
        F.sum("bars").alias("bars"), F.min_by("open", "_block").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", "_block").alias("close"), F.sum("volume").alias("volume"),
        F.when(n > 1, F.sqrt(F.greatest(s2 - s1 * s1 / n, F.lit(0.0)) / (n - 1))).alias("volatility"), F.max("_fall").alias("max_fall"))
    last_month = F.lag("close").over(Window.partitionBy(*SERIES_KEYS).orderBy("month"))
    return months.select(*SERIES_KEYS, "month", "bars", "open", "high", "low", "close", "volume",
                         (F.col("close") / last_month - 1).alias("month_return"), "volatility", "max_fall")


def monthly_market_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the monthly report of all series and return it."""
    out = path or fresh_dir(spark, "monthly-report")
    report = monthly_report(series_bars(tables.bars(spark, root)))
    report.write.mode("overwrite").parquet(out)
    return spark.read.schema(report.schema).parquet(out)


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Bar slots without a bar, while the market was open between a series' first and last bar.

    A slot counts as open if any session of the instrument touches it. Slots last one interval
    of the series and start at its whole multiples since the epoch. Each 64 slots are the bits of
    one number, so only missing slots ever become rows.
    """
    known = F.col("timespan").isin("minute", "hour", "day") & (F.col("multiplier") >= 1)
    length = interval_ms()
    slot, group = slot_start(F.col("t"), length), length * SLOT_BITS
    filled = (tables.bars(spark, root).where(known).withColumns({"_slot": slot, "_group": slot_start(slot, group)})
              .groupBy(*SERIES_KEYS, "_group").agg(F.bit_or(slot_bits(F.col("_slot"), F.col("_slot"), F.col("_group"), length)).alias("_filled"),
                                                   F.min("_slot").alias("_first"), F.max("_slot").alias("_last")))
    series = filled.groupBy(*SERIES_KEYS).agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    sessions = tables.trading_sessions(spark, root).where("opens_at < closes_at").select(
        "symbol", F.unix_micros("opens_at").alias("_opens"), (F.unix_micros("closes_at") - 1).alias("_closes"))
    ends = [(slot_start(F.col(c), length * 1000) / 1000).cast("long") for c in ("_opens", "_closes")]
    spans = series.join(sessions, "symbol").select(
        *SERIES_KEYS, F.greatest(ends[0], "_first").alias("_open"), F.least(ends[1], "_last").alias("_close")).where("_open <= _close")
    expected = (explode_slots(spans, slot_start(F.col("_open"), group), F.col("_close"), group, "_group")
                .groupBy(*SERIES_KEYS, "_group").agg(F.bit_or(slot_bits(F.col("_open"), F.col("_close"), F.col("_group"), length)).alias("_expected")))
    missing = F.col("_expected").bitwiseAND(F.bitwise_not(F.coalesce("_filled", F.lit(0))))
    bits = F.filter(F.sequence(F.lit(0), F.lit(SLOT_BITS - 1)), lambda bit: F.getbit("_missing", bit) == 1)
    return (expected.join(filled, [*SERIES_KEYS, "_group"], "left").withColumn("_missing", missing).where("_missing != 0")
            .withColumn("_bit", F.explode(bits)).select(*SERIES_KEYS, (F.col("_group") + F.col("_bit") * length).alias("slot_start")))


def daily_context_features(spark: SparkSession, root: str, size: int = 6) -> DataFrame:
    """Next to each intraday bar, its instrument's last daily bar that was complete by then.

    With it come the mean and deviation of the last ``size`` daily closes. A daily bar is
    complete a day after it begins, so no row knows anything of its future.
    """
    bars = series_bars(tables.bars(spark, root))
    daily = rolling_close_stats(bars.where("multiplier = 1 and timespan = 'day'"), size).select(
        "symbol", (F.col("t") + DAY_MS).alias("t"), F.col("t").alias("day_t"), F.col("c").alias("day_close"),
        F.col("moving_avg_close").alias("day_avg_close"), F.col("moving_std_close").alias("day_std_close"))
    intraday = bars.where(F.col("timespan").isin("minute", "hour")).select(*SERIES_KEYS, "t", "c")
    joined = join_latest(intraday, daily, ["symbol"], "t", CONTEXT_DAYS * DAY_MS)
    return joined.select(*SERIES_KEYS, "t", "c", *[F.col(f"latest.{c}").alias(c)
                                                   for c in ("day_t", "day_close", "day_avg_close", "day_std_close")])
