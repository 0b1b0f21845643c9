"""Jobs over the trade tick feed: bars, bar features, feed quality and the streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.operators import resample
from marketlane.operators.rolling import ROLLING_NAMES, rolling_close_stats
from marketlane.operators.series import BLOCK, DEFAULT_BLOCK_BARS, time_block
from marketlane.session import fresh_dir
from marketlane.sources import tables
from marketlane.streaming import ticks as tick_stream
from marketlane.streaming.feed import write_feed

BAR_COLUMNS = ["symbol", "t", "o", "h", "l", "c", "v", "vw", "n"]


def tick_bars(spark: SparkSession, root: str, length_ms: int = resample.FOUR_HOURS_MS) -> DataFrame:
    """Four-hour OHLC, volume, weighted price and count per symbol."""
    return resample.tick_bars(tables.ticks(spark, root), length_ms)


def tick_bar_features(spark: SparkSession, root: str, size: int = 6,
                      length_ms: int = resample.FOUR_HOURS_MS) -> DataFrame:
    """Bars from ticks, then the eight rolling close statistics over the last ``size`` bars."""
    bars = resample.tick_bars(tables.ticks(spark, root), length_ms).select("symbol", "t", "c")
    bars = bars.withColumn(BLOCK, time_block("t", length_ms * DEFAULT_BLOCK_BARS))
    out = rolling_close_stats(bars, size=size, keys=["symbol"])
    return out.select("symbol", "t", "c", *ROLLING_NAMES)


def late_tick_report(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and day: unique ticks, repeated deliveries, late ticks and the largest delay."""
    return resample.late_report(tables.ticks(spark, root))


def approx_tick_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th trade price percentiles per symbol and day."""
    return resample.approx_quantiles(tables.ticks(spark, root))


def streaming_bars(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Run the tick feed, in the order ticks arrived, through the streaming bar job; return its bars.

    The last bars are written by a second run, which resumes from the first one's
    state once the feed has ended.
    """
    base = work_dir or fresh_dir(spark, "tick-stream")
    ticks, feed = tables.ticks(spark, root), f"{base}/feed"
    files = write_feed(ticks, [F.date_trunc("hour", "received_at")], feed)
    for closed in (False, True):
        if closed:
            tick_stream.close_feed(spark, feed, ticks.schema)
        tick_stream.start(spark, feed, ticks.schema, f"{base}/store", f"{base}/checkpoint",
                          files_per_batch=files).await_termination()
    return tick_stream.current_bars(spark, f"{base}/store").select(*BAR_COLUMNS)
