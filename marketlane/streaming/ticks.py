"""Continuous four-hour bars from a tick feed.

The stream keeps ticks that arrived at most ``late_after`` seconds after their
trade time, drops repeated deliveries within the watermark and aggregates per
symbol and event-time window. A bar is written once, when the watermark has passed
its end and no further tick can change it. Late ticks go to a side output. State
and progress live in the checkpoint folder, so a stopped job resumes where it left
off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlane.functions.timefmt import epoch_millis
from marketlane.operators.resample import FOUR_HOURS_MS, LATE_AFTER_SECONDS, bar_aggregates, delay_seconds
from marketlane.streaming.feed import append_to_feed, read_feed

BAR_SCHEMA = "symbol string, t long, o double, h double, l double, c double, v double, vw double, n long"


@dataclass
class TickBarStream:
    bars: StreamingQuery
    late: StreamingQuery

    def await_termination(self) -> None:
        self.bars.awaitTermination()
        self.late.awaitTermination()

    def stop(self) -> None:
        self.bars.stop()
        self.late.stop()


def bar_stream(ticks: DataFrame, late_after: int = LATE_AFTER_SECONDS,
               length_ms: int = FOUR_HOURS_MS) -> DataFrame:
    """The streaming aggregation: on-time, priced, unique ticks to bars per symbol."""
    # One condition on the trade time, so that Spark does not drop unpriced ticks before they move the watermark.
    on_time_price = F.when(delay_seconds(ticks) <= late_after, F.col("price"))
    order = F.struct("event_time", "tick_id")
    return (ticks.withWatermark("event_time", f"{late_after} seconds")
                .where(on_time_price.isNotNull())
                .dropDuplicatesWithinWatermark(["tick_id"])
                .groupBy("symbol", F.window("event_time", f"{length_ms // 1000} seconds"))
                .agg(*bar_aggregates(order))
                .select("symbol", epoch_millis(F.col("window.start")).alias("t"),
                        "o", "h", "l", "c", "v", "vw", "n"))


def start(spark: SparkSession, feed: str, schema, store_dir: str, checkpoint_dir: str,
          late_after: int = LATE_AFTER_SECONDS, files_per_batch: int | None = 1,
          available_now: bool = True) -> TickBarStream:
    """Start the bar stream and the late-tick side output over a feed of ticks in order of arrival."""
    ticks = read_feed(spark, feed, schema, files_per_batch)
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}

    def store(rows: DataFrame, name: str) -> StreamingQuery:
        return (rows.writeStream.format("parquet").outputMode("append").trigger(**trigger)
                .option("path", f"{store_dir}/{name}").option("checkpointLocation", f"{checkpoint_dir}/{name}").start())

    late = ticks.where(delay_seconds(ticks) > late_after).select(
        "tick_id", "symbol", "event_time", "received_at", delay_seconds(ticks).alias("delay_seconds"))
    return TickBarStream(store(bar_stream(ticks, late_after), "bars"), store(late, "late"))


def close_feed(spark: SparkSession, feed: str, schema) -> None:
    """End a feed with an unpriced tick of the far future, after which every open bar is final."""
    end = F.to_timestamp(F.lit("9000-01-01 00:00:00"))
    times = {"event_time": end, "received_at": end}
    append_to_feed(spark.range(1).select(*[times.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]), feed)


def current_bars(spark: SparkSession, store_dir: str) -> DataFrame:
    """All bars written so far."""
    return spark.read.schema(BAR_SCHEMA).parquet(f"{store_dir}/bars")
