"""The incremental feature job over the landed bar feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlane.session import fresh_dir
from marketlane.sources import tables
from marketlane.streaming import features as feature_stream
from marketlane.streaming.feed import write_feed


def incremental_features(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream the landed loads, whole and in the order they arrived, into the feature store; return the table.

    With a ``work_dir`` a stopped run goes on after its last finished batch.
    """
    base = work_dir or fresh_dir(spark, "incremental")
    bars = tables.bars(spark, root)
    files = write_feed(bars, ["loaded_at", "load_id"], f"{base}/feed")
    feature_stream.start(spark, f"{base}/feed", bars.schema, f"{base}/store", f"{base}/checkpoint",
                         files).awaitTermination()
    return feature_stream.current_features(spark, f"{base}/store")
