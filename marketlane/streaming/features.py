"""Keep the rolling feature table current as bar loads arrive.

Landed bar rows are read as a stream. Every micro-batch is merged into a stored
series-bar table (latest load wins); the features of the periods it can change
are computed again and replace those in the feature store, so its cost does not grow
with the history. A restated or back-filled bar updates itself and the bars after
it, and a replayed batch rewrites the same partitions with the same rows. Progress lives in
the checkpoint folder, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlane.operators.rolling import ROLLING_NAMES
from marketlane.plans.store import PERIOD_KEYS, overwrite_series, read_store, refreshed_features
from marketlane.schemas import SERIES_KEYS
from marketlane.streaming.feed import read_feed

FEATURE_COLUMNS = [*SERIES_KEYS, "timestamp", "closing_price", *ROLLING_NAMES]
FEATURE_SCHEMA = ("symbol string, multiplier int, timespan string, timestamp long, closing_price double, "
                  + ", ".join(f"{name} double" for name in ROLLING_NAMES))


def apply_loads(spark: SparkSession, batch: DataFrame, store_dir: str) -> None:
    """Merge one set of landed rows into the stored series bars and refresh their features."""
    stored = read_store(spark, f"{store_dir}/features", f"{FEATURE_SCHEMA}, period long")
    features = refreshed_features(spark, batch, f"{store_dir}/series_bars", stored_features=stored)
    overwrite_series(features.select(*FEATURE_COLUMNS, "period"), f"{store_dir}/features", PERIOD_KEYS)


def start(spark: SparkSession, feed: str, schema, store_dir: str, checkpoint_dir: str,
          files_per_batch: int | None = 1) -> StreamingQuery:
    """Stream the loads of a feed into the feature store until caught up."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_loads(spark, batch, store_dir)

    return (read_feed(spark, feed, schema, files_per_batch).writeStream.foreachBatch(on_batch)
            .trigger(availableNow=True).option("checkpointLocation", checkpoint_dir).start())


def current_features(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(FEATURE_SCHEMA).parquet(f"{store_dir}/features").select(*FEATURE_COLUMNS)
