"""Merged stores: only the periods that a load can change are written again."""

from pathlib import Path

from pyspark.sql import functions as F

from marketlane.operators.rolling import feature_table
from marketlane.operators.series import series_bars
from marketlane.plans.store import PERIOD_KEYS, overwrite_series, refreshed_features, replacing
from marketlane.streaming import features as feature_stream
from tests.helpers import assert_frames_match, collect
from tests.test_rolling import make_bars

DAY = 86_400_000


def test_a_small_load_rewrites_only_its_periods(spark, tmp_path):
    history = make_bars(spark, [float(i * i % 17) for i in range(60)]).where("row_index not in (20, 21, 22, 23, 24, 25, 26, 28, 29)")
    restated = make_bars(spark, [50.0, 51.0], load_id=2, t0=18 * DAY).withColumn("loaded_at", F.to_timestamp(F.lit("2024-02-01")))
    written = []
    for load in (history, restated):
        features = refreshed_features(spark, load, f"{tmp_path}/bars", block_bars=4)
        overwrite_series(features, f"{tmp_path}/features", PERIOD_KEYS)
        written.append({f for f in Path(f"{tmp_path}/features").rglob("*.parquet")})
    # Days 18 and 19 lie in period 4; the next five bars, 27 and 30 to 33, lie in periods 6 to 8.
    new = {int(f.parent.name.split("=")[1]) for f in written[1] - written[0]}
    assert {4, 6, 7, 8} <= new <= set(range(4, 12)) and len(written[0] & written[1]) >= 5
    stored = spark.read.schema(features.schema).parquet(f"{tmp_path}/features").drop("period")
    want = feature_table(series_bars(history.unionByName(restated)))
    assert_frames_match(collect(stored), collect(want), key=["timestamp"])


def test_files_do_not_grow_with_the_number_of_series(spark, tmp_path):
    def load(symbols, load_id, start):
        one = make_bars(spark, [float(i * load_id % 7) for i in range(8)], load_id=load_id, t0=start * DAY)
        return one.withColumn("symbol", F.explode(F.array(*[F.lit(f"S{i}") for i in symbols])))
    loads = [load(range(150), 1, 0), load(range(0, 200, 3), 2, 4)]
    for rows in loads:
        feature_stream.apply_loads(spark, rows, str(tmp_path))
    for part in ("series_bars", "features"):
        assert len(list((tmp_path / part).rglob("*.parquet"))) <= 32
    stored = feature_stream.current_features(spark, str(tmp_path))
    want = feature_table(series_bars(loads[0].unionByName(loads[1]))).select(*stored.columns)
    assert_frames_match(collect(stored), collect(want), key=["symbol", "timestamp"])


def test_a_new_store_takes_all_files_and_an_old_one_only_new_partitions(spark, tmp_path):
    def load(rows):
        frame = spark.createDataFrame(rows, "series string, value long")
        replacing(frame, f"{tmp_path}/store").partitionBy("series").parquet(f"{tmp_path}/store")
        return sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/store").select("series", "value").collect())
    assert load([("a", 1), ("a", 2), ("b", 3)]) == [("a", 1), ("a", 2), ("b", 3)]
    assert load([("b", 4)]) == load([("b", 4)]) == [("a", 1), ("a", 2), ("b", 4)]


def test_each_stored_series_has_one_file(spark, tmp_path):
    features = feature_table(series_bars(make_bars(spark, [float(i % 7) for i in range(40)]), block_bars=4))
    overwrite_series(features, f"{tmp_path}/features")
    assert len(list(Path(f"{tmp_path}/features").rglob("*.parquet"))) == 1
    stored = spark.read.schema(features.schema).parquet(f"{tmp_path}/features")
    assert_frames_match(collect(stored), collect(features), key=["timestamp"])
