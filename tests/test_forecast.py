"""Training and forecasts: one model whatever the cluster, better than repeating the last bar."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlane.operators import lstm
from marketlane.plans import model

WINDOWS = ("symbol string, multiplier int, timespan string, window_id long, "
           "inputs array<array<double>>, targets array<array<double>>")


def made_windows(spark, series):
    """Noisy walks that tend back to 0, cut into windows."""
    rng, rows = np.random.default_rng(1), []
    for name, size in series.items():
        walk = np.zeros((size + 9, 6))
        for i in range(1, len(walk)):
            walk[i] = 0.8 * walk[i - 1] + rng.normal(size=6)
        rows += [(name, 1, "day", i, walk[i:i + 6].tolist(), walk[i + 6:i + 10].tolist()) for i in range(size)]
    return spark.createDataFrame(rows, WINDOWS), rows


def test_missing_values_take_the_nearest_earlier_one(spark):
    from marketlane.operators.series import carried_forward, series_bars
    from tests.test_rolling import make_bars
    closes = [None, 1.0, float("nan"), None, None, None, 2.0, None]
    for block in (1, 3, 100):
        out = carried_forward(series_bars(make_bars(spark, closes), block_bars=block), ["c", "v"])
        assert [r.c for r in out.orderBy("t").collect()] == [None, 1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 2.0]


def test_next_bars_lie_near_the_last_ones(spark, sf001):
    got = model.next_bar_forecasts(spark, sf001, epochs=1)
    series = spark.read.parquet(f"{sf001}/bars.parquet").groupBy("symbol", "multiplier", "timespan").agg(
        F.count_distinct("t").alias("n"), F.max("t").alias("last"), F.max_by("c", F.struct("t", "loaded_at", "load_id", "row_index")).alias("close"),
        F.avg(F.nanvl("c", F.lit(None))).alias("mean"), *[F.min(c).alias(f"{c}0") for c in "vohl"], *[F.max(c).alias(f"{c}1") for c in "vohl"]).collect()
    want = {tuple(r[:3]): r for r in series if r["n"] >= 6}
    rows = got.collect()
    assert {tuple(r[:3]) for r in rows} == set(want) and len(rows) == 4 * len(want)
    near = far = 0
    for r in rows:
        s = want[tuple(r[:3])]
        assert r["last_t"] == s["last"]
        for c in "vohl":
            reach = s[f"{c}1"] - s[f"{c}0"]
            assert s[f"{c}0"] - reach <= r[c] <= s[f"{c}1"] + reach
        if s["close"] is not None and s["close"] == s["close"]:
            near, far = near + (r["c"] - s["close"]) ** 2, far + (s["mean"] - s["close"]) ** 2
    assert near < far


def test_single_precision_gradients_lie_near_double_ones():
    rng = np.random.default_rng(3)
    params, x, y = lstm.init_params(zero_head=False), rng.normal(size=(20, 6, 6)), rng.normal(size=(20, 4, 6))
    forced = [True, False, True]
    loss, want = lstm.loss_and_grads(params, x, y, forced)
    single = {n: v.astype(np.float32) for n, v in params.items()}
    got_loss, got = lstm.loss_and_grads(single, x.astype(np.float32), y.astype(np.float32), forced)
    assert got_loss == pytest.approx(loss, rel=1e-5)
    for n, v in want.items():
        assert got[n].dtype == np.float32 and got[n].shape == v.shape
        assert np.allclose(got[n], v, atol=1e-6)
