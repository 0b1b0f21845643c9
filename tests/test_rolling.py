import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlane.operators import rolling
from marketlane.operators.ordering import number_rows
from marketlane.operators.sequences import forward_windows
from marketlane.operators.series import framed, series_bars
from marketlane.plans import features
from marketlane.schemas import SERIES_KEYS
from marketlane.sources import tables
from tests.helpers import assert_frames_match, collect, duck

BAR_SCHEMA = ("load_id bigint, row_index bigint, symbol string, multiplier int, timespan string, "
              "v double, vw double, o double, c double, h double, l double, t bigint, n bigint, "
              "loaded_at timestamp")


def make_bars(spark, closes, symbol="X", load_id=1, t0=0, step=86_400_000):
    import datetime
    rows = [(load_id, i, symbol, 1, "day", 1.0, 1.0, 1.0, c, 1.0, 1.0, t0 + i * step, 1,
             datetime.datetime(2024, 1, 1)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def stats_of(spark, closes):
    out = rolling.rolling_close_stats(series_bars(make_bars(spark, closes)))
    return [r.asDict() for r in out.orderBy("t").collect()]


def test_known_rolling_answers(spark):
    got = stats_of(spark, [1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0])
    want = [
        (1, 1, 1, 0, 1, None, None, None),
        (2, 1, 1.5, 1, 1.5, 0.707107, 0, -2),
        (4, 1, 2.333333, 3, 2, 1.527525, 0.381802, -1.5),
        (8, 1, 3.75, 7, 3, 3.095696, 0.656808, -1.098979),
        (16, 1, 6.2, 15, 4, 6.099180, 0.889048, -0.674059),
        (32, 1, 10.5, 31, 6, 11.861703, 1.095221, -0.214302),
        (64, 2, 21, 62, 12, 23.723406, 1.095221, -0.214302),
    ]
    for row, exp in zip(got, want):
        vals = [row[n] for n in rolling.ROLLING_NAMES]
        for g, w in zip(vals, exp):
            if w is None:
                assert g is None
            else:
                assert g == pytest.approx(w, abs=1e-6)


def test_constant_closes_have_zero_deviation_and_no_shape(spark):
    last = stats_of(spark, [5.0] * 6)[-1]
    assert last["moving_std_close"] == 0
    assert last["moving_skew_close"] is None and last["moving_kurt_close"] is None


def test_null_and_nan_closes_are_skipped_but_keep_their_slot(spark):
    got = stats_of(spark, [1.0, None, float("nan"), 3.0, 5.0, 7.0, 9.0, 11.0])
    assert got[1]["moving_max_close"] == 1.0
    # frame of the last bar: 3, 5, 7, 9, 11 plus the NaN slot
    assert got[-1]["moving_avg_close"] == pytest.approx(7.0)
    assert got[-1]["moving_median_close"] == pytest.approx(7.0)
    assert got[-2]["moving_avg_close"] == pytest.approx(6.0)


def test_latest_load_wins(spark):
    a = make_bars(spark, [1.0, 2.0, 3.0], load_id=1)
    b = make_bars(spark, [9.0, 9.0], load_id=2, t0=86_400_000).withColumn(
        "loaded_at", F.to_timestamp(F.lit("2024-02-01")))
    got = [r.c for r in series_bars(a.unionByName(b)).orderBy("t").collect()]
    assert got == [1.0, 9.0, 9.0]


def _series01(spark, root, block_bars):
    return series_bars(tables.bars(spark, root), block_bars=block_bars)


@pytest.mark.parametrize("block_bars", [7, 64])
def test_blocked_windows_equal_whole_series_windows(spark, sf001, block_bars):
    sb = _series01(spark, sf001, block_bars)
    a = collect(rolling.rolling_close_stats(sb, blocked=True))
    b = collect(rolling.rolling_close_stats(sb, blocked=False))
    assert_frames_match(a, b, key=["symbol", "multiplier", "timespan", "t"])
    d1 = collect(rolling.close_differences(sb, blocked=True))
    d2 = collect(rolling.close_differences(sb, blocked=False))
    assert_frames_match(d1, d2, key=["symbol", "multiplier", "timespan", "t"])


def test_blocked_positions_and_forward_windows(spark, sf001):
    sb = _series01(spark, sf001, 5)
    got = collect(number_rows(sb).select("symbol", "multiplier", "timespan", "t", "rn"))
    want = collect(framed(sb, lambda df, w: df, with_pos=True, blocked=False)
                   .select("symbol", "multiplier", "timespan", "t", (F.col("_pos") + 1).alias("rn")))
    assert_frames_match(got, want, key=["symbol", "multiplier", "timespan", "t"])
    w = forward_windows(sb, F.col("c"), 10, 3)
    n = sb.count()
    assert w.count() > 0
    assert w.where(F.size("window") != 10).count() == 0
    assert w.count() <= n


def test_rolling_features_match_reference_sql(spark, sf001):
    got = collect(features.rolling_features(spark, sf001))
    want = duck(sf001, features.ROLLING_FEATURES_SQL)
    assert_frames_match(got, want, key=["symbol", "multiplier", "timespan", "timestamp"])


def test_entropy_of_equal_volumes_is_log_of_count(spark):
    df = series_bars(make_bars(spark, [1.0] * 8))
    out = rolling.volume_entropy(df).orderBy("t").collect()
    assert out[0].entropy == pytest.approx(0.0)
    assert out[-1].entropy == pytest.approx(math.log(6))


@pytest.mark.parametrize("block_bars", [2, 7, 64, 5000])
@pytest.mark.parametrize("before, after", [(4, 3), (1, 6), (5, 0), (0, 2)])
def test_frames_that_look_both_ways(spark, sf0001, block_bars, before, after):
    def compute(df, w):
        return df.withColumn("seen", F.array(
            F.lag("t", before).over(w), F.lead("t", after).over(w), F.sum("n").over(w.rowsBetween(-before, after))))

    sb = _series01(spark, sf0001, block_bars).where("symbol is not null").select(*SERIES_KEYS, "t", "n", "_block")
    blocked, whole = (collect(framed(sb, compute, before=before, after=after, with_pos=True, blocked=b)
                              .select(*SERIES_KEYS, "t", "_pos", "seen")) for b in (True, False))
    assert_frames_match(blocked, whole, key=[*SERIES_KEYS, "t"])


def test_persistence_error_equals_plain_windows(spark, sf001):
    from marketlane.plans.bars import persistence_forecast_mse
    rows = series_bars(tables.bars(spark, sf001)).select(*SERIES_KEYS, "t", "v", "vw", "o", "c", "h", "l").toPandas()
    want = {}
    for key, series in rows.sort_values("t").groupby(SERIES_KEYS):
        x = series[["v", "vw", "o", "c", "h", "l"]].to_numpy(float)
        x = (x - np.nanmean(x, 0)) / np.nanstd(x, 0)
        errors = np.array([(x[i + 6:i + 10] - x[i + 5]) ** 2 for i in range(len(x) - 9)])
        if len(errors):
            want[key] = len(errors), int((~np.isnan(errors)).sum()), np.nanmean(errors)
    got = persistence_forecast_mse(spark, sf001).collect()
    assert {tuple(r[:3]) for r in got} == set(want)
    for r in got:
        assert (r.windows, r.cells) == want[tuple(r[:3])][:2]
        assert r.mse == pytest.approx(want[tuple(r[:3])][2], rel=1e-9)


def test_time_spans_that_reach_both_ways(spark, sf0001):
    bars = _series01(spark, sf0001, 64)
    day = 86_400_000
    got = rolling.time_span_close_stats(bars, 2 * day, block_spans=3, ahead_ms=day).select(*SERIES_KEYS, "t", "frame_rows").collect()
    times = {}
    for r in got:
        times.setdefault(tuple(r[:3]), []).append(r.t)
    assert len(got) == bars.count()
    for r in got:
        assert r.frame_rows == sum(r.t - 2 * day < t <= r.t + day for t in times[tuple(r[:3])])
