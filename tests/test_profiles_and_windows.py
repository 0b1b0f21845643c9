import pytest
from pyspark.sql import functions as F

from marketlane.operators import profile, sequences, tiles
from marketlane.operators.series import series_bars
from tests.test_rolling import make_bars


def long_of(spark, values):
    df = spark.createDataFrame([("g", float(v) if v is not None else None) for v in values],
                               "g string, value double")
    return df


def test_box_summary_and_fences(spark):
    long = long_of(spark, [1, 2, 3, 4, 7, None, float("nan")]).withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    r = profile.box_summary(long, ["g"]).first()
    assert (r.min, r.p05, r.p25, r.p50, r.p75, r.p95, r.max) == (1.0, 1.2, 2.0, 3.0, 4.0, 6.4, 7.0)
    assert r.lower_whisker == pytest.approx(-1.0) and r.upper_whisker == pytest.approx(7.0)
    out = profile.outliers(profile.with_fences(long, ["g"])).collect()
    assert [o.value for o in out] == [7.0]


def test_zero_iqr_flags_every_value(spark):
    long = long_of(spark, [5, 5, 5])
    assert profile.outliers(profile.with_fences(long, ["g"])).count() == 3
    assert profile.outliers(profile.with_fences(long, ["g"]), inclusive=False).count() == 0


def test_describe_interpolates_quartiles(spark):
    r = profile.describe(long_of(spark, [1, 2, 3, 4]), ["g"]).first()
    assert r.p25 == pytest.approx(1.75) and r.std == pytest.approx(1.2909944)


def test_top_and_distinct_categories_break_ties_by_value(spark):
    rows = [(f"v{i:02d}",) for i in range(12) for _ in range(2)] + [("v11",)]
    counts = profile.category_counts(spark.createDataFrame(rows, "x string"), ["x"])
    top = profile.top_categories(counts, 10).orderBy("rank").collect()
    assert [t.value for t in top] == ["v11"] + [f"v{i:02d}" for i in range(9)]
    d = profile.distinct_categories(counts).first()
    assert d.n_distinct == 12 and d.n_capped == 10 and d.distinct_values[0] == "v00"


@pytest.mark.parametrize("n,want", [(1, None), (2, 2), (3, 2), (4, 2), (5, 3), (6, 4), (7, 4), (8, 4)])
def test_tile_median(spark, n, want):
    sb = series_bars(make_bars(spark, [float(i) for i in range(n, 0, -1)]))
    r = tiles.tile_median(sb).first()
    assert r.n == n and r.tile_median == want


def test_quartile_sizes(spark):
    sb = series_bars(make_bars(spark, [float(i) for i in range(6)]))
    got = [r.quartile for r in tiles.price_quartiles(sb).orderBy("c").collect()]
    assert got == [1, 1, 2, 2, 3, 4]


@pytest.mark.parametrize("n,length,hop,want", [
    (11, 4, 3, [[0, 1, 2, 3], [3, 4, 5, 6], [6, 7, 8, 9], [9, 10, 10, 10]]),
    (10, 10, 1, [list(range(10))]),
    (9, 10, 1, []),
    (9, 10, 3, [[0, 1, 2, 3, 4, 5, 6, 7, 8, 8]]),
    (7, 10, 3, []),
    (10, 2, 5, [[0, 1], [5, 6]]),
])
def test_sequence_windows(spark, n, length, hop, want):
    sb = series_bars(make_bars(spark, [float(i) for i in range(n)]), block_bars=3)
    out = sequences.forward_windows(sb, F.col("c"), length, hop).orderBy("window_id").collect()
    assert [[int(x) for x in r.window] for r in out] == want


def test_sequence_windows_keep_null_slots(spark):
    sb = series_bars(make_bars(spark, [0.0, None, 2.0, 3.0]))
    out = sequences.forward_windows(sb, F.col("c"), 4, 1).first()
    assert out.window == [0.0, None, 2.0, 3.0]


def test_standard_scale_population_deviation(spark):
    sb = series_bars(make_bars(spark, [1.0, 2.0, 3.0, 4.0]))
    out = sequences.apply_scaler(sb, sequences.fit_scaler(sb)).orderBy("t").collect()
    assert [r.scaled[3] for r in out] == pytest.approx([-1.341641, -0.447214, 0.447214, 1.341641], abs=1e-6)
    assert all(r.scaled[0] == 0.0 for r in out)


def test_batches(spark):
    sizes = spark.createDataFrame([("X", 1, "day", 9 + 130), ("Y", 1, "day", 5)],
                                  "symbol string, multiplier int, timespan string, _n bigint")
    got = [(r.batch_id, r.windows, r.first_window, r.last_window)
           for r in sequences.batches(sizes).orderBy("symbol", "batch_id").collect()]
    assert got == [(0, 64, 0, 63), (1, 64, 64, 127), (2, 2, 128, 129)]
