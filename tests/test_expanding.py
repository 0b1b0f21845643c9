"""Statistics from the start of a series: long series in many blocks give what NumPy gives for the whole."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlane.operators.expanding import expanding_median, expanding_moments
from marketlane.operators.series import series_bars
from tests.test_rolling import make_bars


def drifting_closes(seed, size):
    """Closes that drift far from their start, with gaps, repeats and a long constant stretch."""
    rng = random.Random(seed)
    now, out = 100.0, []
    for i in range(size):
        now += rng.choice([0, 0, 1, -1, rng.gauss(0, 2)]) + i / size if not size // 3 < i < size // 2 else 0
        out.append(rng.choice([None, float("nan")]) if rng.random() < 0.1 or i < 3 else now)
    return out


def check(got, closes, names, wanted):
    for i, row in enumerate(got):
        frame = np.array([c for c in closes[:i + 1] if c is not None and c == c])
        for name, want in zip(names, wanted(frame)):
            assert row[name] == (None if want is None else pytest.approx(want, rel=1e-9, abs=1e-7)), (i, name)


def moments(x):
    if not len(x):
        return 0, *[None] * 7
    d, spread = x - x.mean(), np.ptp(x) > 0
    m2 = (d ** 2).mean()
    return (len(x), x.max(), x.min(), x.mean(), np.ptp(x), x.std(ddof=1) if len(x) > 1 else None,
            (d ** 3).mean() / m2 ** 1.5 if spread else None, (d ** 4).mean() / m2 ** 2 - 3 if spread else None)


@pytest.mark.parametrize("block_bars", [1, 7, 5000])
def test_moments(spark, block_bars):
    closes = drifting_closes(1, 300)
    out = expanding_moments(series_bars(make_bars(spark, closes), block_bars=block_bars))
    names = ["n_close", "max_close", "min_close", "avg_close", "range_close", "std_close", "skew_close", "kurt_close"]
    check(out.orderBy("t").collect(), closes, names, moments)


@pytest.mark.parametrize("block_bars, wide, range_rows", [(5, 1, 4), (7, 3, 50), (4, 2, 1), (5000, 16, 100)])
def test_median(spark, block_bars, wide, range_rows):
    series = {"X": drifting_closes(2, 300), "Y": drifting_closes(3, 40), "Z": [5.0] * 60}
    bars = [make_bars(spark, closes, symbol=name) for name, closes in series.items()]
    out = expanding_median(series_bars(bars[0].union(bars[1]).union(bars[2]), block_bars=block_bars), wide=wide, range_rows=range_rows)
    for name, closes in series.items():
        got = out.where(F.col("symbol") == name).orderBy("t").collect()
        assert len(got) == len(closes)
        check(got, closes, ["median_close"], lambda x: [float(np.median(x)) if len(x) else None])


def test_later_bars_change_nothing_before(spark):
    closes = drifting_closes(4, 60)
    short, long = (expanding_moments(series_bars(make_bars(spark, c), block_bars=8)).orderBy("t").collect() for c in (closes[:40], closes))
    assert [r[-8:] for r in long[:40]] == [r[-8:] for r in short]
