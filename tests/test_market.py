"""Market analysis jobs and their operators against plain Python."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from marketlane.operators import intervals
from marketlane.operators.asof import join_latest
from marketlane.operators.intervals import explode_slots, fewest_ranges
from marketlane.operators.series import series_bars
from marketlane.plans import ingest, market
from marketlane.sources import tables
from tests.helpers import assert_frames_match, collect


@pytest.mark.parametrize("block", [1, 10, 10_000])
def test_latest_earlier_row(spark, block):
    rng = random.Random(block)
    left = [(rng.choice("ab"), rng.randrange(-50, 200), i) for i in range(60)]
    right = sorted({(rng.choice("bc"), rng.randrange(-50, 200)) for _ in range(12)})
    out = join_latest(spark.createDataFrame(left, "k string, t long, id int"),
                      spark.createDataFrame([(*r, float(r[1])) for r in right], "k string, t long, v double"), ["k"], "t", block)
    got = {r["id"]: r["latest"] and r["latest"]["v"] for r in out.collect()}
    assert got == {i: max((float(u) for j, u in right if j == k and u <= t), default=None) for k, t, i in left}


def test_fewest_ranges_hold_the_same_days(spark):
    rng, start = random.Random(2), date(2024, 1, 1)
    rows = []
    for _ in range(60):
        first = start + timedelta(rng.randrange(120))
        rows.append((rng.choice("xyz"), first, first + timedelta(rng.randrange(-3, 12)), rng.random() < 0.5))
    rows += [("n", None, start, True), ("n", start, None, True)]
    days = {}
    for key, first, last, done in rows:
        for k in range((last - first).days + 1 if first and last else 0):
            day = first + timedelta(k)
            days[key, day] = days.get((key, day), False) or done
    got = fewest_ranges(spark.createDataFrame(rows, "k string, first date, last date, done boolean"), ["k"], "done").collect()
    listed = [((r["k"], r["first"] + timedelta(i)), r["done"]) for r in got for i in range((r["last"] - r["first"]).days + 1)]
    assert len(listed) == len(days) and dict(listed) == days
    for r in got:  # none could be joined with the next one
        assert days.get((r["k"], r["last"] + timedelta(1))) is not r["done"]


def test_long_spans_give_every_slot_once(spark, monkeypatch):
    monkeypatch.setattr(intervals, "SLOTS", 4)
    spans = spark.createDataFrame([(0, 90), (10, 10), (20, 10)], "a long, b long")
    got = explode_slots(spans, F.col("a"), F.col("b"), F.lit(10).cast("long"), "slot").collect()
    assert sorted((r["a"], r["slot"]) for r in got) == [(0, k * 10) for k in range(10)] + [(10, 10)]


def test_monthly_report_does_not_depend_on_blocks(spark, sf0001):
    small, large = (collect(market.monthly_report(series_bars(tables.bars(spark, sf0001), block_bars=b), b)) for b in (5, 5000))
    assert len(large)
    assert_frames_match(small, large, key=["symbol", "multiplier", "timespan", "month"])


def test_known_month(spark):
    from tests.test_rolling import make_bars
    day = 86_400_000
    bars = make_bars(spark, [10.0, 20.0, None, 5.0, 0.0, 15.0], t0=28 * day)  # from 29 January to 3 February 1970
    got = market.monthly_report(series_bars(bars)).orderBy("month").collect()
    assert [(r["month"], r["bars"], r["close"], r["max_fall"], r["month_return"]) for r in got] == [
        (date(1970, 1, 1), 2, 20.0, 0.0, None), (date(1970, 2, 1), 2, 15.0, 0.0, pytest.approx(-0.25))]


def test_later_daily_bars_change_no_row(spark, sf001, tmp_path):
    bars = tables.bars(spark, sf001)
    last = bars.where("timespan = 'day'").agg(F.percentile_approx("t", 0.5)).first()[0]
    bars.where((F.col("timespan") != "day") | (F.col("t") <= last)).write.parquet(f"{tmp_path}/bars.parquet")
    before = F.col("t") < last + 2 * 86_400_000
    some, everything = (collect(market.daily_context_features(spark, root).where(before)) for root in (str(tmp_path), sf001))
    assert_frames_match(some, everything, key=["symbol", "multiplier", "timespan", "t"])


def test_coverage_tells_fetched_days_from_others(spark, tmp_path):
    requests = [(1, "A", "2024-01-01", "2024-01-10"), (2, "A", "2024-01-05", "2024-01-20"), (3, "A", "2024-02-01", "2024-02-02"),
                (4, "B", "2024-01-01", "february 30 2024"), (5, "B", "2024-01-09", "2024-01-01"), (6, "B", "2024-03-01", "march 1 2024")]
    pages = [(1, 1, 200, "{}"), (2, 2, 200, '{"results": ['), (3, 3, 200, "{}"), (4, 3, 401, "{}"), (5, 6, 429, "{}"), (6, 6, 200, "{}")]
    (spark.createDataFrame([(i, t, 1, "day", a, b) for i, t, a, b in requests],
                           "request_id long, ticker string, multiplier int, timespan string, start_text string, end_text string")
     .write.parquet(f"{tmp_path}/bar_requests.parquet"))
    (spark.createDataFrame([(p, r, 0, status, body) for p, r, status, body in pages],
                           "page_id long, request_id long, page_no int, http_status int, body string")
     .write.parquet(f"{tmp_path}/bar_pages.parquet"))
    got = sorted((r["ticker"], str(r["start_date"]), str(r["end_date"]), r["days"], r["fetched"])
                 for r in ingest.fetch_coverage(spark, str(tmp_path)).collect())
    assert got == [("A", "2024-01-01", "2024-01-10", 10, True), ("A", "2024-01-11", "2024-01-20", 10, False),
                   ("A", "2024-02-01", "2024-02-02", 2, False), ("B", "2024-03-01", "2024-03-01", 1, True)]


def test_slots_are_bits_of_their_group(spark):
    from marketlane.operators.intervals import slot_bits
    spans = [(0, 0), (0, 63), (-5, 2), (60, 200), (63, 63), (7, 9)]
    columns = [F.col(c) * 60_000 for c in ("first", "last")]
    got = spark.createDataFrame(spans, "first long, last long").select(
        "first", "last", slot_bits(*columns, F.lit(0), F.lit(60_000)).alias("bits")).collect()
    assert {(r[0], r[1]): r[2] % 2 ** 64 for r in got} == {
        (a, b): sum(2 ** i for i in range(64) if a <= i <= b) for a, b in spans}
