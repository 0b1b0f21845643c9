import datetime

import pytest
from pyspark.sql import functions as F

from marketlane.functions.naming import legacy_search_term, raw_file_name, ticker_slug, url_query_term
from marketlane.functions.stats import sorted_percentile
from marketlane.functions.timefmt import epoch_to_millis, epoch_to_seconds, normalize_date
from marketlane.operators.profile import time_grid
from marketlane.plans.catalog import expected_offsets
from marketlane.sources.catalog import count_field, unwrap_text


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize("text,want", [
    ("january 1 2023", datetime.date(2023, 1, 1)),
    ("2023-01-01", datetime.date(2023, 1, 1)),
    ("Jan 5 2024", datetime.date(2024, 1, 5)),
    ("01/05/2024", datetime.date(2024, 1, 5)),
    ("5 january 2024", datetime.date(2024, 1, 5)),
    ("March 3, 2024", datetime.date(2024, 3, 3)),
    ("  may 16 2024 ", datetime.date(2024, 5, 16)),
    ("2024/3/5", datetime.date(2024, 3, 5)),
    ("SEP 11 2024", datetime.date(2024, 9, 11)),
    ("february 30 2024", None),
    ("not a date", None),
    (None, None),
])
def test_normalize_date(spark, text, want):
    assert one(spark, normalize_date, text) == want


@pytest.mark.parametrize("ticker,slug", [
    ("C:EURJPY", "eur_jpy"), ("C:ABCDE", "ab_cd_e"), ("ABCDE", "abcde"), ("C:X", "x")])
def test_ticker_slug(spark, ticker, slug):
    assert one(spark, ticker_slug, ticker) == slug


def test_raw_file_name(spark):
    df = spark.createDataFrame([("C:ABCDEF", 4, "hour"), ("ORBIX", 1, "day")], "t string, m int, s string")
    got = [r.f for r in df.select(raw_file_name("t", "m", "s").alias("f")).collect()]
    assert got == ["abc_def_forex_4hour.csv", "orbix_stocks_1day.csv"]


def test_search_terms(spark):
    # invented names, made up for the test
    assert one(spark, legacy_search_term, " Ann  Lee") == "%Ann%%Lee"
    assert one(spark, url_query_term, "Zoë a~b*c+d") == "Zo%C3%AB%20a~b%2Ac%2Bd"


def test_epoch_conversions(spark):
    df = spark.createDataFrame([(1735534800999,)], "t bigint")
    r = df.select(epoch_to_seconds("t").alias("s"), epoch_to_millis("t").alias("m")).first()
    assert r.s == datetime.datetime(2024, 12, 30, 5, 0, 0)
    assert r.m == datetime.datetime(2024, 12, 30, 5, 0, 0, 999000)


def test_sorted_percentile(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0, 7.0],), ([],)], "a array<double>")
    rows = df.select(sorted_percentile(F.col("a"), 0.05).alias("p05"),
                     sorted_percentile(F.col("a"), 0.95).alias("p95")).collect()
    assert rows[0].p05 == pytest.approx(1.2) and rows[0].p95 == pytest.approx(6.4)
    assert rows[1].p05 is None


def test_time_grid(spark):
    df = spark.createDataFrame([(0, 1000, 3), (5, 5, 1)], "f bigint, l bigint, n bigint")
    rows = df.select(F.explode(time_grid(F.col("f"), F.col("l"), F.col("n"), every=1)).alias("p")).collect()
    us = [(r.p.grid_index, r.p.instant) for r in rows]
    assert [i for i, _ in us] == [0, 1, 2, 0]
    assert us[1][1] == datetime.datetime(1970, 1, 1, 0, 0, 0, 500000)


def test_unwrap_text_and_counts(spark):
    # made-up documents for the test
    docs = ['{"d": "a"}', '{"d": {"value": "b"}}', '{"d": {"type": "b"}}', '{"d": null}', '{}']
    df = spark.createDataFrame([(d,) for d in docs], "doc string").withColumn("j", F.parse_json("doc"))
    got = [r.u for r in df.select(unwrap_text(F.col("j"), "d").alias("u")).collect()]
    assert got == ["a", "b", None, None, None]
    counts = ['{"k": 3}', '{"k": null}', '{}']
    df = spark.createDataFrame([(d,) for d in counts], "doc string").withColumn("j", F.parse_json("doc"))
    assert [r.k for r in df.select(count_field(F.col("j"), "k", "bigint").alias("k")).collect()] == [3, None, 0]


def test_page_offsets(spark):
    df = spark.createDataFrame([(0,), (20,), (93,), (100,)], "s bigint")
    got = [r.o for r in df.select(expected_offsets(F.col("s")).alias("o")).collect()]
    assert got == [[0], [0], [0, 50], [0, 50, 100]]
