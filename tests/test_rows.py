"""Rows of catalog, request and series jobs against plain Python over the same tables."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketlane.plans import bars, catalog, ingest, ticks
from marketlane.schemas import SERIES_KEYS, SIGNALS


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def parsed(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def rows_by(df, *keys):
    rows = df.collect()
    found = {tuple(r[k] for k in keys): tuple(v for c, v in r.asDict().items() if c not in keys) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def listings(sf001):
    """Usable works listings of each author, in the order of their arrival."""
    found = defaultdict(list)
    for page in sorted(table(sf001, "work_pages"), key=lambda p: (p["received_at"], p["page_id"])):
        body = parsed(page["body"]) if page["http_status"] == 200 else None
        found[page["author_key"]] += [(page["page_offset"], body)] if body is not None else []
    return found


def test_work_counts_and_missing_pages(spark, sf001, listings):
    sizes = {a: ([b["size"] for _, b in pages if "size" in b] or [None])[-1] for a, pages in listings.items()}
    assert rows_by(catalog.author_work_sizes(spark, sf001), "author_key") == {(a,): (s, s is None) for a, s in sizes.items()}
    missing = {(a, k): (s,) for a, s in sizes.items() if s is not None
               for k in range(0, s - s % 50 + 1, 50) if k not in {o for o, _ in listings[a]}}
    assert rows_by(catalog.missing_work_pages(spark, sf001), "author_key", "page_offset") == missing
    works = {a: len({e["key"] for _, b in pages for e in b.get("entries", [])}) for a, pages in listings.items()}
    assert rows_by(catalog.work_completeness(spark, sf001), "author_key") == {
        (a,): (sizes[a], works[a], len({o for o, _ in pages}), works[a] == sizes[a]) for a, pages in listings.items() if pages}


def test_most_frequent_subjects(spark, sf001, listings):
    subjects = {(a, e["key"]): e.get("subjects") or [] for a, pages in listings.items() for _, b in pages for e in b.get("entries", [])}
    counts = Counter(s for found in subjects.values() for s in set(found) - {None})
    top = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10]
    assert rows_by(catalog.subject_top_categories(spark, sf001), "rank") == {
        (i,): (s, n, min(10, len(counts))) for i, (s, n) in enumerate(top, 1)}


def test_one_row_for_each_author(spark, sf001):
    hits = defaultdict(list)
    for hit in sorted(table(sf001, "author_hits"), key=lambda h: (h["received_at"], h["hit_id"])):
        doc = parsed(hit["doc"])
        if doc and doc.get("key") is not None:
            hits[doc["key"]].append((doc, hit))
    assert rows_by(catalog.distinct_authors(spark, sf001), "author_id") == {
        (key,): (found[-1][0].get("name"), found[-1][0].get("work_count", 0), len(found), len({h["query_id"] for _, h in found}),
                 min(h["hit_rank"] for _, h in found)) for key, found in hits.items()}


def test_requests_and_first_replies(spark, sf001):
    replies = defaultdict(list)
    for page in sorted(table(sf001, "bar_pages"), key=lambda p: (p["page_no"], p["page_id"])):
        replies[page["request_id"]].append((page, parsed(page["body"]) if page["http_status"] == 200 else None))
    outcomes, first = {}, {}
    for r in table(sf001, "bar_requests"):
        pages = replies[r["request_id"]]
        bars_of = {p["page_no"]: len(b.get("results") or []) for p, b in pages if b is not None}
        count, states = sum(bars_of.values()), [p["http_status"] for p, _ in pages]
        bad = any(p["http_status"] == 200 and b is None for p, b in pages)
        outcomes[r["request_id"],] = (len(pages), states.count(429), count,
                                      "unauthorized" if 401 in states else "malformed" if bad else "ok" if count else "empty")
        if not r["ticker"].startswith("C:") and (r["multiplier"], r["timespan"]) == (1, "day"):
            found = next((b["results"] for _, b in pages if b and b.get("results") is not None), [])
            first |= {(r["request_id"], i): (r["ticker"], *[bar.get(c) for c in ("v", "vw", "o", "c", "h", "l", "t", "n")])
                      for i, bar in enumerate(found)}
    assert rows_by(ingest.request_outcomes(spark, sf001), "request_id") == outcomes
    assert rows_by(ingest.stock_bar_scan(spark, sf001), "request_id", "row_index") == first


def test_request_urls(spark, tmp_path):
    rows = [(1, "C:AAABBB", 4, "hour", "january 1 2023", " 2024/3/5 "), (2, "ORBIX", 1, "day", "february 30 2024", "2024-01-01"),
            (3, "ORBIX", 1, "day", "01/05/2024", None)]
    spark.createDataFrame(rows, "request_id long, ticker string, multiplier int, timespan string, start_text string, end_text string"
                          ).write.parquet(f"{tmp_path}/bar_requests.parquet")
    assert rows_by(ingest.bar_request_urls(spark, str(tmp_path), "http://x"), "request_id") == {
        (1,): ("2023-01-01", "2024-03-05", "http://x/v2/aggs/ticker/C:AAABBB/range/4/hour/2023-01-01/2024-03-05?adjusted=true&sort=asc"),
        (2,): (None, "2024-01-01", None), (3,): ("2024-01-05", None, None)}


@pytest.fixture(scope="module")
def series(sf001):
    """Each series' bars by time, the latest load of each."""
    found = defaultdict(dict)
    for b in sorted(table(sf001, "bars"), key=lambda b: (b["loaded_at"], b["load_id"], b["row_index"])):
        found[tuple(b[k] for k in SERIES_KEYS)][b["t"]] = [math.nan if b[c] is None else b[c] for c in SIGNALS]
    return {key: dict(sorted(bars.items())) for key, bars in found.items()}


def test_signals_as_one_long_series(spark, sf001, series):
    names = ["volume", "volume_weighted", "opening_price", "closing_price", "highest_price", "lowest_price"]
    got = rows_by(bars.signal_series(spark, sf001).selectExpr(*SERIES_KEYS, "unix_millis(time) as t", "signal", "value"), *SERIES_KEYS, "t", "signal")
    assert got == {(*key, t, n): (None if math.isnan(v) else v,)
                   for key, rows in series.items() for t, row in rows.items() for n, v in zip(names, row)}


def test_windows_never_cross_the_split(spark, sf001, series):
    got = rows_by(bars.split_then_scale(spark, sf001), *SERIES_KEYS, "window_id")
    count = 0
    for key, rows in series.items():
        x = np.array(list(rows.values()))
        split = math.floor(0.8 * len(x))
        if split:
            mean, deviation = np.nanmean(x[:split], 0), np.nanstd(x[:split], 0)
            x = np.where(deviation == 0, x * 0, (x - mean) / np.where(deviation == 0, 1, deviation))
        for i in [*range(split - 9), *range(split, len(x) - 9)]:
            part, inputs, targets = got[*key, i]
            assert part == ("train" if i < split else "test") and len(inputs) == 6
            np.testing.assert_allclose(np.array([*inputs, *targets], float), x[i:i + 10], rtol=1e-6, atol=1e-9)
            count += 1
    assert count == len(got) > 0


def test_approximate_quantiles_are_near_in_rank(spark, sf001):
    prices = defaultdict(list)
    for tick in {t["tick_id"]: t for t in table(sf001, "ticks")}.values():
        if tick["price"] is not None:
            prices[tick["symbol"], tick["event_time"].date()].append(tick["price"])
    got = rows_by(ticks.approx_tick_quantiles(spark, sf001), "symbol", "day")
    assert set(got) == set(prices)
    for key, (n, *found) in got.items():
        own = np.sort(prices[key])
        assert n == len(own)
        for q, value in zip((0.05, 0.5, 0.95), found):
            low, high = np.searchsorted(own, value) + 1, np.searchsorted(own, value, "right")
            assert low <= high and low - 0.01 * n <= math.ceil(q * n) <= high + 0.01 * n
