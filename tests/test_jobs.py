import datetime
import json
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlane.operators import lstm
from marketlane.operators import resample
from marketlane.operators.rolling import feature_table
from marketlane.operators.series import series_bars
from marketlane.plans import features, incremental, ingest, store
from marketlane.plans import ticks as tick_jobs
from marketlane.sources import replies
from marketlane.streaming import features as feature_stream
from marketlane.streaming import feed
from tests.helpers import assert_frames_match, collect

PAGE_SCHEMA = "page_id bigint, request_id bigint, page_no int, http_status int, received_at timestamp, body string"
T0 = datetime.datetime(2024, 1, 1)


def bar(t, c=1.0, **kw):
    b = {"v": 1.0, "vw": 1.0, "o": 1.0, "c": c, "h": 1.0, "l": 1.0, "t": t, "n": 1}
    b.update(kw)
    return b


def page(results=None, next_url=None):
    body = {"status": "OK"}
    if results is not None:
        body["results"] = results
    if next_url:
        body["next_url"] = next_url
    return json.dumps(body)


def test_replies_land_by_request(spark):
    # made-up replies covering paging, rate limits, refusals and a cut-off body
    rows = [
        (1, 10, 0, 200, T0, page([bar(1), bar(2)], "n")),
        (2, 10, 1, 429, T0, '{"status":"ERROR","error":"limit"}'),
        (3, 10, 2, 200, T0, page([bar(3, vw=None)], "n")),
        (4, 10, 2, 200, T0, page([bar(3, vw=None)], "n")),
        (5, 10, 3, 200, T0, page([])),
        (6, 11, 0, 401, T0, '{"status":"ERROR"}'),
        (7, 12, 0, 200, T0, '{"results": [{"t": 1'),
        (8, 13, 0, 200, T0, page()),
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    parsed = replies.parsed_replies(pages)
    status = {r.request_id: (r._unauth, r._malformed) for r in replies.request_status(parsed).collect()}
    assert status[11] == (1, 0) and status[12] == (0, 1) and status[10] == (0, 0)
    good = replies.unique_pages(parsed).where(F.col("request_id") == 10)
    got = sorted((r.row_index, r.t) for r in replies.number_request_bars(good).collect())
    assert got == [(0, 1), (1, 2), (2, 3)]
    flat = replies.flatten_pages(parsed.where(F.col("_ok") & F.col("_results").isNotNull()))
    assert flat.where(F.col("t") == 3).count() == 2
    assert flat.where(F.col("vw").isNull()).count() == 2


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    params = lstm.init_params(features=3, hidden=4, seed=2, zero_head=False)
    x, y = rng.normal(size=(5, 6, 3)), rng.normal(size=(5, 4, 3))
    forced = [True, False, True]
    _, g = lstm.loss_and_grads(params, x, y, forced)
    eps = 1e-6
    for name in lstm.PARAM_NAMES:
        idx = tuple(rng.integers(0, s) for s in params[name].shape)
        p1 = {k: v.copy() for k, v in params.items()}
        p2 = {k: v.copy() for k, v in params.items()}
        p1[name][idx] += eps
        p2[name][idx] -= eps
        num = (lstm.loss_and_grads(p1, x, y, forced)[0] - lstm.loss_and_grads(p2, x, y, forced)[0]) / (2 * eps)
        assert g[name][idx] == pytest.approx(num, rel=1e-4, abs=1e-8)


def test_feature_store_replaces_only_present_series(spark, sf001):
    path = tempfile.mkdtemp(prefix="marketlane-test-")
    feats = features.rolling_features(spark, sf001)
    first = store.write_feature_store(feats, path)
    n = first.count()
    again = store.write_feature_store(feats, path)
    assert again.count() == n
    one = feats.where(F.col("symbol") == feats.first().symbol)
    trimmed = one.where(F.col("timestamp") > one.agg(F.min("timestamp")).first()[0])
    after = store.write_feature_store(trimmed, path)
    assert after.count() == n - 1


def test_warehouse_upsert_equals_batch_features(spark, sf001):
    loc = tempfile.mkdtemp(prefix="marketlane-test-")
    got = store.warehouse_upsert(spark, sf001, table="test_upsert", location=loc)
    want = features.rolling_features(spark, sf001).select(*store.TABLE_COLUMNS)
    assert_frames_match(collect(got), collect(want), key=["symbol", "multiplier", "timespan", "timestamp"])
    bars = spark.read.parquet(f"{sf001}/bars.parquet")
    store.merge_loads(spark, bars, "test_upsert", f"{loc}/series_bars")
    assert spark.table("test_upsert").count() == want.count()


def _as_part_files(spark, root, table, folder):
    """The table as Spark writes it: a folder of several part files."""
    spark.read.parquet(f"{root}/{table}.parquet").repartition(5).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_incremental_features_of_part_files_survive_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="marketlane-test-")
    root = _as_part_files(spark, sf001, "bars", f"{work}/tables")
    bars = spark.read.parquet(f"{root}/bars.parquet")
    parts = feed.ordered_parts(bars, ["loaded_at", "load_id"], f"{work}/parts")
    spans = [p.agg(F.min("loaded_at"), F.max("loaded_at")).first() for p in parts]
    assert len(parts) > 1 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    assert sum(p.select("load_id").distinct().count() for p in parts) == bars.select("load_id").distinct().count()

    seen = None
    for part in parts:  # the stream stops after each part and starts again
        feed.append_to_feed(part, f"{work}/feed")
        feature_stream.start(spark, f"{work}/feed", bars.schema, f"{work}/store", f"{work}/ckpt").awaitTermination()
        seen = part if seen is None else seen.unionByName(part)
        want = feature_table(series_bars(seen)).select(*feature_stream.FEATURE_COLUMNS)
        assert_frames_match(collect(feature_stream.current_features(spark, f"{work}/store")), collect(want),
                            key=["symbol", "multiplier", "timespan", "timestamp"])
    assert_frames_match(collect(incremental.incremental_features(spark, root)), collect(want),
                        key=["symbol", "multiplier", "timespan", "timestamp"])


def test_streaming_bars_are_written_once_and_equal_batch_bars(spark, sf0001):
    work = tempfile.mkdtemp(prefix="marketlane-test-")
    root = _as_part_files(spark, sf0001, "ticks", f"{work}/tables")
    ticks = spark.read.parquet(f"{root}/ticks.parquet")
    on_time = ticks.where(resample.delay_seconds(ticks) <= resample.LATE_AFTER_SECONDS)
    got = collect(tick_jobs.streaming_bars(spark, root, work_dir=f"{work}/run"))
    assert_frames_match(got, collect(resample.tick_bars(on_time)), key=["symbol", "t"])
    late = spark.read.parquet(f"{work}/run/store/late").count()
    assert late == ticks.count() - on_time.count()


def test_bar_csv_round_trip_is_lossless(spark, sf0001):
    path = tempfile.mkdtemp(prefix="marketlane-test-")
    got = collect(ingest.bar_csv_roundtrip(spark, sf0001, path=f"{path}/csv"))
    cols = ["load_id", "row_index", "symbol", "multiplier", "timespan", "v", "vw", "o", "c", "h", "l", "t", "n"]
    want = collect(spark.read.parquet(f"{sf0001}/bars.parquet").select(*cols))
    assert_frames_match(got, want, rel=0, abs_=0)


def test_relanding_a_series_leaves_none_of_its_old_requests(spark, tmp_path):
    schema = ("request_id long, ticker string, multiplier int, timespan string, row_index long, v double, vw double, o double, "
              "c double, h double, l double, t long, n long")

    def rows(request, ticker, n):
        return [(request, ticker, 1, "day", i, 1.0, None, 1.5, 0.1 + i, 2.0, 1.0, i, None) for i in range(n)]

    ingest.land_raw(spark.createDataFrame(rows(1, "C:AAABBB", 30) + rows(2, "C:AAABBB", 20) + rows(3, "XYZQW", 5), schema), f"{tmp_path}/raw")
    landed = ingest.land_raw(spark.createDataFrame(rows(4, "C:AAABBB", 10), schema), f"{tmp_path}/raw")
    assert sorted((r.request_id, r.row_index, r.c, r.vw) for r in landed.collect()) == sorted(
        [(4, i, 0.1 + i, None) for i in range(10)] + [(3, i, 0.1 + i, None) for i in range(5)])
    first = next((tmp_path / "raw").rglob("*.csv")).read_text().splitlines()
    assert first[0].startswith('"",v,vw') or first[0].startswith(",v,vw")


def test_landing_job_writes_files_and_quarantine(spark, sf0001, tmp_path):
    got = ingest.land_bar_pages(spark, sf0001, f"{tmp_path}/raw")
    want, quarantined = ingest.landed_bars(spark, sf0001)
    assert_frames_match(collect(got), collect(want), key=["request_id", "row_index"])
    assert spark.read.parquet(f"{tmp_path}/raw-quarantine").count() == quarantined.count()


def test_catalog_exports_read_back(spark, sf0001, tmp_path):
    from marketlane.plans import catalog
    for job, name in ((catalog.catalog_authors, "authors"), (catalog.catalog_works, "works")):
        rows = job(spark, sf0001, f"{tmp_path}/{name}")
        text = [f.name for f in rows.schema.fields if f.dataType.typeName() == "string"]
        back = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
                .csv(f"{tmp_path}/{name}/{name}-csv").select(*text))
        assert rows.count() > 0
        assert sorted(map(str, back.collect())) == sorted(map(str, rows.select(*text).collect()))


def test_texts_with_quotes_and_line_breaks_survive_csv(spark, tmp_path):
    from marketlane.plans.catalog import write_csv
    texts = ['say "no"', "two\nlines", 'a, "b"\n\\ c', "“curly”", None]
    write_csv(spark.createDataFrame([(i, t, ["x", t]) for i, t in enumerate(texts)], "i long, t string, l array<string>"), f"{tmp_path}/c")
    back = spark.read.schema("i long, t string, l string").option("header", True).option("multiLine", True).option("escape", '"').csv(f"{tmp_path}/c")
    found = {r.i: (r.t, json.loads(r.l)) for r in back.collect()}
    assert found == {i: (t, ["x", t]) for i, t in enumerate(texts)}


def test_features_of_one_bar_file(spark, tmp_path):
    lines = [f"{i},1.0,1.0,1.0,{i + 1}.0,2.0,0.5,{i * 60000},3" for i in range(8)] + ["8,1.0,,1.0,50.0,2.0,0.5,420000,"]
    (tmp_path / "bars.csv").write_text("\n".join([",v,vw,o,c,h,l,t,n", *lines]))
    rows = ingest.bar_file_features(spark, f"{tmp_path}/bars.csv", "C:AAABBB", 1, "minute").orderBy("timestamp").collect()
    assert [r.closing_price for r in rows] == [1, 2, 3, 4, 5, 6, 7, 50]
    assert (rows[6].moving_max_close, rows[6].moving_min_close, rows[7].moving_max_close) == (7, 2, 50)


def test_window_trace_can_join_its_lines(spark, sf001):
    from marketlane.plans.bars import window_feature_trace
    plain, joined = (window_feature_trace(spark, sf001, joined=j) for j in (False, True))
    more = joined.exceptAll(plain)
    windows = plain.select("symbol", "multiplier", "timespan", "window_id").distinct().count()
    assert windows > 0 and more.count() == windows
    assert more.where("step = 5 and is_target").count() == windows


def test_quality_report_counts_each_kind_of_dirt(spark):
    from marketlane.operators.audit import quality_report
    nan, early, late = float("nan"), T0, T0 + datetime.timedelta(days=1)

    def row(load, index, t, c, v=1.0, at=early, symbol="A"):
        return (load, index, symbol, 1, "day", v, 1.0, 1.0, c, 1.0, 1.0, t, 1, at)
    rows = [row(1, 0, 0, 5.0), row(1, 0, 0, 5.0), row(1, 1, 1, nan), row(1, 2, 2, 7.0), row(1, 3, 3, 8.0, 0.0),
            row(2, 0, 1, nan, at=late), row(2, 1, 2, 7.5, at=late), row(2, 2, 3, None, 2.0, at=late), row(3, 0, 0, 1.0, 0.0, symbol="B")]
    bars = spark.createDataFrame(rows, "load_id long, row_index long, symbol string, multiplier int, timespan string, v double, "
                                       "vw double, o double, c double, h double, l double, t long, n long, loaded_at timestamp")
    found = {r.symbol: tuple(r[3:]) for r in quality_report(bars).collect()}
    assert found == {"A": (8, 1, 2, 4, 2, 2, 0), "B": (1, 0, 1, 1, 0, 0, 1)}


def test_close_jumps_at_or_beyond_the_fences(spark, sf001):
    from marketlane.plans.bars import close_jump_outliers
    series = series_bars(spark.read.parquet(f"{sf001}/bars.parquet")).select("symbol", "multiplier", "timespan", "t", "c").toPandas()
    want = set()
    for key, s in series.sort_values("t").groupby(["symbol", "multiplier", "timespan"]):
        jump = s.c.diff().dropna()
        q1, q3 = jump.quantile([0.25, 0.75])
        far = jump[(jump <= q1 - 1.5 * (q3 - q1)) | (jump >= q3 + 1.5 * (q3 - q1))]
        want |= {(*key, int(t)) for t in s.t[far.index]}
    assert {tuple(r[:4]) for r in close_jump_outliers(spark, sf001).collect()} == want
