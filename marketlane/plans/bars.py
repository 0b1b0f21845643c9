"""Jobs over landed bar files: views, ordering, profiles, tiles, windows and audits.

Every job starts from ``series_bars``: one bar per series and time, the
latest load winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions.timefmt import epoch_to_millis, epoch_to_seconds
from marketlane.operators import audit, ordering, profile, sequences, tiles
from marketlane.operators.rolling import close_differences
from marketlane.operators.series import bar_block, framed, nan_to_null, series_bars
from marketlane.schemas import LONG_NAMES, SERIES_KEYS, SIGNALS
from marketlane.sources import tables

BAR_VALUES = ["v", "vw", "o", "c", "h", "l", "n"]


def _series(spark: SparkSession, root: str) -> DataFrame:
    return series_bars(tables.bars(spark, root))


def compact_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row in the seven-column compact form, without the weighted price."""
    b = tables.bars(spark, root)
    return b.select("load_id", "row_index", *SERIES_KEYS,
                    F.col("v").alias("volume"), F.col("o").alias("open"), F.col("c").alias("close"),
                    F.col("h").alias("high"), F.col("l").alias("low"), F.col("t").alias("timestamp"),
                    F.col("n").alias("transactions"))


def bar_times(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct bar time as whole-second and millisecond timestamps."""
    t = tables.bars(spark, root).select("t").distinct()
    return t.select("t", epoch_to_seconds("t").alias("new_datetime"), epoch_to_millis("t").alias("datetime"))


def chronological_order(spark: SparkSession, root: str) -> DataFrame:
    """Each series' bars numbered from 1 by time."""
    out = ordering.number_rows(_series(spark, root))
    return out.select(*SERIES_KEYS, "t", "rn", "c")


def head_rows(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The first ``k`` bars of every series by time."""
    out = ordering.top_k(_series(spark, root), k, [F.col("t").asc()])
    return out.select(*SERIES_KEYS, "t", *BAR_VALUES)


def tail_rows(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most recent bars of every series."""
    out = ordering.top_k(_series(spark, root), k, [F.col("t").desc()])
    return out.select(*SERIES_KEYS, "t", *BAR_VALUES)


def time_extent(spark: SparkSession, root: str) -> DataFrame:
    """First and last bar time and bar count per series."""
    g = _series(spark, root).groupBy(*SERIES_KEYS).agg(
        F.min("t").alias("_f"), F.max("t").alias("_l"), F.count(F.lit(1)).alias("bars"))
    return g.select(*SERIES_KEYS, epoch_to_millis("_f").alias("first_time"),
                    epoch_to_millis("_l").alias("last_time"), "bars")


def signal_series(spark: SparkSession, root: str) -> DataFrame:
    """The six raw signals unpivoted into one long time series per signal."""
    sb = _series(spark, root).select(*SERIES_KEYS, "t", *[F.col(s).alias(LONG_NAMES[s]) for s in SIGNALS])
    long = profile.long_values(sb, [*SERIES_KEYS, "t"], [LONG_NAMES[s] for s in SIGNALS],
                               name="signal", value="value")
    return long.select(*SERIES_KEYS, epoch_to_millis("t").alias("time"), "signal", "value")


def time_grid(spark: SparkSession, root: str, every: int = 50) -> DataFrame:
    """Evenly spaced axis instants per series, every ``every``-th kept."""
    g = _series(spark, root).groupBy(*SERIES_KEYS).agg(
        F.min("t").alias("_f"), F.max("t").alias("_l"), F.count(F.lit(1)).alias("_n"))
    pts = g.select(*SERIES_KEYS, F.explode(profile.time_grid(F.col("_f"), F.col("_l"), F.col("_n"), every)).alias("p"))
    return pts.select(*SERIES_KEYS, F.col("p.grid_index").alias("grid_index"), F.col("p.instant").alias("instant"))


def _long_signals(spark: SparkSession, root: str, drop_missing: bool = False) -> DataFrame:
    return profile.long_values(_series(spark, root), [*SERIES_KEYS, "t"], SIGNALS, drop_missing=drop_missing)


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and interpolated quartiles per series and signal."""
    out = profile.describe(_long_signals(spark, root), [*SERIES_KEYS, "column_name"])
    return out.withColumn("count", F.col("count").cast("bigint"))


def box_summary(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers per series and signal."""
    return profile.box_summary(_long_signals(spark, root, True), [*SERIES_KEYS, "column_name"])


def attach_column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each bar value beside its series and signal quartiles and fences."""
    out = profile.with_fences(_long_signals(spark, root, True), [*SERIES_KEYS, "column_name"])
    return out.select(*SERIES_KEYS, "t", "column_name", "value", "q1", "q3", "lower", "upper")


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Bar values at or beyond their series and signal interquartile fences."""
    fenced = profile.with_fences(_long_signals(spark, root, True), [*SERIES_KEYS, "column_name"])
    return profile.outliers(fenced).select(*SERIES_KEYS, "t", "column_name", "value", "lower", "upper")


def close_jump_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Bar-to-bar close changes at or beyond their series' interquartile fences."""
    d = close_differences(_series(spark, root)).where(F.col("d1").isNotNull())
    fenced = profile.with_fences(d, list(SERIES_KEYS), value="d1")
    return profile.outliers(fenced, value="d1").select(*SERIES_KEYS, "t", "d1", "lower", "upper")


def price_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """The close tile (1 to 4) of every bar with a close."""
    return tiles.price_quartiles(_series(spark, root)).select(*SERIES_KEYS, "t", "c", "quartile")


def quartile_filter(spark: SparkSession, root: str) -> DataFrame:
    """The bars in each series' second close tile."""
    q = tiles.price_quartiles(_series(spark, root))
    return q.where(F.col("quartile") == 2).select(*SERIES_KEYS, "t", "c")


def ntile_median(spark: SparkSession, root: str) -> DataFrame:
    """The largest close of the second of four tiles per series."""
    return tiles.tile_median(_series(spark, root))


def load_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Bars that a later load landed with different values than the first load."""
    return audit.restatements(tables.bars(spark, root))


def series_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per series: repeats, reloads, restatements, missing closes and zero volumes."""
    return audit.quality_report(tables.bars(spark, root))


# ---- sequence windows -------------------------------------------------------

def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each bar's six signals as one array, with its position in the series."""
    out = framed(_series(spark, root), lambda df, w: df, with_pos=True)
    return out.select(*SERIES_KEYS, "t", F.col("_pos").alias("pos"),
                      sequences.feature_array().alias("features"))


def _scaled(spark: SparkSession, root: str) -> DataFrame:
    sb = _series(spark, root)
    return sequences.apply_scaler(sb, sequences.fit_scaler(sb))


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """The six signals z-scored per series with the population deviation."""
    out = framed(_scaled(spark, root), lambda df, w: df, with_pos=True)
    return out.select(*SERIES_KEYS, "t", F.col("_pos").alias("pos"), "scaled")


def signal_segments(spark: SparkSession, root: str, window: int = 32, hop: int = 16) -> DataFrame:
    """Overlapping fixed-length segments of each series' close."""
    out = sequences.forward_windows(_series(spark, root), nan_to_null("c"), window, hop, name="values")
    return out.select(*SERIES_KEYS, F.col("window_id").alias("segment_id"), "start_pos", "values")


def supervised_windows(spark: SparkSession, root: str, inputs: int = 6, targets: int = 4,
                       hop: int = 1) -> DataFrame:
    """Scaled input and target windows per series."""
    out = sequences.forward_windows(_scaled(spark, root), F.col("scaled"), inputs + targets, hop)
    x, y = sequences.split_window(F.col("window"), inputs)
    return out.select(*SERIES_KEYS, "window_id", x.alias("inputs"), y.alias("targets"))


def _raw_windows(spark: SparkSession, root: str, length: int = 10) -> DataFrame:
    return sequences.forward_windows(_series(spark, root), sequences.feature_array(), length, 1, pad=False) \
        .where(F.size("window") == length)


def input_target_split(spark: SparkSession, root: str, inputs: int = 6, targets: int = 4) -> DataFrame:
    """Unscaled ten-step windows split into input and target steps."""
    out = _raw_windows(spark, root, inputs + targets)
    x, y = sequences.split_window(F.col("window"), inputs)
    return out.select(*SERIES_KEYS, "window_id", x.alias("inputs"), y.alias("targets"))


def window_feature_trace(spark: SparkSession, root: str, feature: int = 3, inputs: int = 6,
                         targets: int = 4, joined: bool = False) -> DataFrame:
    """One feature of each window as numbered steps, inputs first.

    With ``joined``, the last input also begins the target, so that the two lines meet.
    """
    out = _raw_windows(spark, root, inputs + targets)
    steps = out.select(*SERIES_KEYS, "window_id", F.posexplode("window").alias("step", "row"))
    trace = steps.select(*SERIES_KEYS, "window_id", F.col("step").cast("int").alias("step"),
                         (F.col("step") >= inputs).alias("is_target"),
                         F.col("row")[feature].alias("value"))
    if joined:
        trace = trace.unionByName(trace.where(F.col("step") == inputs - 1).withColumn("is_target", F.lit(True)))
    return trace


def last_input_step(spark: SparkSession, root: str, inputs: int = 6, targets: int = 4) -> DataFrame:
    """Each window's last input row, the decoder seed: the bar at ``window_id + inputs - 1``."""
    def compute(df, w):
        return df.withColumn("_tail", F.lead("t", targets).over(w))
    out = framed(_series(spark, root), compute, after=targets, with_pos=True)
    out = out.where((F.col("_pos") >= inputs - 1) & F.col("_tail").isNotNull())
    return out.select(*SERIES_KEYS, (F.col("_pos") - (inputs - 1)).alias("window_id"),
                      sequences.feature_array().alias("seed"))


def training_batches(spark: SparkSession, root: str, size: int = 64, window_len: int = 10) -> DataFrame:
    """Ordered batches of ``size`` windows per series."""
    sizes = sequences.series_sizes(_series(spark, root))
    return sequences.batches(sizes, window_len, size)


def split_then_scale(spark: SparkSession, root: str, train_fraction: float = 0.8,
                     inputs: int = 6, targets: int = 4) -> DataFrame:
    """Chronological split, scaler fitted on the training part, windows within one part."""
    prepared = split_scaled(_series(spark, root), train_fraction)
    length = inputs + targets
    out = sequences.forward_windows(prepared, F.col("scaled"), length, 1, pad=False)
    out = out.where(F.size("window") == length)
    end = F.col("start_pos") + (length - 1)
    out = out.where((end < F.col("_split")) | (F.col("start_pos") >= F.col("_split")))
    x, y = sequences.split_window(F.col("window"), inputs)
    return out.select(*SERIES_KEYS, "window_id",
                      F.when(F.col("start_pos") < F.col("_split"), "train").otherwise("test").alias("part"),
                      x.alias("inputs"), y.alias("targets"))


def split_scaled(sb: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Series bars with ``_split`` (first test position) and ``scaled`` fitted on the train part."""
    numbered = framed(sb, lambda df, w: df, with_pos=True).withColumnRenamed("_pos", "pos")
    sizes = numbered.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("_n"))
    with_split = numbered.join(sizes, list(SERIES_KEYS)).withColumn(
        "_split", F.floor(F.col("_n") * F.lit(train_fraction)).cast("bigint"))
    stats = sequences.fit_scaler(with_split.where(F.col("pos") < F.col("_split")))
    return (sequences.apply_scaler(with_split, stats)
            .withColumn("_block", bar_block()))


def persistence_forecast_mse(spark: SparkSession, root: str, inputs: int = 6, targets: int = 4) -> DataFrame:
    """Mean squared error per series when every target step is forecast as the last input row.

    A target row at position ``p`` and step ``k`` (1..targets) belongs to the
    window starting ``p - inputs + 1 - k``, whose seed is the row ``k`` before
    it; the error sums come from lags over the ordered series, with no
    window materialised.
    """
    length = inputs + targets
    sb = _series(spark, root)
    scaled = sequences.apply_scaler(sb, sequences.fit_scaler(sb))

    def compute(df, w):
        out = df
        for k in range(1, targets + 1):
            seed = F.lag("scaled", k).over(w)
            ahead = F.lead("t", targets - k).over(w) if targets - k > 0 else F.col("t")
            valid = (F.col("_pos") - (inputs - 1) - k >= 0) & ahead.isNotNull()
            pairs = F.zip_with("scaled", seed, lambda a, b: (a - b) * (a - b))
            out = (out.withColumn(f"_sq{k}", F.when(valid, F.aggregate(
                        pairs, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))))
                      .withColumn(f"_nc{k}", F.when(valid, F.size(F.filter(pairs, lambda x: x.isNotNull())))))
        return out
    rows = framed(scaled, compute, before=targets, after=targets - 1, with_pos=True)
    sq = sum(F.coalesce(F.col(f"_sq{k}"), F.lit(0.0)) for k in range(1, targets + 1))
    nc = sum(F.coalesce(F.col(f"_nc{k}"), F.lit(0)) for k in range(1, targets + 1))
    g = rows.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("_n"), F.sum(sq).alias("_sq"),
                                       F.sum(nc).alias("cells"))
    return (g.withColumn("windows", F.greatest(F.col("_n") - (length - 1), F.lit(0)).cast("bigint"))
             .where(F.col("windows") > 0)
             .select(*SERIES_KEYS, "windows", F.col("cells").cast("bigint"),
                     F.when(F.col("cells") > 0, F.col("_sq") / F.col("cells")).alias("mse")))
