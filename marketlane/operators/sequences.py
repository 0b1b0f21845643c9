"""Feature arrays, scaling and fixed-length sequence windows over series.

Windows are cut with forward row frames over each series (``framed`` with
``after``), so a window is built from the rows that follow its start without
collecting a whole series anywhere. For ``n`` rows, window length ``W`` and
hop ``h``, a window starts at every multiple of ``h`` below ``n - W + h``; only
the last can be short, and it is padded by repeating its last row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlane.operators.series import framed, nan_to_null
from marketlane.schemas import SERIES_KEYS, SIGNALS


def feature_array(cols: Sequence[str] = SIGNALS) -> Column:
    """The signals of a bar as one array, NaN and null kept as null elements."""
    return F.array(*[nan_to_null(c) for c in cols])


def fit_scaler(df: DataFrame, keys: Sequence[str] = SERIES_KEYS,
               cols: Sequence[str] = SIGNALS) -> DataFrame:
    """Per-series mean and population deviation of each signal over non-missing values.

    A grouped aggregate with map-side partial aggregation; the result has one
    row per series.
    """
    aggs = []
    for c in cols:
        x = nan_to_null(c)
        aggs += [F.avg(x).alias(f"_mu_{c}"), F.stddev_pop(x).alias(f"_sd_{c}")]
    return df.groupBy(*keys).agg(*aggs)


def apply_scaler(df: DataFrame, stats: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                 cols: Sequence[str] = SIGNALS, name: str = "scaled") -> DataFrame:
    """``(x - mean) / deviation`` per signal, 0 at zero deviation, missing stays null.

    The statistics are one row per series; adaptive execution broadcasts them
    when their measured size is under the broadcast threshold and shuffles
    otherwise.
    """
    joined = df.join(stats, list(keys), "left")
    parts = []
    for c in cols:
        x, mu, sd = nan_to_null(c), F.col(f"_mu_{c}"), F.col(f"_sd_{c}")
        parts.append(F.when(x.isNull(), F.lit(None).cast("double"))
                      .when(sd == 0, F.lit(0.0)).otherwise((x - mu) / sd))
    drop = [f"_{p}_{c}" for c in cols for p in ("mu", "sd")]
    return joined.withColumn(name, F.array(*parts)).drop(*drop)


def forward_windows(df: DataFrame, item: Column, length: int, hop: int = 1,
                    keys: Sequence[str] = SERIES_KEYS, pad: bool = True,
                    name: str = "window") -> DataFrame:
    """Windows of ``length`` items starting at every multiple of ``hop`` below ``n - length + hop``.

    Adds ``window_id = start / hop``, ``start_pos`` and ``name`` (the items, the
    short last one padded with its last item). Null items keep their slot.
    """
    def compute(frame_df, w):
        f = w.rowsBetween(0, length - 1)
        return frame_df.withColumn("_items", F.collect_list(F.array(item)).over(f))

    out = framed(df, compute, keys=keys, after=length - 1, with_pos=True)
    size = F.size("_items")
    out = out.where((F.col("_pos") % hop == 0) & (size > length - hop))
    items = F.transform("_items", lambda a: a[0])
    if pad:
        items = F.concat(items, F.array_repeat(F.element_at(items, -1), F.lit(length) - size))
    return (out.withColumn(name, items)
               .withColumn("window_id", (F.col("_pos") / hop).cast("bigint"))
               .withColumnRenamed("_pos", "start_pos")
               .drop("_items"))


def split_window(window: Column, inputs: int) -> tuple[Column, Column]:
    """The first ``inputs`` steps and the remaining steps of a window."""
    return F.slice(window, 1, inputs), F.slice(window, inputs + 1, 1 << 20)


def series_sizes(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def batches(sizes: DataFrame, window_len: int = 10, size: int = 64,
            keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Ordered batches of ``size`` windows per series from the series' row count."""
    windows = F.greatest(F.col("_n") - (window_len - 1), F.lit(0))
    nb = F.ceil(windows / size)
    out = (sizes.withColumn("_w", windows.cast("bigint"))
                .where(F.col("_w") > 0)
                .withColumn("batch_id", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                             (nb - 1).cast("bigint")))))
    first = F.col("batch_id") * size
    last = F.least(first + size - 1, F.col("_w") - 1)
    return out.select(*keys, "batch_id", (last - first + 1).alias("windows"),
                      first.alias("first_window"), last.alias("last_window"))
