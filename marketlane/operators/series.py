"""Series bars and ordered, frame-based work over long series.

A *series* is one instrument at one interval: ``(symbol, multiplier, timespan)``.
Landed bar files overlap and restate bars, so ``series_bars`` keeps one row per
series and bar time: the latest ``loaded_at``, then the largest ``load_id``,
then the largest ``row_index``.

Ordered work (rolling frames, differences, sequence windows) must not send a
whole series to one task: one instrument can hold a large share of all bars.
``framed`` therefore partitions by series *and time block*, runs the window per
block, and repairs the few rows at each block edge by re-running the window
over those rows plus copies of the neighbouring rows they need (a halo). Only
O(frame size) rows per block move twice, so the plan is one full shuffle plus
small side shuffles, and no task holds more than one block of one series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlane.schemas import SERIES_KEYS, TIMESPAN_MS

BLOCK = "_block"
# Bars per time block. A block is the unit of parallelism of ordered work.
DEFAULT_BLOCK_BARS = 4096


def interval_ms(multiplier: Column | str = "multiplier", timespan: Column | str = "timespan") -> Column:
    """Bar length in milliseconds from the series interval, null for unknown units."""
    m = F.col(multiplier) if isinstance(multiplier, str) else multiplier
    s = F.col(timespan) if isinstance(timespan, str) else timespan
    unit = None
    for name, ms in TIMESPAN_MS.items():
        unit = (F.when(s == name, F.lit(ms)) if unit is None else unit.when(s == name, F.lit(ms)))
    return m.cast("bigint") * unit


def time_block(t: Column | str, width_ms: Column | int) -> Column:
    """Block number of an epoch-millisecond time for blocks of ``width_ms``."""
    tc = F.col(t) if isinstance(t, str) else t
    w = F.lit(width_ms) if isinstance(width_ms, int) else width_ms
    return F.coalesce(F.floor(tc / w), F.lit(0)).cast("bigint")


def bar_block(block_bars: int = DEFAULT_BLOCK_BARS) -> Column:
    """Time block of a landed bar, about ``block_bars`` bars of its own interval wide."""
    return time_block("t", F.coalesce(interval_ms(), F.lit(86_400_000)) * F.lit(block_bars))


def nan_to_null(col: Column | str) -> Column:
    """A double column with NaN read as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


LATEST_LOAD = ("loaded_at", "load_id", "row_index")


def series_bars(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                block_bars: int = DEFAULT_BLOCK_BARS,
                latest: Sequence[str] = LATEST_LOAD) -> DataFrame:
    """One bar per series and ``t``: the row largest in ``latest`` wins (the latest load).

    The result keeps a ``_block`` column; windows partitioned by series and
    block downstream reuse this exchange and ordering instead of shuffling again.
    """
    df = bars.withColumn(BLOCK, bar_block(block_bars))
    w = Window.partitionBy(*keys, BLOCK).orderBy(
        F.col("t").asc(), *[F.col(c).desc() for c in latest])
    return (df.withColumn("_prev_t", F.lag("t").over(w))
              .where(F.col("_prev_t").isNull() | (F.col("_prev_t") != F.col("t")))
              .drop("_prev_t"))


def carried_forward(bars: DataFrame, columns: Sequence[str], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """``bars`` with each null or NaN of ``columns`` replaced by the series' nearest earlier value, if there is one.

    A time block that begins without a value takes the last one of the blocks before it.
    """
    part = [*keys, BLOCK]
    so_far = Window.partitionBy(*part).orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    last = bars.groupBy(*part).agg(*[F.max_by(nan_to_null(c), F.when(nan_to_null(c).isNotNull(), F.col("t"))).alias(f"_last_{c}")
                                     for c in columns])
    carried = last.select(*part, *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carried_{c}") for c in columns])
    here = bars.withColumns({c: F.last(nan_to_null(c), ignorenulls=True).over(so_far) for c in columns})
    return (here.join(carried, part).withColumns({c: F.coalesce(c, f"_carried_{c}") for c in columns})
            .drop(*[f"_carried_{c}" for c in columns]))


def _neighbour_targets(counts: DataFrame, keys: Sequence[str], reach: int, forward: bool) -> DataFrame:
    """For each block, the nearest ``reach`` non-empty blocks on one side and the rows between.

    Returns ``keys, _block, _targets array<struct<blk bigint, gap bigint>>`` where
    ``gap`` counts the rows of the blocks strictly between the two.
    """
    w = Window.partitionBy(*keys).orderBy(BLOCK)
    frame = w.rowsBetween(1, reach) if forward else w.rowsBetween(-reach, -1)
    near = F.collect_list(F.struct(F.col(BLOCK).alias("blk"), F.col("_cnt").alias("n"))).over(frame)
    if not forward:
        near = F.reverse(near)
    return (counts.withColumn("_near", near)
            .select(*keys, BLOCK, F.transform(
                "_near",
                lambda x, i: F.struct(
                    x["blk"].alias("blk"),
                    F.aggregate(F.slice("_near", 1, i), F.lit(0).cast("bigint"),
                                lambda acc, y: acc + y["n"]).alias("gap"))).alias("_targets")))


def framed(df: DataFrame, compute: Callable[[DataFrame, Window], DataFrame],
           keys: Sequence[str] = SERIES_KEYS, order_col: str = "t",
           before: int = 0, after: int = 0, with_pos: bool = False,
           blocked: bool = True) -> DataFrame:
    """Run ``compute(frame_df, ordered_window)`` over each series ordered by ``order_col``.

    ``compute`` adds columns using windows derived from the ordered window it is
    given (for example ``w.rowsBetween(-5, 0)`` or ``F.lag``), looking at most
    ``before`` rows back and ``after`` rows ahead; it must keep every row. The
    input must hold one row per series and order value and a ``_block`` column
    monotone in ``order_col`` (as ``series_bars`` gives). With ``with_pos`` a
    0-based ``_pos`` numbers each series' rows in order.

    ``blocked=False`` runs the same window over whole series, one series per
    task; it is the reference the block mode is tested against.
    """
    if not blocked:
        w = Window.partitionBy(*keys).orderBy(order_col)
        out = df
        if with_pos:
            out = out.withColumn("_pos", F.row_number().over(w) - 1)
        return compute(out, w).drop(BLOCK)

    part = [*keys, BLOCK]
    w = Window.partitionBy(*part).orderBy(order_col)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (df.withColumn("_fr", F.row_number().over(w))
                .withColumn("_cnt", F.count(F.lit(1)).over(whole)))
    counts = ranked.where(F.col("_fr") == 1).select(*part, "_cnt")
    if with_pos:
        offsets = counts.withColumn(
            "_off", F.coalesce(F.sum("_cnt").over(
                Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0)).cast("bigint")).drop("_cnt")
        ranked = (ranked.join(offsets, part)
                  .withColumn("_pos", F.col("_off") + F.col("_fr") - 1).drop("_off"))
    if before == 0 and after == 0:
        return compute(ranked, w).drop("_fr", "_cnt", BLOCK)

    rr = F.col("_cnt") - F.col("_fr") + 1
    needs_repair = (F.col("_fr") <= before) | (rr <= after)
    base = compute(ranked, w)
    keep = base.where(~needs_repair)

    # A repaired row may look both ways, so the rows inside the block that it reaches come along.
    reach = before + after
    near = (F.col("_fr") <= reach) | (rr <= reach) if before and after else needs_repair
    parts = [ranked.where(near).withColumn("_halo", ~needs_repair)]
    if before > 0:
        fwd = _neighbour_targets(counts, keys, before, forward=True)
        donors = ranked.where(rr <= before).join(fwd, part)
        parts.append(donors.select("*", F.explode("_targets").alias("_tg"))
                     .where(rr + F.col("_tg.gap") <= before)
                     .withColumn(BLOCK, F.col("_tg.blk"))
                     .drop("_targets", "_tg").withColumn("_halo", F.lit(True)))
    if after > 0:
        bwd = _neighbour_targets(counts, keys, after, forward=False)
        donors = ranked.where(F.col("_fr") <= after).join(bwd, part)
        parts.append(donors.select("*", F.explode("_targets").alias("_tg"))
                     .where(F.col("_fr") + F.col("_tg.gap") <= after)
                     .withColumn(BLOCK, F.col("_tg.blk"))
                     .drop("_targets", "_tg").withColumn("_halo", F.lit(True)))
    edge = parts[0]
    for p in parts[1:]:
        edge = edge.unionByName(p)
    repaired = compute(edge, w).where(~F.col("_halo")).drop("_halo")
    return keep.unionByName(repaired).drop("_fr", "_cnt", BLOCK)
