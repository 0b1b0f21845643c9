"""Intervals that overlap: merging ranges of days, and the slots that spans of time touch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slots made at once when a span is cut into slots.
SLOTS = 10_000
#: Slots that one number can hold as bits.
SLOT_BITS = 64


def fewest_ranges(ranges: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Merge overlapping ranges of days into the fewest ones that are alike in ``flag``.

    ``ranges`` holds ``keys``, ``first`` and ``last`` day (both included) and the boolean
    ``flag``. A day has the flag if any range with it covers the day. Returns ``keys``,
    ``first``, ``last`` and ``flag``. Days are never listed: only the days on
    which ranges begin or end are sorted, and those of a key are added up first.
    """
    change = ranges.where("first <= last").select(*keys, F.col(flag).cast("int").alias("_with"), F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("_step")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("_step")))).alias("_c"))
    days = change.groupBy(*keys, F.col("_c.day").alias("day")).agg(
        F.sum("_c._step").alias("_all"), F.sum(F.col("_c._step") * F.col("_with")).alias("_with"))
    by_day = Window.partitionBy(*keys).orderBy("day")
    open_ = by_day.rowsBetween(Window.unboundedPreceding, 0)
    state = F.when(F.sum("_all").over(open_) > 0, F.sum("_with").over(open_) > 0)
    runs = days.select(*keys, "day", state.alias(flag)).withColumn("_before", F.lag(flag).over(by_day))
    return (runs.where(~F.col(flag).eqNullSafe(F.col("_before")))
            .select(*keys, F.col("day").alias("first"), F.date_sub(F.lead("day").over(by_day), 1).alias("last"), flag)
            .where(F.col(flag).isNotNull()))


def slot_start(time: Column, length: Column) -> Column:
    """Start of the slot that holds ``time``; slots are whole multiples of ``length`` since the epoch."""
    return time - F.pmod(time, length)


def slot_bits(first: Column, last: Column, group: Column, length: Column) -> Column:
    """The slots from ``first`` to ``last`` as bits of a number; bit 0 is the slot that starts at ``group``.

    Slots outside the ``SLOT_BITS`` slots from ``group`` on are left out.
    """
    low = F.greatest(F.floor((first - group) / length), F.lit(0)).cast("int")
    high = F.least(F.floor((last - group) / length), F.lit(SLOT_BITS - 1)).cast("int")
    every = F.lit(-1).cast("long")
    return F.call_function("shiftleft", every, low).bitwiseAND(F.call_function("shiftrightunsigned", every, SLOT_BITS - 1 - high))


def explode_slots(df: DataFrame, first: Column, last: Column, length: Column, name: str) -> DataFrame:
    """A row for each slot start from ``first`` to ``last``; spans of many slots are cut up in two steps."""
    spans = df.withColumns({"_last": last, "_step": length}).withColumn(
        "_from", F.explode(F.when(first <= last, F.sequence(first, last, length * SLOTS))))
    end = F.least("_last", F.col("_from") + F.col("_step") * (SLOTS - 1))
    return spans.withColumn(name, F.explode(F.sequence("_from", end, "_step"))).drop("_last", "_step", "_from")
