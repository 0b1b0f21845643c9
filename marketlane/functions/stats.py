"""Column expressions for order statistics over arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_percentile(arr: Column, q: float) -> Column:
    """Linearly interpolated percentile of an ascending array without nulls.

    Position ``q * (n - 1)`` between order statistics, as ``percentile`` does;
    null for an empty array.
    """
    n = F.size(arr)
    pos = F.lit(q) * (n - 1)
    lo = F.floor(pos).cast("int")
    hi = F.ceil(pos).cast("int")
    a = F.try_element_at(arr, lo + 1)
    b = F.try_element_at(arr, hi + 1)
    frac = pos - lo
    return F.when(n > 0, F.when(lo == hi, a).otherwise((1 - frac) * a + frac * b))


def array_median(arr: Column) -> Column:
    return sorted_percentile(arr, 0.5)
