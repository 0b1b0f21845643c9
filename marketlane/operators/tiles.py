"""Price tiles of a series and the tile-based median."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.operators.ranks import tile, with_positions
from marketlane.operators.series import nan_to_null
from marketlane.schemas import SERIES_KEYS


def price_quartiles(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS, tiles: int = 4) -> DataFrame:
    """Tile number 1..``tiles`` of each bar with a close, by close then time.

    Tiles are consecutive and differ in size by at most one, earlier tiles
    taking the remainder (``ntile``).
    """
    ranked = with_positions(bars.where(nan_to_null("c").isNotNull()), keys, ["c", "t"])
    return ranked.withColumn("quartile", tile(F.col("_pos"), F.col("_n"), tiles)).drop("_pos", "_n")


def tile_median(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The largest close of the second of four tiles, and the number of closes used.

    That is the close of 1-based rank ``2 * (n div 4) + min(n mod 4, 2)``; null
    below two closes.
    """
    closes = bars.select(*keys, "t", nan_to_null("c").alias("c"))
    ranked = with_positions(closes.where(F.col("c").isNotNull()), keys, ["c", "t"])
    rank = 2 * F.floor(F.col("_n") / 4) + F.least(F.col("_n") % 4, F.lit(2))
    picked = ranked.where((F.col("_n") >= 2) & (F.col("_pos") + 1 == rank)).select(*keys, F.col("c").alias("tile_median"))
    return closes.groupBy(*keys).agg(F.count("c").alias("n")).join(picked, list(keys), "left")
