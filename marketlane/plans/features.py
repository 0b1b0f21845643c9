"""Feature jobs over landed bars: the rolling feature table and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.operators import expanding, rolling
from marketlane.operators.series import DEFAULT_BLOCK_BARS, series_bars
from marketlane.schemas import SERIES_KEYS
from marketlane.sources import tables


def rolling_features(spark: SparkSession, root: str, size: int = 6) -> DataFrame:
    """Per series bar, the 17-column feature table over the last ``size`` closes."""
    return rolling.feature_table(series_bars(tables.bars(spark, root)), size=size)


def expanding_features(spark: SparkSession, root: str) -> DataFrame:
    """The eight close statistics from the start of each series up to each bar."""
    out = expanding.expanding_close_stats(series_bars(tables.bars(spark, root)))
    return out.select(*SERIES_KEYS, "t", "c", *rolling.PLAIN_NAMES)


def expanding_moments_blocked(spark: SparkSession, root: str, block_bars: int = DEFAULT_BLOCK_BARS) -> DataFrame:
    """The expanding statistics but for the median, in time blocks of about ``block_bars`` bars."""
    out = expanding.expanding_moments(series_bars(tables.bars(spark, root), block_bars=block_bars))
    return out.select(*SERIES_KEYS, "t", "c", *expanding.MOMENT_NAMES)


def time_range_features(spark: SparkSession, root: str, span_ms: int = 86_400_000) -> DataFrame:
    """The eight close statistics over a trailing span of time, so gaps shrink the frame."""
    sb = series_bars(tables.bars(spark, root))
    out = rolling.time_span_close_stats(sb, span_ms=span_ms)
    return out.select(*SERIES_KEYS, "t", "frame_rows", *rolling.PLAIN_NAMES)


def first_derivative(spark: SparkSession, root: str) -> DataFrame:
    """Change of the close from the previous bar of the same series."""
    out = rolling.close_differences(series_bars(tables.bars(spark, root)))
    return out.select(*SERIES_KEYS, "t", "c", "d1")


def second_derivative(spark: SparkSession, root: str) -> DataFrame:
    """Second difference of the close over consecutive bars."""
    out = rolling.close_differences(series_bars(tables.bars(spark, root)))
    return out.select(*SERIES_KEYS, "t", "c", "d2")


def moving_entropy(spark: SparkSession, root: str, size: int = 6) -> DataFrame:
    """Entropy of the volume shares within each bar's rolling frame."""
    out = rolling.volume_entropy(series_bars(tables.bars(spark, root)), size=size)
    return out.select(*SERIES_KEYS, "t", "v", "entropy")


# Reference SQL (DuckDB, tables as views) for the rolling feature table. Spark's
# skewness is the population one, so DuckDB's bias-corrected value is scaled back.
ROLLING_FEATURES_SQL = """
WITH sb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, multiplier, timespan, t
                                 ORDER BY loaded_at DESC, load_id DESC, row_index DESC) AS rk
    FROM bars) WHERE rk = 1
), x AS (
  SELECT *, CASE WHEN isnan(c) THEN NULL ELSE c END AS cc FROM sb
), s AS (
  SELECT *,
    max(cc) OVER w AS mx, min(cc) OVER w AS mn, avg(cc) OVER w AS av,
    quantile_cont(cc, 0.5) OVER w AS med, stddev_samp(cc) OVER w AS sd,
    skewness(cc) OVER w AS sk, kurtosis_pop(cc) OVER w AS ku,
    var_pop(cc) OVER w AS vp, count(cc) OVER w AS nn
  FROM x
  WINDOW w AS (PARTITION BY symbol, multiplier, timespan ORDER BY t
               ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
)
SELECT symbol, multiplier, timespan, t AS timestamp, v AS volume, vw AS volume_weighted,
  o AS opening_price, c AS closing_price, h AS highest_price, l AS lowest_price,
  n AS transactions, to_timestamp(floor(t / 1000)) AS new_datetime,
  mx AS moving_max_close, mn AS moving_min_close, av AS moving_avg_close,
  mx - mn AS range_close, med AS moving_median_close, sd AS moving_std_close,
  CASE WHEN nn < 2 OR vp = 0 THEN NULL WHEN nn = 2 THEN 0.0
       ELSE sk * (nn - 2) / sqrt(nn * (nn - 1)) END AS moving_skew_close,
  CASE WHEN nn < 2 OR vp = 0 THEN NULL ELSE ku END AS moving_kurt_close
FROM s
"""
