"""Storing features: a series-partitioned Parquet store and a SQL table merged by key.

The feature store replaces whole series. The merged stores are cut into intervals and
periods of time, not into series, so that their files grow with the bars and not with the
number of instruments. A load rewrites the periods it brings bars for, and those
whose first bars look back on them; series without a change are copied. Partitions not in the input keep their files
(dynamic partition overwrite); writing the same input again rewrites the same rows, so
reruns are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlane.operators.rolling import ROLLING_NAMES, feature_table
from marketlane.operators.series import DEFAULT_BLOCK_BARS, bar_block, interval_ms, series_bars, time_block
from marketlane.schemas import SERIES_KEYS
from marketlane.session import fresh_dir, path_exists, shared_root
from marketlane.sources import tables
from marketlane.streaming.feed import ordered_parts

STORE_COLUMNS = [*SERIES_KEYS, "timestamp", "closing_price", "new_datetime", *ROLLING_NAMES]
TABLE_COLUMNS = [*SERIES_KEYS, "timestamp", "closing_price", *ROLLING_NAMES]


#: Partitions of the merged stores; a period has as many bars of a series as a time block.
PERIOD_KEYS = ["multiplier", "timespan", "period"]
SERIES_PERIOD = [*SERIES_KEYS, "period"]
#: Bars of time that a file of a store spans at most, and files that the series of a partition are dealt to.
FILE_BARS, FILE_GROUPS = 1_000_000, 32


def replacing(df: DataFrame, path: str) -> DataFrameWriter:
    """A writer that replaces just the partitions in ``df``.

    Replacing moves partitions one by one. A new store has none to replace and takes its files as they are.
    """
    if not path_exists(df.sparkSession, path):
        return df.write.mode("append")
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def overwrite_series(df: DataFrame, path: str, parts: list[str] = SERIES_KEYS) -> None:
    """Write ``df`` partitioned by series (or by other ``parts``), replacing only the partitions it contains.

    Rows of a series are brought together first, so that it has one file, or one per ``FILE_BARS`` bars of time.
    """
    span = time_block("t" if "t" in df.columns else "timestamp", F.coalesce(interval_ms(), F.lit(86_400_000)) * F.lit(FILE_BARS))
    replacing(df.repartition(*parts, span, F.pmod(F.hash("symbol"), F.lit(FILE_GROUPS))), path).partitionBy(*parts).parquet(path)


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A series-partitioned store with its declared schema, or None when it does not exist yet."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


def write_feature_store(features: DataFrame, path: str) -> DataFrame:
    """Store the feature table by series and return the stored rows read back."""
    cols = features.select(*STORE_COLUMNS)
    overwrite_series(cols, path)
    return cols.sparkSession.read.schema(cols.schema).parquet(path).select(*STORE_COLUMNS)


def feature_store_write(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Compute the rolling feature table from landed bars and store it by series."""
    out = path or fresh_dir(spark, "feature-store")
    feats = feature_table(series_bars(tables.bars(spark, root)))
    return write_feature_store(feats, out)


# ---- SQL table merged by key ------------------------------------------------

BAR_COLUMNS = ["load_id", "row_index", *SERIES_KEYS, "v", "vw", "o", "c", "h", "l", "t", "n", "loaded_at"]


def ensure_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the feature table if absent: Parquet, partitioned by interval and period, keyed by series and bar time."""
    stats = ", ".join(f"{c} DOUBLE" for c in ROLLING_NAMES)
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {table} (
          symbol STRING, timestamp BIGINT, closing_price DOUBLE, {stats},
          multiplier INT, timespan STRING, period BIGINT)
        USING parquet PARTITIONED BY (multiplier, timespan, period)
        LOCATION '{location}'""")


def unchanged(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows that share a partition with a ``changed`` period of a series, but belong to no such period."""
    return (stored.join(changed.select(*PERIOD_KEYS).distinct(), PERIOD_KEYS, "left_semi")
            .join(changed, SERIES_PERIOD, "left_anti").select(*stored.columns))


def merge_series_bars(spark: SparkSession, loads: DataFrame, path: str, block_bars: int = DEFAULT_BLOCK_BARS) -> DataFrame:
    """Merge landed rows into the stored series bars, latest load first; returns the touched periods of each series."""
    shared_root(spark)
    new = loads.select(*BAR_COLUMNS, bar_block(block_bars).alias("period"))
    touched = new.select(*SERIES_PERIOD).distinct().checkpoint()
    stored = read_store(spark, path, new.schema)
    if stored is None:
        merged = series_bars(new).drop("_block")
    else:
        new = new.unionByName(stored.join(touched, SERIES_PERIOD, "left_semi").select(*new.columns))
        merged = series_bars(new).drop("_block").unionByName(unchanged(stored, touched))
    overwrite_series(merged, path, PERIOD_KEYS)
    return touched


def refreshed_features(spark: SparkSession, loads: DataFrame, path: str, size: int = 6,
                       block_bars: int = DEFAULT_BLOCK_BARS, stored_features: DataFrame | None = None) -> DataFrame:
    """Merge ``loads`` into the bars stored at ``path`` and return the features, with their period, that may have changed.

    Given the ``stored_features``, those that share a partition with changed ones come along, so that the result can
    replace whole partitions.

    A frame reaches ``size - 1`` bars back, and every stored period has a bar, so a change reaches at most as many periods
    ahead; and to compute those, as many before them are read.
    """
    touched = merge_series_bars(spark, loads, path, block_bars).withColumn("_touched", F.lit(True))
    schema = loads.select(*BAR_COLUMNS, F.lit(0).cast("long").alias("period")).schema
    stored = read_store(spark, path, schema)
    by_time = Window.partitionBy(*SERIES_KEYS).orderBy("period")
    periods = (stored.join(touched.select(*SERIES_KEYS).distinct(), SERIES_KEYS, "left_semi").select(*SERIES_PERIOD).distinct()
               .join(touched, SERIES_PERIOD, "left")
               .withColumn("_changed", F.coalesce(F.bool_or("_touched").over(by_time.rowsBetween(1 - size, 0)), F.lit(False)))
               .withColumn("_read", F.bool_or("_changed").over(by_time.rowsBetween(0, size - 1))).checkpoint())
    bars = stored.join(periods.where("_read"), SERIES_PERIOD, "left_semi")
    period = time_block("timestamp", F.coalesce(interval_ms(), F.lit(86_400_000)) * F.lit(block_bars))
    changed = periods.where("_changed").select(*SERIES_PERIOD)
    features = feature_table(series_bars(bars), size).withColumn("period", period).join(changed, SERIES_PERIOD, "left_semi")
    if stored_features is None:
        return features
    return features.select(*stored_features.columns).unionByName(unchanged(stored_features, changed))


def merge_loads(spark: SparkSession, loads: DataFrame, table: str, bars_path: str) -> None:
    """Merge a set of landed loads into the SQL table.

    Each key holds exactly one row, restated bars and the five after them are updated, and
    repeating a load changes nothing.
    """
    feats = refreshed_features(spark, loads, bars_path, stored_features=spark.table(table))
    view = f"_{table.replace('.', '_')}_updates"
    feats.createOrReplaceTempView(view)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write = "INTO" if spark.table(table).isEmpty() else "OVERWRITE"  # an empty table has no partitions to replace
    try:
        spark.sql(f"""
            INSERT {write} TABLE {table} PARTITION (multiplier, timespan, period)
            SELECT symbol, timestamp, closing_price, {", ".join(ROLLING_NAMES)}, multiplier, timespan, period
            FROM (SELECT /*+ REPARTITION(multiplier, timespan, period, file) */ *
                  FROM (SELECT *, pmod(hash(symbol), {FILE_GROUPS}) AS file FROM {view}))""")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        spark.catalog.dropTempView(view)


def warehouse_upsert(spark: SparkSession, root: str, table: str | None = None,
                     location: str | None = None) -> DataFrame:
    """Apply all landed loads to the SQL feature table in the order they arrived.

    Whole loads are merged in a few ordered parts. Without a table name a new table
    is made for this run.
    """
    base = location or fresh_dir(spark, "warehouse")
    table = table or f"bar_features_{base.rsplit('-', 1)[-1]}"
    ensure_table(spark, table, f"{base}/table")
    for loads in ordered_parts(tables.bars(spark, root), ["loaded_at", "load_id"], f"{base}/loads"):
        merge_loads(spark, loads, table, f"{base}/series_bars")
    return spark.table(table).select(*TABLE_COLUMNS)
