"""Declared schemas and column names shared by the jobs.

Replies are parsed with these schemas instead of inferring them, so a reply
with a missing key still yields the same columns (null where absent).
"""

from pyspark.sql import types as T

SERIES_KEYS = ["symbol", "multiplier", "timespan"]

# Raw bar fields in their stored order, and the long names the feature table uses.
BAR_FIELDS = ["v", "vw", "o", "c", "h", "l", "t", "n"]
LONG_NAMES = {
    "v": "volume",
    "vw": "volume_weighted",
    "o": "opening_price",
    "c": "closing_price",
    "h": "highest_price",
    "l": "lowest_price",
    "t": "timestamp",
    "n": "transactions",
}
# Numeric signals profiled and fed to the forecaster, in this order.
SIGNALS = ["v", "vw", "o", "c", "h", "l"]
SIGNAL_NAMES = [LONG_NAMES[s] for s in SIGNALS]
# Fields compared when deciding whether a reload restated a bar.
RESTATE_FIELDS = ["v", "vw", "o", "c", "h", "l", "n"]

BAR_STRUCT = T.StructType([
    T.StructField("v", T.DoubleType()),
    T.StructField("vw", T.DoubleType()),
    T.StructField("o", T.DoubleType()),
    T.StructField("c", T.DoubleType()),
    T.StructField("h", T.DoubleType()),
    T.StructField("l", T.DoubleType()),
    T.StructField("t", T.LongType()),
    T.StructField("n", T.LongType()),
])

BAR_REPLY = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("queryCount", T.LongType()),
    T.StructField("resultsCount", T.LongType()),
    T.StructField("adjusted", T.BooleanType()),
    T.StructField("results", T.ArrayType(BAR_STRUCT)),
    T.StructField("status", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("next_url", T.StringType()),
    T.StructField("error", T.StringType()),
])

# Landed raw bar file: unnamed index column first, then the bar fields.
RAW_BAR_CSV = T.StructType([T.StructField("row_index", T.LongType())] + list(BAR_STRUCT.fields))

# Numeric author counts: (field, type). Absent means 0, explicit JSON null stays null.
AUTHOR_COUNTS = [
    ("work_count", "bigint"),
    ("ratings_average", "double"),
    ("ratings_sortable", "double"),
    ("ratings_count", "bigint"),
    ("ratings_count_1", "bigint"),
    ("ratings_count_2", "bigint"),
    ("ratings_count_3", "bigint"),
    ("ratings_count_4", "bigint"),
    ("ratings_count_5", "bigint"),
    ("want_to_read_count", "bigint"),
    ("already_read_count", "bigint"),
    ("currently_reading_count", "bigint"),
    ("readinglog_count", "bigint"),
]

# Interval units of a bar series, in milliseconds.
TIMESPAN_MS = {
    "second": 1_000,
    "minute": 60_000,
    "hour": 3_600_000,
    "day": 86_400_000,
    "week": 604_800_000,
}
