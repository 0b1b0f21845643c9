"""Intermediate results that lost executors can't take along, and small summaries for every task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Cuts the lineage: later passes read the files, whichever executors remain.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: A key counts as busy when it has more than one in so many of all rows, so there are fewer busy keys than this.
BUSY = 1000


def join_counted(rows: DataFrame, keyed: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with ``keyed``, which has one row a key and in ``_rows`` how many of the ``total`` rows share it.

    The few busy keys are broadcast, so the rows of none of them meet in one task.
    """
    busy = keyed.where(F.col("_rows") * BUSY > total)
    others = keyed.where(F.col("_rows") * BUSY <= total)
    return (rows.join(F.broadcast(busy.select(key)), key, "left_anti").join(others, key)
            .unionByName(rows.join(F.broadcast(busy), key)).drop("_rows"))


class HashFilter:
    """A bitmap of fixed size that says which 64-bit hashes may be in a set.

    It rules out most other hashes before rows are shuffled. Its size is a
    parameter, so it can be sent to every task whatever the size of the set; a
    fuller bitmap only rules out less.
    """

    def __init__(self, hashes: DataFrame, bits: int = 26):
        place = F.pmod(F.col(hashes.columns[0]), F.lit(1 << bits)) + 1
        pages = (hashes.groupBy(F.bitmap_bucket_number(place).alias("page"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
        self._mask = (1 << bits) - 1
        self._bits = np.zeros(max(1, (1 << bits) // 32768) * 4096, np.uint8)
        for page in pages:  # pages of 4 KB, 2**bits / 8 bytes in all
            self._bits[(page["page"] - 1) * 4096:][:4096] = np.frombuffer(page["bits"], np.uint8)

    def column(self, spark: SparkSession, hashes: Column) -> Column:
        """``may_hold`` as a built-in expression, for use in ``where``."""
        bits = spark.createDataFrame(pa.table({"bits": pa.array([self._bits.view(np.int64)])})).scalar()
        place = hashes.bitwiseAND(F.lit(self._mask))
        return F.getbit(F.get(bits, F.shiftright(place, 6).cast("int")), place.bitwiseAND(F.lit(63)).cast("int")) == 1

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes.astype(np.int64) & self._mask
        return (self._bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
