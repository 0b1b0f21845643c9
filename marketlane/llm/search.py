"""Exact top-k search by inner product over integer-weighted vectors.

Every query is scored against every vector, term at a time: a query's nonzero
terms scatter their weighted postings into one dense score array, a partition
step selects the best k, and the blocks' selections are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlane.sources.tables import read_table

#: Rows of a cell of the score table. A cell holds both blocks in memory, whatever the table's size.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 4096

_FOUND = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, terms)``: each component x as ``floor(256 * x)``.

    Rows without an id, without a vector or with a null or non-finite component
    are left out. Of rows that repeat an id, the smallest vector counts.
    """
    values = F.col(vector_col).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & finite)
            .groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.min(F.transform(values, lambda x: F.floor(x * 256).cast("long"))).alias("terms")))


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Rows as weights by term, shorter vectors filled up with zeros."""
    terms = table.column("terms").combine_chunks()
    sizes = np.diff(terms.offsets.to_numpy())
    out = np.zeros((len(terms), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = terms.flatten().to_numpy(zero_copy_only=False)
    return out


def _width(table: pa.Table) -> int:
    terms = table.column("terms").combine_chunks()
    return int(np.diff(terms.offsets.to_numpy()).max(initial=0))


def _postings(weights: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """By term, the rows that hold it and their weights; a term that most rows hold keeps its zeros."""
    lists = []
    for column in np.ascontiguousarray(weights.T):
        rows = np.flatnonzero(column)
        lists.append((slice(None), column) if 2 * len(rows) > len(column) else (rows, column[rows]))
    return lists


def _select(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores; among ties at the cut, the first positions."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cut = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > cut)
    return np.concatenate([above, np.flatnonzero(scores == cut)[:k - len(above)]])


def _score_cell(k: int):
    def cell(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("id")
        ids = vectors.column("id").to_numpy()
        width = max(_width(queries), _width(vectors))
        postings = _postings(_matrix(vectors, width))
        found = [(np.empty(0, np.int64),) * 3]
        for query_id, weights in zip(queries.column("id").to_numpy(), _matrix(queries, width)):
            scores = np.zeros(len(ids), np.int64)
            for term in np.flatnonzero(weights):
                rows, held = postings[term]
                scores[rows] += held * weights[term]
            others = np.flatnonzero(ids != query_id)
            best = others[_select(scores[others], k)] if len(others) < len(ids) else _select(scores, k)
            found.append((np.full(len(best), query_id), ids[best], scores[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))
    return cell


def _blocks(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5,
                vector_block: int = VECTOR_BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k highest integer inner products of every query with the other vectors.

    ``vectors`` comes from :func:`integer_vectors`; ``is_query`` is a condition
    on ``id``. Returns ``(query_id, rank, vec_id, score)``, ranks from 1, ties to
    the smaller ``vec_id``; a query has fewer rows if there are fewer other
    vectors, and an empty table gives no rows. Vectors of unequal length compare
    as if filled up with zeros.

    Both sides are cut into blocks by id, and each pair of blocks is one group,
    so no task holds more than one block of each.
    """
    total, asked = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    across, down = _blocks(total, vector_block), _blocks(asked, query_block)

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))

    queries = vectors.where(is_query).select("id", "terms", block(down).alias("q"), every(across).alias("v"))
    stock = vectors.select("id", "terms", every(down).alias("q"), block(across).alias("v"))
    found = (queries.groupBy("q", "v").cogroup(stock.groupBy("q", "v"))
             .applyInArrow(_score_cell(k), _FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth embedding, its five best matches among all others."""
    vectors = integer_vectors(read_table(spark, root, "embeddings"))
    return top_matches(vectors, F.col("id") % 50 == 0, k=5)
