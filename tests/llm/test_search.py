"""Top-k search against a brute-force version on small vectors."""

import math

import pytest
from pyspark.sql import functions as F

from marketlane.llm.search import integer_vectors, nearest_embeddings, top_matches

SCHEMA = "vec_id long, embedding array<float>, label int, id string, terms string"


def brute_force(rows, queries, k):
    held = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows}
    out = []
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(held[q], v)), i) for i, v in held.items() if i != q)
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(4096, 4096), (7, 3)])
def test_matches_brute_force(spark, blocks):
    rows = [(i, [((i * 37 + j * 11) % 17 - 8) / 8 for j in range(6)]) for i in range(60)]
    rows += [(100, [0.0] * 6), (101, [0.5] * 6), (102, [0.5] * 6)]
    df = spark.createDataFrame([(i, v, 0, "x", "y") for i, v in rows], SCHEMA)
    got = top_matches(integer_vectors(df), F.col("id") % 10 == 0, 5, *blocks)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, [0, 10, 20, 30, 40, 50, 100], 5)


def test_unusable_vectors_repeats_and_few_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 1.0]), (0, [1.0, 1.0]), (1, [1.0]), (2, None), (3, [None, 1.0]), (4, [nan, 1.0]),
            (5, [inf, 0.0]), (None, [1.0, 1.0]), (6, [])]
    df = spark.createDataFrame([(i, v, None, None, None) for i, v in rows], SCHEMA)
    got = top_matches(integer_vectors(df), F.col("id") == 0)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 65536), (0, 2, 6, 0)]


def test_empty_table(spark):
    assert top_matches(integer_vectors(spark.createDataFrame([], SCHEMA)), F.col("id") == 0).count() == 0


def test_job_over_embeddings(spark, sf0001):
    vectors = integer_vectors(spark.read.parquet(f"{sf0001}/embeddings.parquet"))
    rows = [(r.id, [x / 256 for x in r.terms]) for r in vectors.collect()]
    queries = [i for i, _ in rows if i % 50 == 0]
    assert sorted(map(tuple, nearest_embeddings(spark, sf0001).collect())) == brute_force(rows, queries, 5)
