"""Manifests and proofs against a plain computation of the same tree."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from marketlane.llm.manifest import build_manifest, missing_nodes, verify

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf int, tree int, place int"


def h(text):
    return sha256(text.encode()).hexdigest()


def expected_leaf(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(digests, place, own=None):
    """Top of a tree, the digests beside the way from ``place`` up, and the top if ``own`` stood there."""
    beside, own = "", own or digests[place]
    while len(digests) > 1:
        run, at = digests[place // 16 * 16:][:16], place % 16
        beside += "".join(run[:at] + run[at + 1:])
        own = h("".join([*run[:at], own, *run[at + 1:]]))
        digests, place = [h("".join(digests[k:k + 16])) for k in range(0, len(digests), 16)], place // 16
    return digests[0], beside, own


def expected(rows, now):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, expected_leaf(r))):
        trees.setdefault(row[1], []).append(row)
    tops = [climb([expected_leaf(r) for r in tree], 0)[0] for tree in trees.values()]
    out = {}
    for seat, tree in enumerate(trees.values()):
        leaves = [expected_leaf(r) for r in tree]
        for place, row in enumerate(tree):
            subroot, below, folded = climb(leaves, place, expected_leaf(now.get(row[0], row)))
            root, above, folded = climb(tops, seat, folded)
            out[row[0]] = (leaves[place], subroot, root, h(below + above), folded, folded == root)
    return out


def proofs(manifest, docs):
    cols = ["leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    return {r["doc_id"]: tuple(r[c] for c in cols) for r in verify(manifest, docs).collect()}


def made_rows():
    """Trees of one leaf, of exactly one run, of one more, and of several levels; nulls and other scripts."""
    sizes = {None: 3, "a": 1, "b": 16, "Ä": 17, "hot": 4500, **{f"s{k}": 1 + k % 3 for k in range(15)}}
    rows = [(s, f"text {k}" if k % 7 else None, "é" if k % 5 else None) for s, n in sizes.items() for k in range(n)]
    return [(k * 37 % 9973, s, lang, len(t or ""), t, 1, 2, 3) for k, (s, t, lang) in enumerate(rows)]


def test_all_proofs_and_changed_documents(spark):
    rows = made_rows()
    changed = {r[0]: (*r[:4], "changed", *r[5:]) for r in rows[::5]}
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    want = expected(rows, changed)
    assert proofs(manifest, spark.createDataFrame([changed.get(r[0], r) for r in rows], SCHEMA)) == want
    some = [r for r in rows if r[0] % 11 == 0]
    plain = expected(rows, {})
    assert proofs(manifest, spark.createDataFrame(some, SCHEMA)) == {r[0]: plain[r[0]] for r in some}


def test_unknown_repeated_and_missing_ids(spark):
    rows = [(1, "a", None, 1, "x"), (1, "a", None, 1, "y"), (1, "a", None, 1, "y"), (None, "a", None, 1, "z"), (2, None, None, None, None)]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA)
    manifest = build_manifest(docs)
    assert verify(manifest, docs).where("verified").count() == 5
    strange = spark.createDataFrame([(9, "a", None, 1, "x", 1, 2, 3)], SCHEMA)
    assert [(r["doc_id"], r["leaf"], r["verified"]) for r in verify(manifest, strange).collect()] == [(9, None, False)]


def test_empty_table_has_no_root(spark):
    docs = spark.createDataFrame([], SCHEMA)
    manifest = build_manifest(docs)
    assert manifest.root is None and verify(manifest, docs).collect() == []


@pytest.mark.parametrize("size, places, count", [(1, [0], 0), (16, [3], 15), (256, range(256), 0), (257, [256], 1), (4096, [0, 1], 14 + 30)])
def test_fewest_missing_nodes(size, places, count):
    assert len(list(missing_nodes(places, size))) == count


def test_leaf_is_the_hash_of_its_fields(spark):
    row = (7, "s", None, 3, "aé\n")
    manifest = build_manifest(spark.createDataFrame([(*row, 1, 2, 3)], SCHEMA))
    assert manifest.root == expected_leaf(row) == manifest.leaves.select(F.col("leaf")).first()[0]
