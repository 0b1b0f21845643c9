"""A manifest of a dataset as a tree of hashes, and proofs that documents are still as it says.

The documents of each group are the leaves of a tree in which every ``FAN``
neighbouring nodes become the hash of their digests; the trees' tops are the
leaves of one more tree, whose top is the root. A document's proof is the
digests beside its way up. Proofs are made for many leaves at once: a block of
leaves first works out which nodes none of them can derive, fetches each of those
once, derives all nodes in between, and cuts the single proofs from them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlane.llm.storage import stored
from marketlane.operators.ranks import with_positions

#: Neighbouring nodes that are hashed together.
FAN = 16
#: Leaves that are proven together; a whole subtree, so that few nodes are missing if all its leaves take part.
BLOCK = FAN ** 3
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree over the tops of all others.
TOP = "top"


class Manifest(NamedTuple):
    """Stored tables of the leaves (tree, place, size, doc_id, copy, leaf), the inner and top nodes, and the trees."""

    leaves: DataFrame
    nodes: DataFrame  # tree, level, place, digest
    trees: DataFrame  # tree, seat: its place in the top tree
    count: int  # of trees
    root: str | None
    columns: tuple[str, ...]


def leaf_digest(columns: Iterable[str]) -> Column:
    """The hash of a row: each value as text after its length in bytes, a null as a dash."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digests(docs: DataFrame, columns: Iterable[str], *more: Column) -> DataFrame:
    """``doc_id``, a row's number among those that share the id, and its hash."""
    slim = docs.select("doc_id", *more, leaf_digest(columns).alias("leaf"))
    return slim.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("leaf")))


def _levels(leaves: DataFrame, most: int) -> Iterator[DataFrame]:
    """The nodes above ``leaves`` (tree, place, size, digest), one table a level; trees end where one node is left."""
    nodes, level = leaves, 0
    while most > 1:
        run = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda n: n["digest"])  # FAN digests
        nodes = stored(nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / FAN).alias("place"))
                       .agg(F.ceil(F.max("size") / FAN).alias("size"), F.sha2(F.concat_ws("", run), 256).alias("digest")), "nodes")
        level, most = level + 1, -(-most // FAN)
        yield nodes.withColumn("level", F.lit(level))


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    tops = leaves.where("size = 1").select("tree", "digest")
    for nodes in levels:
        tops = tops.unionByName(nodes.where("size = 1").select("tree", "digest"))
    return tops


def build_manifest(docs: DataFrame, group: str = "source", columns: tuple[str, ...] = COLUMNS) -> Manifest:
    """The manifest of ``docs``: a tree for each value of ``group``, its leaves by ``doc_id``, and the root over all.

    Trees stand in the order of their values, that of null first. Rows without an id come
    first in their tree; rows that share one stand side by side in the order of their
    hashes. An empty table has no root. Columns beside ``columns`` don't matter.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    placed = with_positions(_digests(docs, columns, tree.alias("tree")), ["tree"], ["doc_id", "leaf"])
    leaves = stored(placed.select("tree", F.col("_pos").alias("place"), F.col("_n").alias("size"), "doc_id", "copy", "leaf"), "leaves")
    as_nodes = leaves.select("tree", "place", "size", F.col("leaf").alias("digest"))
    levels = list(_levels(as_nodes, leaves.agg(F.max("size")).first()[0] or 0))

    tops = stored(with_positions(_tops(as_nodes, levels).withColumn("all", F.lit(0)), ["all"], ["tree"])
                  .select("tree", F.col("_pos").alias("seat"), F.col("_n").alias("size"), "digest"), "tops")
    count = tops.count()
    seats = tops.select(F.lit(TOP).alias("tree"), F.col("seat").alias("place"), "size", "digest")
    above = list(_levels(seats, count))
    root = _tops(seats, above).first()
    nodes = as_nodes.withColumn("level", F.lit(0)).unionByName(seats.withColumn("level", F.lit(0)))
    for part in [*levels, *above]:
        nodes = nodes.unionByName(part)
    return Manifest(leaves, nodes.select("tree", "level", "place", "digest"), tops.select("tree", "seat"), count,
                    root and root["digest"], columns)


def missing_nodes(places: Iterable[int], size: int) -> Iterator[tuple[int, int]]:
    """``(level, place)`` of the fewest nodes needed to derive the top of a tree of ``size`` leaves from those at ``places``."""
    known, level = set(places), 0
    while size > 1:
        above = {p // FAN for p in known}
        yield from ((level, p) for run in above for p in range(run * FAN, min(run * FAN + FAN, size)) if p not in known)
        known, size, level = above, -(-size // FAN), level + 1


def _beside_seat(count: int) -> Column:
    """:func:`missing_nodes` for one leaf, ``seat``, of the top tree."""
    nodes, level = [F.array().cast("array<struct<level: int, place: long>>")], 0
    while count > 1:
        place = F.floor(F.col("seat") / FAN ** level)
        run = F.floor(place / FAN) * FAN
        others = F.filter(F.sequence(run, F.least(run + FAN, F.lit(count)) - 1), lambda p: p != place)
        nodes.append(F.transform(others, lambda p: F.struct(F.lit(level).alias("level"), p.alias("place"))))
        level, count = level + 1, -(-count // FAN)
    return F.flatten(F.array(*nodes))


class Ways:
    """The ways from some leaves of a tree to its top: what stands beside each node on them."""

    def __init__(self, digests: dict[tuple[int, int], str], size: int):
        self.runs: list[dict[int, str]] = []
        level, known = 0, {p for at, p in digests if at == 0}
        while size > 1:
            runs = {run: "".join(digests[level, p] for p in range(run * FAN, min(run * FAN + FAN, size)))
                    for run in {p // FAN for p in known}}
            self.runs.append(runs)
            size, level = -(-size // FAN), level + 1
            for run, held in runs.items():
                digests[level, run] = sha256(held.encode()).hexdigest()
            known = {p for at, p in digests if at == level}
        self.top = digests[level, 0]
        self._above: dict[int, str] = {}

    def beside(self, place: int) -> str:
        """The digests beside the way from ``place`` up, level by level."""
        if not self.runs:
            return ""
        run = place // FAN
        if run not in self._above:
            self._above[run] = "".join(self._others(level, place // FAN ** level) for level in range(1, len(self.runs)))
        return self._others(0, place) + self._above[run]

    def _others(self, level: int, place: int) -> str:
        held, at = self.runs[level][place // FAN], place % FAN * 64
        return held[:at] + held[at + 64:]

    def fold(self, place: int, digest: str) -> str:
        """The top that follows if ``digest`` stood at ``place``."""
        for runs in self.runs:
            held, at = runs[place // FAN], place % FAN * 64
            digest, place = sha256((held[:at] + digest + held[at + 64:]).encode()).hexdigest(), place // FAN
        return digest


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: its leaf, subroot, proof and root in the manifest, and whether it is still the same.

    ``folded_root`` is the root that follows from the row as it is now and the proof;
    ``verified`` says whether that is the manifest's. A row that the manifest has no id
    for has nulls there and is not verified. ``docs`` may be any part of the dataset; rows
    that share an id are told apart by the order of their hashes.
    """
    now = _digests(docs, manifest.columns).select("doc_id", "copy", F.col("leaf").alias("now"))
    leaves = manifest.leaves.select(F.col("doc_id").alias("id"), F.col("copy").alias("nth"), "tree", "place", "size", "leaf")
    found = stored(now.join(leaves, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("nth")), "left")
                   .select("doc_id", "now", "tree", "place", "size", "leaf", F.floor(F.col("place") / BLOCK).alias("block")), "found")
    known, count, root = found.where("tree is not null"), manifest.count, manifest.root

    def lacking(key: tuple[pa.Scalar, ...], leaves: pa.Table) -> pa.Table:
        need = list(missing_nodes(leaves["place"].to_pylist(), leaves["size"][0].as_py()))
        return pa.table({"tree": pa.array([key[0].as_py()] * len(need), pa.string()), "block": pa.array([key[1].as_py()] * len(need), pa.int64()),
                         "level": pa.array([n[0] for n in need], pa.int32()), "place": pa.array([n[1] for n in need], pa.int64())})

    # Beside a tree's own nodes, a block needs those next to the tree's way up the top tree.
    blocks = known.select("tree", "block").distinct().join(manifest.trees, "tree")
    need = (known.groupBy("tree", "block").applyInArrow(lacking, "tree string, block long, level int, place long")
            .select("tree", "block", F.col("tree").alias("of"), "level", "place")
            .unionByName(blocks.select("tree", "block", F.lit(TOP).alias("of"), F.explode(_beside_seat(count)).alias("n"))
                         .select("tree", "block", "of", "n.*")))
    fetched = (need.join(manifest.nodes.withColumnRenamed("tree", "of"), ["of", "level", "place"])
               .select("tree", "block", F.col("of") == TOP, "level", "place", "digest").toDF("tree", "block", "top", "level", "place", "digest")
               .unionByName(blocks.select("tree", "block", F.lit(True).alias("top"), F.lit(-1).alias("level"),
                                          F.col("seat").alias("place"), F.lit("").alias("digest"))))

    def prove(leaves: pa.Table, nodes: pa.Table) -> pa.Table:
        own, top, seat = {}, {}, 0
        for is_top, level, place, digest in zip(*[nodes[c].to_pylist() for c in ("top", "level", "place", "digest")]):
            if level < 0:
                seat = place
            else:
                (top if is_top else own)[level, place] = digest
        places, before, after = (leaves[c].to_pylist() for c in ("place", "leaf", "now"))
        own.update(((0, p), d) for p, d in zip(places, before))
        ways = Ways(own, leaves["size"][0].as_py())
        top[0, seat] = ways.top
        over = Ways(top, count)
        beyond = over.beside(seat)
        folded = [over.fold(seat, ways.fold(p, d)) for p, d in zip(places, after)]
        return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["leaf"], "subroot": [ways.top] * len(places),
                         "root": [root] * len(places), "folded_root": folded, "verified": [f == root for f in folded],
                         "proof_sha256": [sha256((ways.beside(p) + beyond).encode()).hexdigest() for p in places]})

    proven = known.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(
        prove, "doc_id long, leaf string, subroot string, root string, folded_root string, verified boolean, proof_sha256 string")
    unknown = found.where("tree is null").select("doc_id", "leaf", F.lit(False).alias("verified"))
    return proven.unionByName(unknown, allowMissingColumns=True)
