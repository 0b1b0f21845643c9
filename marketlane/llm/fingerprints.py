"""Near copies by word fingerprints of 64 bits.

A fingerprint holds the majority of each bit over the hashes of a text's
shingles, so that texts with mostly equal shingles differ in few bits. To find
all fingerprints within a number of differing bits, they are first divided by
the parts that such a pair can't help sharing. Inside each cell the fingerprints
form a binary trie that is joined with itself: pairs of nodes go down together,
add up the bits in which they differ, and end where the budget is exceeded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.graphs import components
from marketlane.llm.storage import join_counted, stored
from marketlane.llm.text import LOWER, SPACE, owners, runs, small_batches, text_blocks
from marketlane.sources.tables import read_table

#: Fingerprints that one task joins at once; a larger cell is cut into blocks, and every pair of blocks is joined.
CELL = 1 << 16
#: Shingles hashed at once, so that a very long text takes no more memory than others.
PIECE = 1 << 17
#: Node pairs that go down one level at once, and pairs of fingerprints below which two nodes are compared directly.
FRONT, LEAF = 1 << 15, 32

_U = np.uint64
_LANES = _U(0x0101010101010101)


def shingle_edges(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block's texts, lower-cased with a space after each, where shingles start and end, and how many each text has."""
    starts, ends = runs(data, ~SPACE)
    inside = ~SPACE[data]
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    words = np.where(inside, LOWER[data], np.uint8(32))[kept].tobytes()
    at = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    first = owners(bounds, starts)
    held = np.diff(first)
    count = np.maximum(held - width + 1, np.minimum(held, 1))
    word = np.arange(count.sum()) + np.repeat(first[:-1] - np.cumsum(count) + count, count)
    return words, at[word], at[np.minimum(word + width, np.repeat(first[1:], count))] - 1, count


def fingerprints(data: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """One fingerprint for each text: the bits set in over half of its shingles' hashes."""
    words, starts, ends, count = shingle_edges(data, bounds, width)
    ones = np.zeros((len(count), 64), np.int64)
    owner = np.repeat(np.arange(len(count)), count)
    for at in range(0, len(starts), PIECE):
        edges = zip(starts[at:at + PIECE].tolist(), ends[at:at + PIECE].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(words[a:b], 42) for a, b in edges), _U)
        text = owner[at:at + PIECE]
        # Eight counters share a word, each a byte, so sums are taken over at most 255 hashes of a text.
        new = np.flatnonzero(np.diff(text, prepend=-1))
        place = np.arange(len(text)) - np.repeat(new, np.diff([*new, len(text)]))
        heads = np.flatnonzero(place % 255 == 0)
        for bit in range(8):
            sums = np.add.reduceat(hashes >> _U(bit) & _LANES, heads)
            np.add.at(ones, (text[heads], slice(bit, None, 8)), sums.view(np.uint8).reshape(-1, 8))
    return np.packbits(2 * ones > count[:, None], axis=1, bitorder="little").view(_U).ravel()


def fingerprint(text: Column, width: int) -> Column:
    """The fingerprint of each text as a signed 64-bit number; a text without words has 0."""
    @F.arrow_udf("long")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [fingerprints(*block, width) for block in text_blocks(texts)]
            yield pa.array(np.concatenate([np.empty(0, _U), *found]).view(np.int64))
    return compute(text)


def near_pairs(values: np.ndarray, bounds: np.ndarray, budget: int, leaf: int = LEAF) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of values in one cell that differ in at most ``budget`` bits.

    Cell ``i`` holds the distinct, ascending ``values[bounds[i]:bounds[i + 1]]``. A node of its
    trie is a range of them; ``a:b`` and ``c:d`` below are the two nodes of a pair.
    """
    zeros: dict[int, np.ndarray] = {}
    stack = [(63, np.array([bounds[:-1], bounds[1:], bounds[:-1], bounds[1:], np.zeros(len(bounds) - 1, np.int64)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONT:
            stack.append((bit, pairs[:, FRONT:]))
            pairs = pairs[:, :FRONT]
        a, b, c, d, _ = pairs
        size = (b - a) * (d - c)
        near = size <= leaf
        if near.any():
            wide, size = np.repeat((d - c)[near], size[near]), size[near]
            place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            i, j = np.repeat(a[near], size) + place // wide, np.repeat(c[near], size) + place % wide
            linked = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= budget)
            yield i[linked], j[linked]
        if near.all():
            continue
        a, b, c, d, errors = pairs[:, ~near]
        if bit not in zeros:
            zeros[bit] = np.concatenate([[0], np.cumsum(values >> _U(bit) & _U(1) == 0)])
        left, right = a + zeros[bit][b] - zeros[bit][a], c + zeros[bit][d] - zeros[bit][c]
        other = a != c  # a node paired with itself has its two halves meet once
        down = np.concatenate([np.array([a, left, c, right, errors]), np.array([left, b, right, d, errors]),
                               np.array([a, left, right, d, errors + 1]),
                               np.array([left, b, c, right, errors + 1])[:, other]], axis=1)
        a, b, c, d, errors = down
        stack.append((bit - 1, down[:, (a < b) & (c < d) & (errors <= budget)]))


def forest(values: np.ndarray, bounds: np.ndarray, budget: int, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same values as all near pairs do, fewer than there are values."""
    root = np.arange(len(values))
    for i, j in near_pairs(values, bounds, budget, leaf):
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    order = np.argsort(root, kind="stable")
    same = root[order[1:]] == root[order[:-1]]
    return order[:-1][same], order[1:][same]  # chains, so that no value has many links


def _links(cells: DataFrame, budget: int) -> DataFrame:
    """``(a, b)``: links within each cell of ``cells`` (cell, fingerprint)."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(cell: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
            bounds = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
            order = np.lexsort([value, cell])
            a, b = forest(value[order], bounds, budget)
            value = value[order].view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(value[a]), pa.array(value[b])], ["a", "b"])

        cell, value = np.empty(0, np.int64), np.empty(0, _U)
        for batch in batches:
            cell = np.concatenate([cell, batch.column(0).to_numpy()])
            value = np.concatenate([value, batch.column(1).to_numpy().view(_U)])
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on in the next batch
            if whole >= CELL:
                yield linked(cell[:whole], value[:whole])
                cell, value = cell[whole:], value[whole:]
        if len(cell):
            yield linked(cell, value)
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(join, "a long, b long")


def link_fingerprints(prints: DataFrame, budget: int = 3, most: int = CELL) -> DataFrame:
    """``(node, root)`` for every fingerprint linked to another; ``prints`` holds distinct ones in ``fingerprint``.

    Of ``budget + 1`` parts, two linked fingerprints share at least one wholly, so each
    part's value is a cell. Cells of more than ``most`` fingerprints are cut into blocks.
    """
    edges = [64 * k // (budget + 1) for k in range(budget + 2)]
    parts = F.array(*[F.struct(F.lit(k).alias("part"), F.shiftrightunsigned("fingerprint", low)
                               .bitwiseAND(F.lit((1 << high - low) - 1 if high - low < 64 else -1)).alias("value"))
                      for k, (low, high) in enumerate(zip(edges, edges[1:]))])
    members = prints.select("fingerprint", F.explode(parts).alias("at")).select("fingerprint", "at.*")
    crowded = (members.groupBy("part", "value").agg(F.ceil(F.count("*") / most).alias("blocks")).where("blocks > 1"))
    members = members.join(crowded, ["part", "value"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    members = members.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))})
    cell = F.xxhash64("part", "value", F.least("own", "other"), F.greatest("own", "other"))
    return components(_links(members.select(cell.alias("cell"), "fingerprint"), budget))


def group_near_copies(docs: DataFrame, width: int = 5, budget: int = 3, most: int = CELL) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints over shingles of ``width`` words differ in at
    most ``budget`` bits; ``component_id`` is the smallest id reachable by links. Texts
    that are null or have no word have the fingerprint 0, which links like any other.
    Rows without an id get a fingerprint, link with nothing and have no component; rows
    that share an id share the component of the smallest one.
    """
    prints = stored(small_batches(docs).select("doc_id", fingerprint(F.col("text"), width).alias("fingerprint")), "fingerprints")
    named = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("_rows")), "distinct")
    groups = link_fingerprints(named.where("doc_id is not null").select("fingerprint"), budget, most)
    rooted = stored(named.join(groups, F.col("fingerprint") == F.col("node"), "left")
                    .select("fingerprint", "doc_id", F.col("_rows").alias("copies"), F.coalesce("root", "fingerprint").alias("root")),
                    "fingerprint-groups")
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("_rows"))
    found = stored(join_counted(rooted, least, "root", rooted.count())
                   .select("fingerprint", "component_id", F.col("copies").alias("_rows")), "fingerprint-components")
    return (join_counted(prints, found, "fingerprint", prints.count())
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in at most three bits."""
    return group_near_copies(read_table(spark, root, "documents").select("doc_id", "text"), width=3)
