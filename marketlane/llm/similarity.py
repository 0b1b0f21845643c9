"""Exact similarity join of documents by the Jaccard measure of their word shingles.

One minus the Jaccard similarity is a distance, so pivots can divide the work:
a document belongs to the region of its nearest pivot, and by the triangle
inequality only documents near a border must be copied into the regions beyond
it to keep every link inside some region. Regions are divided again until they
are small, and small ones are joined directly.

Unrelated texts all lie at a distance of about one from each other and from any
pivot, so the first division uses pivots in parts of the shingle space: two sets
that differ in at most k shingles agree wholly in one of k + 1 parts. Documents
that agree in a part belong together, and what is so connected forms a region.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlane.llm.graphs import components
from marketlane.llm.storage import HashFilter, stored
from marketlane.llm.text import LOWER, SPACE, Hasher, lists_of, mix, owners, runs, small_batches, text_blocks
from marketlane.sources.tables import read_table

#: Shingles that one task joins at once; larger regions are divided across tasks.
REGION_SHINGLES = 2_000_000
#: Documents that are joined directly inside a task, and pivots that divide larger regions.
SMALL, PIVOTS = 64, 8
#: How often a region is divided before it is joined block by block.
DIVISIONS = 3
#: Sets of large regions that must hold a shingle for it to count as common.
COMMON = 16

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text of a block; a shorter text is one shingle, an empty one has none."""
    starts, ends = runs(data, ~SPACE)
    words = Hasher(LOWER[data])(starts, ends)
    first = owners(bounds, starts)
    total = np.full(max(0, len(words) - width + 1), width, _U)
    for k in range(width):
        total = total * _STEP + words[k:len(total) + k]
    hashes, out = mix(total), []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(hashes[a:b - width + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, _U)
            for k in range(a, b):
                whole = whole * _STEP + words[k]
            out.append(mix(whole))
    return out


@cache
def size_classes(percent: int, upto: int) -> tuple[np.ndarray, np.ndarray]:
    """First set size of each class, and the most shingles in which linked sets can differ if the smaller is in it.

    Classes are as wide as linked sets can differ in size, so a set links only into its own and the next ones.
    """
    starts = [1, 2]
    while starts[-1] <= upto:
        starts.append(max(starts[-1] + 1, 100 * (starts[-1] - 1) // percent + 1))
    starts = np.array(starts)
    return starts[:-1], (starts[1:] - 1) * (100 - percent) // percent


def part_hashes(shingles: np.ndarray, percent: int, rare: np.ndarray | None = None) -> np.ndarray:
    """One hash for each part of the shingle space and what the set has there, by the classes it can link in.

    Linked sets share at least one of them. With ``rare``, a choice of shingles that is
    made alike for all sets, only those are looked at where they fill enough parts.
    """
    starts, differ = size_classes(percent, 1 << max(10, len(shingles).bit_length()))
    own = int(np.searchsorted(starts, len(shingles), "right")) - 1
    out = [np.empty(0, _U)]
    for kind in {max(own - 1, 0), own}:
        most = int(differ[kind])
        if most == 0:
            continue  # only equal sets link, and those are one already
        parts = most + 1 + most // 16
        for salt, chosen in enumerate([shingles] if rare is None else [shingles[rare], shingles]):
            place = ((chosen >> _U(32)) * _U(parts)) >> _U(32)
            labels, first = np.unique(place, return_index=True)
            sums = np.concatenate([np.zeros(1, _U), np.cumsum(mix(chosen + _STEP))])
            held = sums[np.append(first[1:], len(chosen))] - sums[first] if len(chosen) else sums[:0]
            full = len(labels) > most  # then a linked set agrees in a part that is not empty
            if not full and chosen is shingles:
                empty = np.setdiff1d(np.arange(parts, dtype=_U), labels)
                labels, held = np.concatenate([labels, empty]), np.concatenate([held, np.zeros(len(empty), _U)])
            out.append(mix(held * _STEP + labels * _U(parts * 2 + 1) + _U(2 * kind + (salt if rare is not None else 0))))
            if full:
                break
    return np.concatenate(out)


def describe_sets(text: Column, width: int, percent: int) -> Column:
    """``struct(size, fingerprint, parts)`` of a text's shingle set; a task gives the parts of equal sets once."""
    @F.arrow_udf("struct<size: long, fingerprint: long, parts: array<long>>")
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen: set[int] = set()
        for block in (block for texts in batches for block in text_blocks(texts)):
            sizes, prints, parts = [], [], []
            for shingles in shingle_sets(*block, width):
                sizes.append(len(shingles))
                held = int(mix(np.array([mix(shingles).sum() + _U(len(shingles))]))[0]) - (1 << 63)
                prints.append(held if len(shingles) else None)
                new = len(shingles) and held not in seen
                parts.append(part_hashes(shingles, percent).astype(np.int64) if new else np.empty(0, np.int64))
                seen.add(held)
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), lists_of(parts)],
                                             ["size", "fingerprint", "parts"])
    return describe(text)


class Region:
    """The shingle sets of one region: set ``i`` is ``shingles[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray, percent: int):
        _, self.shingles = np.unique(shingles, return_inverse=True)
        self.offsets, self.sizes, self.percent = offsets, np.diff(offsets), percent
        self.reach = 1 - percent / 100 + 1e-9
        self.roots = np.arange(len(self.sizes))
        self._mark = np.zeros(len(shingles) + 1, np.int32)

    def distances(self, pivot: int) -> tuple[np.ndarray, np.ndarray]:
        """Distance of every set to one of them, and which are linked to it, decided in whole numbers."""
        held = self.shingles[self.offsets[pivot]:self.offsets[pivot + 1]]
        self._mark[held] = 1
        common = np.add.reduceat(self._mark[self.shingles], self.offsets[:-1])
        self._mark[held] = 0
        union = self.sizes + self.sizes[pivot] - common
        return 1 - common / union, 100 * common >= self.percent * union

    def root(self, i: int) -> int:
        while self.roots[i] != i:
            self.roots[i] = i = self.roots[self.roots[i]]
        return i

    def join(self, members: np.ndarray) -> None:
        """Link the given sets: divide them while that makes them fewer, then join what is left."""
        if len(members) > SMALL:
            groups = self._sharing_rare_shingles(members)
            if max(map(len, groups), default=0) == len(members):
                groups = self._near_pivots(members)
            if groups is not None:
                for group in groups:
                    self.join(group)
                return
        self._join_directly(members)

    def _sharing_rare_shingles(self, members: np.ndarray) -> list[np.ndarray]:
        """Groups of sets connected by their rarest shingles; linked sets share one among the few they can differ in."""
        sizes = self.sizes[members]
        owner = np.repeat(np.arange(len(members)), sizes)
        begin = np.cumsum(sizes) - sizes
        shingles = self.shingles[np.arange(len(owner)) + (self.offsets[members] - begin)[owner]]
        order = np.lexsort((shingles, np.bincount(shingles)[shingles], owner))
        rarest = np.arange(len(owner)) - begin[owner] <= (sizes - -(-sizes * self.percent // 100))[owner]
        shingles, owner = shingles[order][rarest], owner[rarest]
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], owner[order]
        same = np.flatnonzero(shingles[1:] == shingles[:-1])
        roots = list(range(len(members)))

        def root(i: int) -> int:
            while roots[i] != i:
                roots[i] = i = roots[roots[i]]
            return i
        for a, b in np.unique(np.stack([owner[same], owner[same + 1]], 1), axis=0).tolist():
            roots[root(a)] = root(b)
        labels = np.array([root(i) for i in range(len(members))])
        order = np.argsort(labels, kind="stable")
        groups = np.split(members[order], np.flatnonzero(np.diff(labels[order])) + 1)
        return [g for g in groups if len(g) > 1]

    def _near_pivots(self, members: np.ndarray) -> list[np.ndarray] | None:
        """The regions of a few pivots and what lies within reach of them; None if they are hardly smaller."""
        pivots, near = [int(members[0])], []
        while len(near) < PIVOTS:  # each next pivot is the set farthest from all before
            near.append(self.distances(pivots[-1])[0][members])
            pivots.append(int(members[np.min(near, 0).argmax()]))
        table = np.array(near)
        cells = table <= table.min(0) + 2 * self.reach  # a linked pair shares the cell of either's nearest pivot
        return [members[c] for c in cells] if cells.sum(1).max() < 0.8 * len(members) else None

    def _join_directly(self, members: np.ndarray) -> None:
        """Grow components from a first set each, skipping sets that by the triangle inequality reach no open one."""
        open_ = np.zeros(len(self.sizes), bool)
        open_[members] = True
        for first in members.tolist():
            if not open_[first]:
                continue
            open_[first] = False
            center, linked = self.distances(first)
            todo = [first]
            while todo:
                at = todo.pop()
                if at != first:
                    if not (np.abs(center[open_] - center[at]) <= self.reach).any():
                        continue
                    linked = self.distances(at)[1]
                for other in np.flatnonzero(linked & open_).tolist():
                    open_[other] = False
                    self.roots[self.root(other)] = self.root(first)
                    todo.append(other)


def _region_links(percent: int, members: Column) -> Column:
    """For each region, an array of fingerprints ``(a, b)``: every set and the root of its component there."""
    @F.arrow_udf("array<struct<a: long, b: long>>")
    def link(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for regions in batches:
            rows = regions.flatten()
            prints, sets = rows.field("fingerprint").to_numpy(), rows.field("shingles")
            roots, offsets = [np.empty(0, np.int64)], regions.offsets.to_numpy() - regions.offsets[0].as_py()
            values, cuts = sets.flatten().to_numpy(), sets.offsets.to_numpy() - sets.offsets[0].as_py()
            for a, b in zip(offsets[:-1], offsets[1:]):
                region = Region(values[cuts[a]:cuts[b]], cuts[a:b + 1] - cuts[a], percent)
                region.join(np.arange(b - a))
                roots.append(prints[a + np.array([region.root(i) for i in range(b - a)], np.int64)])
            pairs = pa.StructArray.from_arrays([pa.array(prints), pa.array(np.concatenate(roots))], ["a", "b"])
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)
    return link(members)


def _nearest_cells(percent: int, shingles: Column, pivots: Column) -> Column:
    """The pivots whose regions a set belongs to: its nearest one, and those beyond a border within reach."""
    @F.arrow_udf("array<int>")
    def cells(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for sets, lists in batches:
            out = []
            for own, others in zip(sets, lists):
                own = own.values.to_numpy()
                common = [np.isin(own, p.values.to_numpy(), assume_unique=True).sum() for p in others.values]
                far = np.array([1 - c / (len(own) + len(p) - c) for c, p in zip(common, others.values)])
                out.append(np.flatnonzero(far <= far.min() + 2 * (1 - percent / 100) + 1e-9))
            yield pa.array(out, pa.list_(pa.int32()))
    return cells(shingles, pivots)


def _finer_regions(members: DataFrame, percent: int) -> DataFrame:
    """Divide large regions by what their sets have beside common shingles.

    A passage that many documents share connects them without making them similar.
    Sets of which too few shingles occur in any other set of the regions link with
    nothing and go.
    """
    counts = stored(members.select(F.explode("shingles").alias("shingle")).groupBy("shingle")
                    .agg(F.count("*").alias("n")).where("n > 1"), "shingle-counts")
    repeated = HashFilter(counts.select("shingle"))
    common = HashFilter(counts.where(F.col("n") >= COMMON).select("shingle"))

    @F.arrow_udf("array<long>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in batches:
            out = []
            for held in sets:
                own = held.values.to_numpy()
                linkable = 100 * repeated.may_hold(own).sum() >= percent * len(own)
                out.append(part_hashes(own.astype(_U), percent, ~common.may_hold(own)).astype(np.int64)
                           if linkable else np.empty(0, np.int64))
            yield lists_of(out)

    regions = _connected(members.select("fingerprint", cut("shingles").alias("parts")))
    return members.select("fingerprint", "shingles").join(regions, F.col("fingerprint") == F.col("node")).select(
        F.col("root").alias("region"), "fingerprint", "shingles")


def _connected(parts: DataFrame) -> DataFrame:
    """Components (node, root) of the sets that agree in a part, from ``fingerprint`` and ``parts``."""
    return components(parts.select("fingerprint", F.explode("parts").alias("part")).select(
        F.col("fingerprint").alias("a"), F.min("fingerprint").over(Window.partitionBy("part")).alias("b")))


def _bounded_regions(members: DataFrame, percent: int, most: int) -> DataFrame:
    """``members`` (region, fingerprint, shingles) with every region of more than ``most`` shingles divided."""
    done = []
    for division in range(DIVISIONS + 1):
        total = members.groupBy("region").agg(F.sum(F.size("shingles")).alias("total"))
        large = stored(total.where(F.col("total") > most), "large-regions")
        if large.isEmpty():
            break
        done.append(members.join(large, "region", "left_anti"))
        members = members.join(large, "region")
        if division == 0:
            members = stored(_finer_regions(members, percent), "regions")
            continue
        if division < DIVISIONS:
            pivots = (members.groupBy("region", F.pmod("fingerprint", F.lit(PIVOTS)))
                      .agg(F.min_by("shingles", "fingerprint").alias("pivot"))
                      .groupBy("region").agg(F.collect_list("pivot").alias("pivots")))  # PIVOTS sets at most
            cell = F.explode(_nearest_cells(percent, F.col("shingles"), F.col("pivots")))
            members = members.join(pivots, "region").select("region", cell.alias("cell"), "fingerprint", "shingles")
        else:  # pivots no longer tell the sets apart: every pair of blocks is a region
            blocks = F.ceil(2 * F.col("total") / most)
            own = F.pmod(F.xxhash64("fingerprint"), blocks)
            other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
            members = (members.select("region", "fingerprint", "shingles", own.alias("own"), other.alias("other"))
                       .withColumn("cell", F.struct(F.least("own", "other"), F.greatest("own", "other"))))
        members = stored(members.select(F.xxhash64("region", "cell").alias("region"), "fingerprint", "shingles"), "regions")
    for part in done:
        members = members.unionByName(part.select(members.columns))
    return members


def row_key() -> Column:
    """Tells rows apart that share an id; rows that repeat each other have the same."""
    return F.xxhash64("doc_id", "text")


def link_similar(docs: DataFrame, width: int = 5, percent: int = 80, most: int = REGION_SHINGLES) -> DataFrame:
    """``(doc_id, n_shingles, component_id, row, root)`` for every row of ``docs``.

    Two documents link when the shingles of ``width`` words they share are at least
    ``percent`` of all they have; ``component_id`` is the smallest id reachable by
    links. Documents without words link with nothing, nor do rows without an id,
    whose component is null. Rows that share an id are documents of their own:
    ``row`` is their :func:`row_key`, and ``root`` tells components apart.
    """
    sets = stored(small_batches(docs).select("doc_id", row_key().alias("row"),
                              describe_sets(F.col("text"), width, percent).alias("s")).select("doc_id", "row", "s.*"), "sets")
    linkable = sets.where(F.col("doc_id").isNotNull() & F.col("fingerprint").isNotNull())
    regions = _connected(linkable)

    chosen = (linkable.join(regions, F.col("fingerprint") == F.col("node"))
              .groupBy("fingerprint", F.col("root").alias("region")).agg(F.min("row").alias("row")))
    chosen = stored(chosen, "region-members")
    wanted = HashFilter(chosen.select("row"), bits=24)

    @F.arrow_udf("array<long>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in (block for texts in batches for block in text_blocks(texts)):
            yield lists_of([s.astype(np.int64) for s in shingle_sets(*block, width)])

    @F.arrow_udf("boolean")
    def may_be_chosen(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield pa.array(wanted.may_hold(rows.to_numpy()))

    texts = docs.select(row_key().alias("row"), "text").where(may_be_chosen("row"))
    members = (texts.join(chosen, "row").select("region", "fingerprint", shingles("text").alias("shingles"))
               .dropDuplicates(["fingerprint"]))
    members = _bounded_regions(stored(members, "regions"), percent, most)
    found = members.groupBy("region").agg(F.collect_list(F.struct("fingerprint", "shingles")).alias("members"))
    links = components(found.select(F.explode(_region_links(percent, F.col("members"))).alias("l")).select("l.a", "l.b"))

    rooted = sets.join(links, F.col("fingerprint") == F.col("node"), "left").select(
        "doc_id", "row", F.col("size").alias("n_shingles"), F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.where(F.col("root").isNotNull()).groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id"))
    return rooted.join(least, "root", "left").select("doc_id", "n_shingles", component.alias("component_id"), "row", "root")


def first_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of :func:`link_similar`, the one with the smallest id.

    Rows that link with nothing all stay.
    """
    groups = stored(link_similar(docs, width, percent).where("component_id is not null and root is not null"), "groups")
    first = groups.where("doc_id = component_id").groupBy("root").agg(F.min("row").alias("first"))
    found = stored(groups.join(first, "root").groupBy(F.col("row").alias("_row"))
                   .agg(F.max(F.col("row") != F.col("first")).alias("_later"), F.count("*").alias("_times"))
                   .where("_later or _times > 1"), "copies")
    repeated = found.where("not _later")
    once = docs.join(found, row_key() == F.col("_row"), "left_anti")
    return once.unionByName(docs.join(repeated, row_key() == F.col("_row"), "left_semi").dropDuplicates(["doc_id", "text"]))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_similar(read_table(spark, root, "documents"), width=3, percent=90).drop("row", "root")
