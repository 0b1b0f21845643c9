"""Removal of passages that an earlier document already has.

Texts are cut into lines: at line feeds, and within long lines at places that
depend on the words alone, so that a passage is cut alike wherever it stands.
Neighbouring lines that just reach the least length of a passage form a run, and
a run is deleted where an earlier document has the same one. Every longer passage
is made up of such runs, whatever its order, place or number of copies in either
document, and lines that only occur scattered over earlier documents stay.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.storage import HashFilter, stored
from marketlane.llm.text import SPACE, Hasher, mix, owners, runs, small_batches, text_blocks
from marketlane.sources.tables import read_table

#: A common passage of at least so many words is deleted.
LEAST_WORDS = 24
#: Long lines are cut after a word whose hash is the lowest among this many words on either side.
SIDE = 4

_U = np.uint64


class Lines(NamedTuple):
    """The lines of a block's texts: text ``i`` has lines ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    words: np.ndarray  # how many words a line has
    starts: np.ndarray  # of its first word, in bytes
    first: np.ndarray


def cut_lines(data: np.ndarray, bounds: np.ndarray) -> Lines:
    """Cut texts into lines. A line's hash covers its words."""
    starts, ends = runs(data, ~SPACE)
    if not len(starts):
        return Lines(*[np.empty(0, np.int64)] * 3, np.zeros(len(bounds), np.int64))
    hashes = Hasher(data)(starts, ends)
    row = np.cumsum(data == 10)[starts]
    low = np.zeros(len(starts), bool)
    if len(starts) > 2 * SIDE:
        center = slice(SIDE, -SIDE)
        low[center] = row[:-2 * SIDE] == row[2 * SIDE:]
        for k in range(1, SIDE + 1):
            low[center] &= hashes[center] < hashes[SIDE + k:len(hashes) - SIDE + k]
            low[center] &= hashes[center] < hashes[SIDE - k:-SIDE - k]
    head = np.concatenate([[True], (row[1:] != row[:-1]) | low[:-1]])
    at = np.flatnonzero(head)
    place = np.arange(len(starts)) - at[np.cumsum(head) - 1]
    lines = np.add.reduceat(mix(hashes + place.astype(_U) * _U(0x9E3779B97F4A7C15)), at)
    first = owners(bounds, starts[at])
    return Lines(mix(lines).astype(np.int64), np.diff([*at, len(starts)]), starts[at], first)


def longest_rise(values: list[int]) -> list[int]:
    """Places of a longest strictly rising subsequence, the heart of patience diff."""
    tops, places, before = [], [], []
    for i, value in enumerate(values):
        k = bisect_left(tops, value)
        before.append(places[k - 1] if k else -1)
        tops[k:k + 1], places[k:k + 1] = [value], [i]
    out, i = [], places[-1] if places else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


class Runs(NamedTuple):
    """Neighbouring lines ``starts[i]:ends[i]`` of a text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def shortest_runs(hashes: np.ndarray, words: np.ndarray, first: np.ndarray, least: int) -> tuple[Runs, Runs]:
    """The shortest runs of at least ``least`` words from each line on, and those up to each line that differ from them.

    Text ``i`` has lines ``first[i]:first[i + 1]``. The runs within any passage of that length cover all its lines.
    """
    total = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    hasher = Hasher(hashes.astype(_U))
    low, high = np.repeat(first[:-1], np.diff(first)), np.repeat(first[1:], np.diff(first))
    starts = np.arange(len(words))
    ends = np.searchsorted(total, total[:-1] + least)
    fits = ends <= high
    onward = starts[fits], ends[fits]
    ends = starts + 1
    starts = np.searchsorted(total, total[1:] - least, "right") - 1
    fits = starts >= low
    starts, ends = starts[fits], ends[fits]
    differ = total[ends - 1] - total[starts] >= least  # a shorter run from the same line would do
    upto = starts[differ], ends[differ]
    return tuple(Runs(a, b, hasher(a, b).astype(np.int64)) for a, b in (onward, upto))


def text_lines(text: Column) -> Column:
    """The hash and the number of words of each line."""
    @F.arrow_udf("struct<hashes: array<long>, words: array<int>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in (block for texts in batches for block in text_blocks(texts)):
            lines = cut_lines(*block)
            first = pa.array(lines.first, pa.int32())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(first, pa.array(lines.hashes)),
                                              pa.ListArray.from_arrays(first, pa.array(lines.words, pa.int32()))],
                                             ["hashes", "words"])
    return cut(text)


def _flat(hashes: pa.ListArray, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    first = hashes.offsets.to_numpy().astype(np.int64)
    return (hashes.flatten().to_numpy(zero_copy_only=False), words.flatten().to_numpy(zero_copy_only=False), first - first[0])


def _shared_runs(found: DataFrame, least: int) -> DataFrame:
    """``(doc_id, text_key, line, size, hash)`` of the runs that more than one document may have."""
    @F.arrow_udf("array<long>")
    def onward(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lists in batches:
            hashes, words, first = _flat(*lists)
            runs_, _ = shortest_runs(hashes, words, first, least)
            yield pa.ListArray.from_arrays(pa.array(np.searchsorted(runs_.starts, first), pa.int32()), pa.array(runs_.hashes))

    spread = (found.select("doc_id", F.explode(onward("hashes", "words")).alias("hash"))
              .groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")))
    repeated = HashFilter(spread.where("low < high").select("hash"))

    @F.arrow_udf("array<struct<line: int, size: int, hash: long>>")
    def pick(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lists in batches:
            hashes, words, first = _flat(*lists)
            onward_, upto = shortest_runs(hashes, words, first, least)
            held = np.zeros(len(words), bool)
            held[onward_.starts] = repeated.may_hold(onward_.hashes)
            # Documents that share a run share the shortest one from its first line, too.
            starts, ends, keys = (np.concatenate([a[held[onward_.starts]], b[held[upto.starts]]]) for a, b in zip(onward_, upto))
            order = np.argsort(starts, kind="stable")
            starts, ends, keys = starts[order], ends[order], keys[order]
            place = starts - first[np.searchsorted(first, starts, "right") - 1]
            rows = pa.StructArray.from_arrays([pa.array(place, pa.int32()), pa.array(ends - starts, pa.int32()), pa.array(keys)],
                                              ["line", "size", "hash"])
            yield pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, first), pa.int32()), rows)

    return found.select("doc_id", "text_key", F.explode(pick("hashes", "words")).alias("at")).select("doc_id", "text_key", "at.*")


def remove_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the passages that a document of a smaller id has, and what was removed.

    Adds ``removed_words`` and ``copied_from``, the ids of the earlier documents. A
    text that repeats one wholly becomes empty. Null texts stay null. Rows without
    an id take no part, and rows that share an id are not compared with each other.
    """
    key = F.xxhash64("text")
    found = stored(small_batches(docs).where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
                   .select("doc_id", key.alias("text_key"), text_lines(F.col("text")).alias("lines"))
                   .select("doc_id", "text_key", "lines.*"), "lines")
    shared = stored(_shared_runs(found, least_words), "shared-runs")
    first = shared.groupBy("hash").agg(F.min("doc_id").alias("other_id"))
    matches = (shared.join(first, "hash").where(F.col("other_id") < F.col("doc_id"))
               .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.struct("line", "size", "other_id").alias("match"))
               .distinct().groupBy("_id", "_key").agg(F.collect_list("match").alias("_matches")))  # at most two a line

    @F.arrow_udf("struct<text: string, removed_words: int, copied_from: array<long>>")
    def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            out, row = [], 0
            for data, bounds in text_blocks(texts):
                lines = cut_lines(data, bounds)
                for i in range(len(bounds) - 1):
                    matched = lists[row + i].as_py()
                    if not matched:
                        out.append(None)
                        continue
                    words = lines.words[lines.first[i]:lines.first[i + 1]]
                    starts = [*lines.starts[lines.first[i]:lines.first[i + 1]].tolist(), int(bounds[i + 1]) - 1]
                    gone = np.zeros(len(words) + 2, bool)
                    for m in matched:
                        gone[m["line"] + 1:m["line"] + m["size"] + 1] = True
                    edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
                    kept, at = [], int(bounds[i])
                    for a, b in zip(edges[::2], edges[1::2]):
                        kept.append(data[at:starts[a]].tobytes())
                        at = starts[b]
                    kept.append(data[at:bounds[i + 1] - 1].tobytes())
                    out.append({"text": b"".join(kept).decode(), "removed_words": int(words[gone[1:-1]].sum()),
                                "copied_from": sorted({m["other_id"] for m in matched})})
                row += len(bounds) - 1
            yield pa.array(out, pa.struct({"text": pa.string(), "removed_words": pa.int32(),
                                           "copied_from": pa.list_(pa.int64())}))

    joined = docs.join(matches, (F.col("doc_id") == F.col("_id")) & (key == F.col("_key")), "left")
    changed = F.when(F.col("_matches").isNotNull(), F.col("text"))  # other texts stay in the JVM
    return (joined.withColumn("_new", remove(changed, F.col("_matches")))
            .withColumns({"text": F.coalesce("_new.text", "text"),
                          "removed_words": F.coalesce("_new.removed_words", F.lit(0)),
                          "copied_from": F.coalesce("_new.copied_from", F.array().cast("array<long>"))})
            .drop("_id", "_key", "_matches", "_new"))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and the ids of those earlier ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "removed_words", "copied_from", "text")
