"""Benchmark questions leaked into documents, also with other numbers and names.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are joined by hash with those of the benchmark, and
what fills the placeholders must change consistently along a match: then the
passage is the question itself or the same question with other parameters.
Which words are names depends on capitals and stops, so windows of the plain
words are joined too: they find a question written with other ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.storage import HashFilter, stored
from marketlane.llm.text import DIGIT, LETTER, LOWER, Hasher, byte_class, lists_of, mix, owners, runs, small_batches, text_blocks
from marketlane.sources.tables import read_table

#: Words in a window. Shorter questions of at least LEAST_WORDS words are one window of their own length.
WINDOW, LEAST_WORDS = 8, 5
#: A match in a row of so many windows, or of this share of a short question's windows, is a leak.
LEAST_WINDOWS, LEAST_SHARE = 6, 0.75
#: Words that count as units after a number.
UNITS = ("percent cent cents dollar dollars euro euros pound pounds mm cm m km inch inches foot feet yard yards mile miles "
         "mg g kg gram grams kilogram kilograms ounce ounces ton tons ml l liter liters litre litres gallon gallons "
         "second seconds minute minutes hour hours day days week weeks month months year years kmh mph degree degrees").split()

_U = np.uint64
_NUMBER, _NAME, _UNIT = mix(np.arange(1, 4, dtype=_U))
_UPPER, _STOP = byte_class(bytes(range(65, 91))), byte_class(b".!?:\n")
_WINDOWS = "array<struct<size: int, place: int, hash: long, slots: array<long>>>"


def _hashes(words: list[str]) -> np.ndarray:
    (data, bounds), = text_blocks(pa.array(words))
    return Hasher(data)(bounds[:-1], bounds[1:] - 1)


_UNIT_HASHES = np.sort(_hashes(UNITS))


def template(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block, its template words, which of them are placeholders, and where each text's words begin.

    A capitalised word inside a sentence is a name. Marks and case are ignored otherwise.
    """
    lower = LOWER[data]
    mark = np.flatnonzero(data == 0xE2)  # U+2000 to U+207F, such as curly quotes and dashes, have three bytes
    mark = mark[data[mark + 1] & 0xFE == 0x80]
    lower[mark[:, None] + np.arange(3)] = 32
    starts, ends = runs(lower, LETTER | DIGIT)
    words = Hasher(lower)(starts, ends)
    letters = np.concatenate([[0], np.cumsum(LETTER[data], dtype=np.int32)])
    stops = np.concatenate([[0], np.cumsum(_STOP[data], dtype=np.int32)])
    number = letters[ends] == letters[starts]
    after_number, inside = np.zeros(len(words), bool), np.zeros(len(words), bool)
    after_number[1:] = number[:-1]
    inside[1:] = stops[starts[1:]] == stops[ends[:-1]]
    unit = np.flatnonzero(after_number & ~number)
    unit = unit[np.isin(words[unit], _UNIT_HASHES)]
    name = inside & _UPPER[data[starts]]
    out = np.where(number, _NUMBER, np.where(name, _NAME, words))
    out[unit] = _UNIT
    return words, out, out != words, owners(bounds, starts)


def template_windows(text: Column, sizes: list[int], wanted: HashFilter | None = None) -> Column:
    """Windows of ``sizes`` words with their place, hash and slot values, as template and as plain words.

    Slot values are the words that fill placeholders, and 0 for other words. Documents'
    windows, cut with ``wanted``, have all their words there, as the benchmark's windows
    tell which count. A window without placeholders comes once. With ``wanted``, only windows whose hash it may hold. Without it, only windows of
    the full size, or the whole text as one window if it is shorter.
    """
    @F.arrow_udf(_WINDOWS)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for data, bounds in (block for texts in batches for block in text_blocks(texts)):
            words, templates, filled, first = template(data, bounds)
            slots = words if wanted is not None else np.where(filled, words, _U(0))
            before = np.concatenate([[0], np.cumsum(filled)])
            text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
            found = []
            for size in sizes:
                places = max(0, len(words) - size + 1)
                whole = text_of[:places] == text_of[size - 1:size - 1 + places]
                if wanted is None and size < WINDOW:
                    whole &= np.diff(first)[text_of[:places]] == size
                for kind in (templates, words):
                    total = np.full(places, size, _U)
                    for k in range(size):
                        total = total * _U(0x9E3779B97F4A7C15) + kind[k:places + k]
                    hashes = mix(total).astype(np.int64)
                    taken = whole if wanted is None else whole & wanted.may_hold(hashes)
                    if kind is words:
                        taken = taken & (before[size:size + places] > before[:places])
                    found += [(text_of[a], size, a - first[text_of[a]], hashes[a], slots[a:a + size].astype(np.int64))
                              for a in np.flatnonzero(taken)]
            found.sort(key=lambda w: w[0])
            of, size, place, hashes, values = zip(*found) if found else [()] * 5
            windows = pa.StructArray.from_arrays(
                [pa.array(size, pa.int32()), pa.array(place, pa.int32()), pa.array(hashes, pa.int64()), lists_of(list(values))],
                ["size", "place", "hash", "slots"])
            yield pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(first))), pa.int32()), windows)
    return cut(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, windows, share, same_values)`` for each document and question it holds.

    ``share`` is the part of the question's windows that match in a row, and
    ``same_values`` tells the question itself from one with other parameters. Null
    texts, rows without an id and questions of under five words match nothing.
    """
    sizes = list(range(LEAST_WORDS, WINDOW + 1))
    items = (benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text").distinct()
             .withColumn("windows", template_windows(F.col("text"), sizes))
             .select("item_id", F.size(F.array_distinct("windows.place")).alias("total"), F.explode("windows").alias("w"))
             .select("item_id", "total", F.col("w.size").alias("size"), F.col("w.place").alias("item_place"),
                     F.col("w.hash").alias("hash"), F.col("w.slots").alias("item_slots")))
    items = stored(items, "benchmark-windows")
    used = sorted(r["size"] for r in items.select("size").distinct().collect()) or [WINDOW]  # at most four sizes
    windows = template_windows(F.col("text"), used, HashFilter(items.select("hash"), bits=22))
    hits = (small_batches(docs).where(F.col("doc_id").isNotNull()).select("doc_id", F.explode(windows).alias("w"))
            .select("doc_id", F.col("w.place").alias("place"), F.col("w.hash").alias("hash"), F.col("w.slots").alias("slots")))

    pair = F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["item_slots"] != 0)
    pairs = F.array_distinct(F.flatten(F.collect_list(pair)))  # at most the question's words
    runs_ = (hits.join(items, "hash")
             .groupBy("doc_id", "item_id", "total", (F.col("place") - F.col("item_place")).alias("shift"))
             .agg(F.count_distinct("item_place").alias("windows"), pairs.alias("pairs")))
    consistent = F.size("pairs") == F.size(F.array_distinct("pairs.item_slots"))  # two values may get the same new one
    enough = F.least(F.lit(LEAST_WINDOWS), F.ceil(F.col("total") * LEAST_SHARE))
    same = F.forall("pairs", lambda p: p["item_slots"] == p["slots"])
    return (runs_.where(consistent & (F.col("windows") >= enough))
            .groupBy("doc_id", "item_id")
            .agg(F.max("windows").alias("windows"), F.max(F.col("windows") / F.col("total")).alias("share"),
                 F.max(same).alias("same_values")))


def leaked_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold a benchmark question, with the question."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
