"""Similarity join and components against brute force."""

import random
import re

import numpy as np
import pytest

from marketlane.llm.graphs import components
from marketlane.llm.similarity import Region, first_of_each_group, link_similar, part_hashes, similar_documents, size_classes

SCHEMA = "doc_id long, text string, region long, size int"


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute_force(rows, width, percent):
    """Size and component of every row, by comparing all pairs."""
    sets = [shingles(t, width) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= percent * (len(a) + len(sets[j]) - common):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))


def made_texts(seed):
    """Groups of texts that drift apart edit by edit, so that links form chains, and short ones."""
    rng = random.Random(seed)
    word = lambda: rng.choice("The of and A to in is you that it he was for on are".split()) + rng.choice(["", "s", "ed", "ly"])
    texts = []
    for _ in range(12):
        text = [word() for _ in range(rng.choice([6, 12, 40, 120, 400]))]
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(text))
            for _ in range(rng.randint(0, 1 + len(text) // 40)):
                text[rng.randrange(len(text))] = word()
            if rng.random() < 0.3:
                text.insert(rng.randrange(len(text)), word())
    return texts + ["a", "A", "a b", "a  b\n", "", None, " \t", "a b c", "b a c"]


@pytest.mark.parametrize("width, percent, most", [(3, 90, 4_000_000), (5, 80, 4_000_000), (3, 70, 1500)])
def test_equals_brute_force(spark, width, percent, most):
    rows = list(enumerate(made_texts(width)))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA)
    assert sorted(map(tuple, link_similar(docs, width, percent, most).drop("row", "root").collect())) == brute_force(rows, width, percent)


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(4, "one two three four", 1, 1)] * 2 + [(4, "x", 1, 1), (2, "X", 1, 1), (None, "x", 1, 1)], SCHEMA)
    found = sorted(map(tuple, link_similar(docs).drop("row", "root").collect()), key=str)
    assert found == [(2, 1, 2), (4, 1, 2), (4, 1, 4), (4, 1, 4), (None, 1, None)]
    assert link_similar(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(3, text), (3, text), (5, text + " more"), (3, "other words"), (7, "other words"), (8, None), (8, None), (None, text), (9, "")]
    kept = first_of_each_group(spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA))
    assert kept.columns == ["doc_id", "text", "region", "size"]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(3, text), (3, "other words"), (8, None), (8, None), (None, text), (9, "")], key=str)


def test_linked_sets_share_a_part():
    rng = np.random.default_rng(5)
    for percent in (70, 80, 90):
        for size in [*range(2, 30), 50, 99, 100, 101, 500]:
            whole = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
            other = whole[rng.permutation(len(whole))[:-(-len(whole) * percent // 100)]]
            other.sort()
            assert len(other) == len(whole) or set(part_hashes(whole, percent)) & set(part_hashes(other, percent))
            for share in (2, 10, 97):  # of the shingles that count as rare
                a, b = (set(part_hashes(s, percent, s % np.uint64(100) < share)) for s in (whole, other))
                assert len(other) == len(whole) or a & b
    starts, _ = size_classes(90, 5000)
    assert all(np.searchsorted(starts, 10 * n // 9, "right") - np.searchsorted(starts, n, "right") <= 1 for n in range(1, 4000))


def test_region_divided_by_pivots_loses_no_link():
    rng = np.random.default_rng(2)
    sets = []
    for _ in range(40):
        held = rng.integers(0, 1 << 62, 60)
        for _ in range(8):
            held = held.copy()
            held[rng.integers(0, 60, 2)] = rng.integers(0, 1 << 62, 2)
            sets.append(np.unique(held))
    offsets = np.cumsum([0, *map(len, sets)])
    divided, direct = (Region(np.concatenate(sets), offsets, 90) for _ in range(2))
    divided.join(np.arange(len(sets)))
    direct._join_directly(np.arange(len(sets)))
    same = lambda r: {frozenset(i for i in range(len(sets)) if r.root(i) == k) for k in set(map(r.root, range(len(sets))))}
    assert same(divided) == same(direct)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(10, 30)] + [(7, 7), (30, 31), (31, 30)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in [5, *range(10, 30)]}, 30: 30, 31: 30}


def test_job(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert sorted(map(tuple, similar_documents(spark, sf0001).collect())) == brute_force(rows, 3, 90)
