"""Word fingerprints and their join against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlane.llm.fingerprints import fingerprint, forest, group_near_copies, link_fingerprints, near_pairs

SCHEMA = "doc_id long, text string, root long, fingerprint int"


def expected_print(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_components(prints, budget):
    """The smallest reachable id of every ``(id, fingerprint)`` with an id."""
    found = {i: i for i, _ in prints}
    while True:
        before = dict(found)
        for i, a in prints:
            found[i] = min(found[j] for j, b in prints if (a ^ b).bit_count() <= budget)
        if found == before:
            return found


def crowd(rng, size):
    """Fingerprints in drifting chains, so that many are near each other and components are long."""
    values, now = set(), rng.getrandbits(64)
    while len(values) < size:
        if rng.random() < 0.1:
            now = rng.getrandbits(64)
        for _ in range(rng.randint(1, 4)):
            now ^= 1 << rng.randrange(64)
        values.add(now)
    return sorted(values)


@pytest.mark.parametrize("budget, leaf", [(3, 0), (3, 32), (1, 1), (6, 4)])
def test_trie_finds_every_near_pair(budget, leaf):
    rng = random.Random(budget)
    values = np.array(crowd(rng, 300), np.uint64)
    cells = np.array([0, 1, 120, 121, 300])
    got = sorted((int(i), int(j)) for pair in near_pairs(values, cells, budget, leaf=max(leaf, 1)) for i, j in zip(*pair))
    want = sorted((i, j) for a, b in zip(cells, cells[1:]) for i in range(a, b) for j in range(i + 1, b)
                  if int(values[i] ^ values[j]).bit_count() <= budget)
    assert got == want
    assert len(forest(values, cells, budget)[0]) < len(values)


@pytest.mark.parametrize("most", [1 << 16, 20])
def test_components_equal_brute_force_also_in_blocks(spark, most):
    values = crowd(random.Random(7), 250)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    roots = {r["node"]: r["root"] for r in link_fingerprints(
        spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3, most).collect()}
    want = expected_components(list(zip(range(len(values)), values)), 3)
    groups, got = {}, {}
    for i, v in enumerate(signed):
        got[i] = groups.setdefault(roots.get(v, v), i)
    assert got == want


def test_documents_with_odd_rows(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("the of and to in is you that it he was for on are as with".split()) + str(rng.randrange(30))
    long = " ".join(word() for _ in range(60_000))
    base = [word() for _ in range(400)]
    texts = [" ".join(base), " ".join(base).upper(), " ".join([*base[:200], "other", *base[201:]]), long, long + " end",
             "", None, " \t\n", "one", "One", "one two", "café Éa b c", *(" ".join(word() for _ in range(50)) for _ in range(20))]
    rows = [(100 - i, t, 1, 2) for i, t in enumerate(texts)] + [(None, texts[0], 1, 2), (100, texts[0], 1, 2), (100, "one", 1, 2)]
    got = sorted(((r["doc_id"] or 0), r["fingerprint"], r["component_id"] or 0)
                 for r in group_near_copies(spark.createDataFrame(rows, SCHEMA), width=3).collect())
    prints = [(i, expected_print(t, 3)) for i, t, *_ in rows]
    named = [(n, p) for n, (i, p) in enumerate(prints) if i is not None]
    reached = expected_components(named, 3)
    least = {}
    for n, root in reached.items():
        least[root] = min(rows[n][0], least.get(root, 1 << 60))
    want = sorted(((i or 0), f"{p:016x}", least[reached[n]] if i is not None else 0) for n, (i, p) in enumerate(prints))
    assert got == want


def test_hashes_are_those_of_the_built_in_function(spark):
    text = "Plain three words"
    row = spark.createDataFrame([(text,)], "text string").select(
        fingerprint(F.col("text"), 3).alias("a"), F.xxhash64(F.lower("text")).alias("b")).first()
    assert row["a"] == row["b"]


def test_empty_table(spark):
    assert group_near_copies(spark.createDataFrame([], SCHEMA)).collect() == []
