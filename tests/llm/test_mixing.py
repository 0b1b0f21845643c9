"""Rates that mix documents to target weights."""

import random

import numpy as np
import pytest

from marketlane.llm.mixing import balanced_languages, mix_to_targets

SYLLABLES = {"a": ["ka", "lo", "mi"], "b": ["schu", "bre", "gro"], "c": ["öt", "ßen", "äu"]}


def text(domain, seed, words=50):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[domain], k=3)) for _ in range(words))


def totals(rows, domains):
    out = np.array([sum(r.rate * r.tokens * r.domain_shares[d] for r in rows) for d in domains])
    return out / out.sum()


@pytest.mark.parametrize("targets", [None, {"a": 0.2, "b": 0.5, "c": 0.3}])
def test_expected_tokens_meet_targets(spark, targets):
    domains = ["a"] * 120 + ["b"] * 40 + ["c"] * 20
    rows = [(i, text(d, i, 20 + i % 60), d, 1.0) for i, d in enumerate(domains)]
    docs = spark.createDataFrame([*rows, (900, None, None, 1.0), (901, "", None, 1.0), (0, rows[0][1], None, 1.0), (None, "ka", None, 1.0)],
                                 "doc_id long, text string, shares string, pull double")
    labelled = docs.selectExpr("doc_id", "shares as label")
    found = mix_to_targets(docs, labelled, targets).collect()
    assert len(found) == len(rows) + 4
    assert all(r.rate >= 0 for r in found)
    assert [r.rate for r in found if r.doc_id in (900, 901)] == [1.0, 1.0]
    goal = [1 / 3] * 3 if targets is None else [targets[d] for d in "abc"]
    assert np.abs(totals(found, "abc") - goal).max() < 0.02
    assert np.mean([max(r.domain_shares, key=r.domain_shares.get) == domains[r.doc_id]
                    for r in found if r.doc_id is not None and r.doc_id < 180]) > 0.95


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label string")
    assert mix_to_targets(docs, none).first().rate == 1.0
    assert mix_to_targets(docs.limit(0), none).count() == 0


def test_job_balances_languages(spark, sf001):
    found = balanced_languages(spark, sf001).collect()
    domains = sorted(found[0].domain_shares)
    assert np.abs(totals(found, domains) - 1 / len(domains)).max() < 0.02
