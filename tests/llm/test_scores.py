"""Toxicity and quality scores: accuracy on texts not learned from, and odd rows."""

import random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from marketlane.llm.quality import document_quality, score_quality
from marketlane.llm.toxicity import document_toxicity, label_model, score_toxicity

SYLLABLES = ["ka", "lo", "mi", "ne", "tu", "ra", "si", "bo"]
#: Stand-ins for insults, made up for the test.
INSULTS = ["grumblix", "snorfel", "wuzzock", "drabbit"]
ODD = [(900, None), (901, ""), (902, "--- !!"), (903, "kalo mine " * 20_000), (904, "kalo"), (904, "kalo"), (None, "x")]


def plain(rng, words=80):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)]


def toxic_text(i):
    rng = random.Random(i)
    words = plain(rng)
    if i % 3 == 0:
        for _ in range(3):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def junk_text(i):
    words = plain(random.Random(i))
    return " ".join(f"{w}%%%" if i % 3 == 0 else w for w in words)


@pytest.mark.parametrize("score, text, ones", [
    (score_toxicity, toxic_text, lambda i: i % 3 == 0),
    (score_quality, junk_text, lambda i: i % 3 != 0)])
def test_scores_texts_not_learned_from(spark, score, text, ones):
    docs = spark.createDataFrame([(i, text(i), 0.1, "a") for i in range(400)] + [(i, t, None, None) for i, t in ODD],
                                 "doc_id long, text string, score_before double, label string")
    labels = spark.createDataFrame([(i, int(ones(i))) for i in range(200)] + [(3, int(ones(3))), (None, 1), (4, None), (5, 7)],
                                   "doc_id long, label int")
    rows = score(docs, labels).select("doc_id", "score").collect()
    assert len(rows) == 400 + len(ODD)
    assert all(0 <= r.score <= 1 for r in rows)
    later = [r for r in rows if r.doc_id is not None and 200 <= r.doc_id < 400]
    assert sum((r.score >= 0.5) == ones(r.doc_id) for r in later) >= 196
    assert len({r.score for r in rows if r.doc_id in (900, 901)}) == 1


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_too_few_labels(spark, score):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, label int")
    assert len({r.score for r in score(docs, labels).collect()}) == 1
    assert score(docs.limit(0), labels.limit(0)).count() == 0


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_other_labels_change_nothing(spark, score):
    docs = spark.createDataFrame([(i, toxic_text(i)) for i in range(150)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "doc_id long, label int")
    others = labels.union(spark.createDataFrame([(i, 7) for i in range(90, 150)], labels.schema))
    plain, more = ({r.doc_id: r.score for r in score(docs, given).collect()} for given in (labels, others))
    assert more == pytest.approx(plain)


@pytest.mark.parametrize("job, name, parts, out, least", [
    (document_toxicity, "toxic", 3, 1, 0.7), (document_quality, "quality", 5, 0, 0.3)])
def test_jobs_learn_nothing_from_held_out_documents(spark, sf001, tmp_path, job, name, parts, out, least):
    held = F.crc32(F.col("doc_id").cast("string")) % parts == out
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    spark.read.parquet(f"{sf001}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn(name, F.when(held, 1 - F.col(name)).otherwise(F.col(name))).write.parquet(f"{tmp_path}/labels.parquet")
    rows, other = ({r.doc_id: r for r in job(spark, str(root)).collect()} for root in (sf001, tmp_path))
    assert {i: r.score for i, r in rows.items()} == pytest.approx({i: r.score for i, r in other.items()})
    truth = {r.doc_id: r[name] for r in labels.collect()}
    assert all(r.held_out == (crc32(str(i).encode()) % parts == out) and r.predicted == (r.score >= least) for i, r in rows.items())
    later = [r.predicted == truth[i] for i, r in rows.items() if r.held_out and i in truth]
    assert sum(later) >= 0.9 * len(later) > 0


def test_label_model_overrules_a_wrong_label():
    import numpy as np
    rng = np.random.default_rng(0)
    truth = rng.random(400) < 0.4
    votes = (rng.random((400, 6)) < np.where(truth[:, None], 0.6, 0.01))
    given = truth.copy()
    wrong = np.flatnonzero(truth & (votes.sum(1) >= 4))[:3]
    given[wrong] = False
    assert (label_model(votes, given)[wrong] > 0.5).all()
