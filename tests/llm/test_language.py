"""Language identification: accuracy on texts not learned from, and odd rows."""

import random

import pytest

from marketlane.llm.language import document_languages, identify_languages

#: Syllables of two languages made up for the test.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ne", "tu"], "bb": ["schu", "bre", "gro", "ßen", "öt"]}


def text(lang, seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def found(spark):
    rows = [(i, text("aa" if i % 2 else "bb", i), "aa" if i % 2 else "bb") for i in range(200)]
    odd = [(200, None), (201, ""), (202, " 12 -- 7!\n"), (203, text("aa", 1, 30_000)), (203, text("aa", 1, 30_000)),
           (None, text("bb", 5))]
    docs = spark.createDataFrame([(i, t, "lang", 0.5) for i, t, _ in rows] + [(i, t, None, None) for i, t in odd],
                                 "doc_id long, text string, label string, place double")
    labelled = spark.createDataFrame([(i, l) for i, _, l in rows if i < 100] + [(None, "aa"), (5, None), (7, "aa")],
                                     "doc_id long, label string")
    return [tuple(r) for r in identify_languages(docs, labelled).select("doc_id", "lang_pred", "score").collect()]


def test_held_out_accuracy(found):
    later = [(i, lang) for i, lang, _ in found if i is not None and 100 <= i < 200]
    assert len(later) == 100
    assert sum(lang == ("aa" if i % 2 else "bb") for i, lang in later) >= 98


def test_odd_rows(found):
    assert len(found) == 206
    assert [(lang, s) for i, lang, s in found if i in (200, 201, 202)] == [("und", 0.0)] * 3
    assert [lang for i, lang, _ in found if i == 203] == ["aa", "aa"]
    assert [lang for i, lang, _ in found if i is None] == ["bb"]
    assert all(0 <= s <= 1 for *_, s in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label string")
    assert identify_languages(docs, none).first().lang_pred == "und"
    assert identify_languages(docs.limit(0), none).count() == 0


def test_job_predicts_held_out_documents(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_languages(spark, sf001).collect()
    assert len(rows) == len(truth)
    kept = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in kept) >= 0.97 * len(kept)
