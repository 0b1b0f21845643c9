"""The corpus pipeline on a small corpus with planted cases, made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=90):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ne", "tu", "ra", "si"], k=rng.randint(2, 4))) for _ in range(words))


def test_planted_cases_go_and_clean_documents_stay(spark, tmp_path):
    passage, question = prose(900, 60), prose(901, 30)
    texts = {i: prose(i) for i in range(120)}
    for i in range(0, 60, 3):
        texts[i] += " grumblix snorfel " + prose(i + 5000, 5) + " wuzzock"
    texts[200], texts[201] = f"{prose(200)}\n{passage}\n{prose(201)}", f"{prose(202)}\n{passage}\n{prose(203)}"
    edited = prose(204, 25).split()
    texts[202], texts[203] = " ".join(edited), " ".join([*edited, "kalo"])
    texts[204] = f"{prose(205)} {question} {prose(206)}"
    rows = [(i, t, "en" if i % 4 else "fr", "s", len(t)) for i, t in texts.items()]
    spark.createDataFrame([*rows, (300, None, None, None, None), (301, "", "en", "s", 0)], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    gone = {*range(0, 60, 3), 203, 204}
    assert set(found) == {*texts, 300, 301} - gone
    assert found[200].text == texts[200]
    assert found[201].text == f"{prose(202)}\n{prose(203)}" and found[201].n_chars == len(found[201].text)
    assert all(r.rate >= 0 for r in found.values())


def test_every_stage_takes_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_stages_keep_columns_named_like_their_own(spark, sf0001):
    names = ["score", "removed_words", "copied_from"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_repeated_passages):
        left = stage(spark, docs, sf0001)
        assert left.columns == docs.columns
        rows = left.select("doc_id", *names).collect()
        assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
