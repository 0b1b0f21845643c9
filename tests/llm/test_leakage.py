"""Benchmark leaks: copied and re-parameterised questions are found, others are not."""

from marketlane.llm.leakage import find_leaks, leaked_benchmark

QUESTION = "A train leaves at 9 and travels 120 miles to Boston. Another leaves at 9 for Denver. When do they meet if Ann waits?"
FILLER = "the old mill by the river was quiet again and nobody came to ask about the price of flour that autumn"


def test_copies_and_other_parameters(spark):
    other = QUESTION.replace("9", "7").replace("120", "80").replace("Boston", "Lyon").replace("Ann", "Omar")
    mixed = QUESTION.replace("leaves at 9 for", "leaves at 4 for")  # one number became two
    short = "How many legs has a spider"
    texts = {1: f"{FILLER} {QUESTION} {FILLER}", 2: f"{FILLER}. {other}", 3: f"{FILLER} {mixed}", 4: FILLER, 5: None, 6: "",
             7: f"{FILLER}\n{short.upper()}?", 8: QUESTION[:60], 9: f"{FILLER} " * 3000 + QUESTION}
    docs = spark.createDataFrame([(i, t, 5, 1) for i, t in texts.items()] + [(1, texts[1], 5, 1), (None, QUESTION, 5, 1)],
                                 "doc_id long, text string, item_id long, size int")
    items = spark.createDataFrame([(100, QUESTION, 0), (100, QUESTION, 0), (101, short, 0), (102, "Yes or no", 0), (103, None, 0),
                                   (None, FILLER, 0)], "item_id long, text string, doc_id long")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, items).collect()}
    assert {(1, 100), (2, 100), (7, 101), (9, 100)} <= set(found)
    assert not {i for i, _ in found} & {4, 5, 6, None}
    assert found[1, 100].same_values and not found[2, 100].same_values
    assert (3, 100) not in found
    assert find_leaks(docs.limit(0), items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_copies_with_other_capitals_and_marks(spark):
    short = "How many legs has Ann's spider"
    bare = QUESTION.replace(".", "").replace("?", "")
    texts = [QUESTION.upper(), QUESTION.lower(), f"{FILLER} {bare} {FILLER}", f"{FILLER}, {short}",
             f"{FILLER} “{short.replace("'", '’').upper()}”", FILLER.title()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(100, QUESTION), (101, short)], "item_id long, text string")
    found = find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 100), (1, 100), (2, 100), (3, 101), (4, 101)}
    assert all(r.same_values and r.share <= 1 for r in found)


def test_two_values_may_become_the_same(spark):
    question = "Tom buys 5 apples and 3 pears at the market. How many pieces of fruit does he carry home?"
    texts = [question.replace("5", "4").replace("3", "4"), FILLER]
    docs = spark.createDataFrame([(i, f"{FILLER}. {t}") for i, t in enumerate(texts)], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(100, question)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.same_values) for r in found] == [(0, False)]


def test_job_finds_every_verbatim_copy(spark, sf001):
    docs = {r.doc_id: " ".join(r.text.split()) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    items = {r.item_id: " ".join(r.text.split()) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    copies = {(d, i) for d, t in docs.items() for i, q in items.items() if q in t}
    found = {(r.doc_id, r.item_id) for r in leaked_benchmark(spark, sf001).collect()}
    assert copies and copies <= found
    assert len(found - copies) <= 0.1 * len(copies)
