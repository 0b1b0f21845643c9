"""Repeated passages: planted ones go from later documents, everything else stays."""

import random

import numpy as np
import pyarrow as pa

from marketlane.llm.passages import cut_lines, longest_rise, remove_repeated_passages
from marketlane.llm.text import text_blocks

SCHEMA = "doc_id long, text string, line int, hash string"


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def test_longest_rise():
    assert longest_rise([3, 1, 2, 5, 4]) in ([1, 2, 3], [1, 2, 4])
    assert longest_rise([]) == []


def test_lines_do_not_depend_on_what_surrounds_a_passage():
    passage = " ".join(words(1, 60))
    texts = [passage, f"{' '.join(words(2, 33))} {passage} {' '.join(words(3, 9))}", f"a\n{passage}\nb"]
    (data, bounds), = text_blocks(pa.array(texts))
    lines = cut_lines(data, bounds)
    own = [set(lines.hashes[a:b].tolist()) for a, b in zip(lines.first, lines.first[1:])]
    assert own[0] <= own[2]
    assert len(own[0] & own[1]) >= len(own[0]) - 2
    assert lines.words.sum() == 60 + 33 + 60 + 9 + 62


def test_passages_go_from_later_documents(spark):
    passage, near = " ".join(words(10, 70)), words(11, 300)
    edited = [*near]
    edited[150] = "edited"
    texts = {
        1: f"{' '.join(words(20, 40))}\n{passage}\n{' '.join(words(21, 40))}",
        2: f"{' '.join(words(22, 40))}\n{passage}\n{' '.join(words(23, 40))} é",
        3: f"{' '.join(words(24, 40))} {passage} {' '.join(words(25, 40))}",
        4: " ".join(near), 5: " ".join(edited), 6: " ".join(words(26, 200)), 7: " ".join(words(26, 200)),
        8: "short line\n" + " ".join(words(27, 50)), 9: "short line\n" + " ".join(words(28, 50)),
        10: None, 11: "", 12: "again and again " * 9000, 13: "again and again " * 9000,
    }
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()] + [(8, texts[8], 1, "x"), (None, passage, 1, "x")],
                                 SCHEMA)
    rows = remove_repeated_passages(docs).collect()
    assert len(rows) == len(texts) + 2
    got = {r.doc_id: r for r in rows}
    for i in (1, 4, 6, 8, 9, 10, 11, 12, None):
        assert (got[i].text, got[i].removed_words, got[i].copied_from) == (texts.get(i, passage), 0, [])
    assert got[2].text == texts[2].replace(passage + "\n", "")
    assert (got[2].removed_words, got[2].copied_from) == (70, [1])
    assert got[3].removed_words >= 50 and got[3].text.startswith(" ".join(words(24, 40)))
    assert got[3].text.endswith(" ".join(words(25, 40)))
    assert got[5].removed_words >= 270 and "edited" in got[5].text
    assert got[7].text == "" and got[13].text == ""


def test_passages_go_in_any_order_and_number(spark):
    one, two, own = (" ".join(words(seed, 50)) for seed in (40, 41, 42))
    texts = {1: f"{one}\n{own}\n{two}", 2: f"{two}\nkept\n{one}", 3: f"{one}\nleft\n{one}\nleft too\n{one}"}
    got = {r.doc_id: r for r in remove_repeated_passages(
        spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], SCHEMA)).collect()}
    assert [got[i].text for i in texts] == [texts[1], "kept\n", "left\nleft too\n"]
    assert [(got[i].removed_words, got[i].copied_from) for i in texts] == [(0, []), (100, [1]), (150, [1])]


def test_only_lines_that_stand_together_in_one_earlier_document_go(spark):
    rng, least = random.Random(7), 14
    kinds = [" ".join(words(60 + n, n)) for n in range(1, 9)]
    docs = [[rng.randrange(8) for _ in range(14)] for _ in range(60)]

    def left(i):
        gone = set()
        for a in range(14):
            for b in range(a + 1, 15):
                run = docs[i][a:b]
                if sum(k + 1 for k in run) >= least and any(run == d[c:c + b - a] for d in docs[:i] for c in range(15 - b + a)):
                    gone.update(range(a, b))
        return [kinds[k] for n, k in enumerate(docs[i]) if n not in gone]

    rows = [(i, "\n".join(kinds[k] for k in d), 1, "x") for i, d in enumerate(docs)]
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), least).collect()}
    assert [got[i].split("\n") if got[i] else [] for i in got] == [[*left(i), *[""] * got[i].endswith("\n")] for i in got]
    assert 0 < sum(got[i] != r[1] for i, r in enumerate(rows)) < 60


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_filter_holds_what_was_put_in(spark):
    from marketlane.llm.storage import HashFilter
    held = HashFilter(spark.range(-50_000, 50_000, 7), bits=20)
    values = np.arange(-50_000, 50_000)
    assert (held.may_hold(values) == ((values + 50_000) % 7 == 0)).all()
