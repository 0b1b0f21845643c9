"""Conversation repair against trying every edit; all turns are made up for the test."""

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from marketlane.llm import conversations
from marketlane.llm.conversations import EMPTY, ENDS, conversation_digests, join_cells, parse, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost long, place long, key string"


def cheapest(turns):
    """``(cost, audit)`` by trying all edits of all turns, with up to two insertions in every gap."""
    best = None
    inserted = ["", "I", "II"]
    for edits in product(*[[i + e for i in inserted for e in ("D" if fault in "12" else "KRD")] for _, fault in turns], inserted):
        audit = "".join(edits)
        kept, at = [], 0  # roles after the edits, None where any of the two sides will do
        cost = 0
        for edit in audit:
            role, fault = turns[at] if edit != "I" else ("", "0")
            cost += {"K": 0, "R": 3, "D": 4, "I": 3}[edit] + (3 if fault == "3" and edit != "D" else 0)
            if edit != "D":
                kept.append(role if edit == "K" else None)
            at += edit != "I"
        form = ("s" if len(kept) % 2 else "") + "ua" * (len(kept) // 2)
        if form != "s" and all(a == b or (a is None and b != "s") for a, b in zip(kept, form)):
            best = min(best or (cost, audit), (cost, audit))
    return best


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_parse_equals_trying_all_edits(length):
    rng = random.Random(length)
    for _ in range(12):
        turns = [(rng.choice("suuaa-"), rng.choice("000123")) for _ in range(length)]
        whole = join_cells(EMPTY, parse("".join(a + b for a, b in turns)))
        assert min(whole[0, end] for end in ENDS if (0, end) in whole) == cheapest(turns), turns


def expected(rows):
    """Counts of faults, one by one, and the parser's symbols of one conversation."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
    seen, faults, initials = set(), [], []
    for _, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text or "")[-1:]
        faults.append("1" if not last else "2" if (role, text) in seen else "3" if last[0] not in ".!?" else "0")
        seen.add((role, text))
        initials.append((role or " ")[0] if (role or " ")[0] in "sua" else "-")
    turns = [r[0] for r in rows if r[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return [gaps, *[faults.count(f) for f in "123"], illegal], "".join(a + b for a, b in zip(initials, faults)), rows


def made_conversations():
    """Short conversations with nulls, ties and repeats, and a long one that needs many blocks."""
    rng = random.Random(5)
    texts = ["Made up.", "Is it?", "cut off", "", " \n", None, "Yes!  ", "Other words."]
    out = {}
    for conv in range(60):
        out[conv] = [(rng.choice([k, k, None, k - 1]), rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]),
                      rng.choice(texts)) for k in range(rng.randint(1, 5))]
    out[99] = [(k, rng.choice(["user", "assistant"]), f"Turn {rng.randrange(400)}" + rng.choice([".", "."," "])) for k in range(700)]
    return out


def test_counts_repairs_and_digests(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SPAN", 64)
    monkeypatch.setattr(conversations, "CELLS", 4)
    made = made_conversations()
    rows = [(conv, *row, 1, 2, "x") for conv, turns in made.items() for row in turns]
    random.Random(1).shuffle(rows)
    rows.append((None, 1, "user", "No conversation.", 1, 2, "x"))
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = {r["conv_id"]: r for r in repaired.conversations.collect()}
    turns = {}
    for r in sorted(repaired.turns.collect(), key=lambda r: r["place"]):
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    digests = {r["conv_id"]: r["digest"] for r in conversation_digests(repaired.turns).collect()}
    assert set(got) == set(made)
    for conv, made_rows in made.items():
        counts, symbols, ordered = expected(made_rows)
        r = got[conv]
        assert [r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == counts, ordered
        whole = join_cells(EMPTY, parse(symbols))
        assert (r["cost"], r["audit"]) == min(whole[0, end] for end in ENDS if (0, end) in whole)
        new = turns.get(conv, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in new))
        kept = [t for t, e in zip(ordered, re.findall("[KRD]", r["audit"])) if e != "D"]
        assert [text for _, text in new if text] == [text for _, _, text in kept]
        if new:
            assert digests[conv] == sha256("\n".join(f"{a}:{b}" for a, b in new).encode()).hexdigest()
        else:
            assert conv not in digests


def test_empty_table(spark):
    repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.conversations.collect() == [] and conversation_digests(repaired.turns).collect() == []
