"""Repair of conversations whose turns are missing, repeated, cut off or given to the wrong side.

A sound conversation may begin with a system turn and then alternates between
user and assistant, ending with the assistant. The cheapest edits that reach this
form are found by parsing: the grammar's symbol ``(p, q)`` stands for turns that,
once edited, lead the form from state ``p`` to state ``q``, and every rule joins two
of them, ``(p, q) -> (p, r) (r, q)``. A span's cell holds for each symbol the least
cost and its audit, the initials of the edits. Cells are joined bottom-up by span
length. As every division of a span gives the same cell, one is enough, which
makes the work grow with the number of turns and lets a long conversation be parsed in
blocks by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlane.llm.storage import stored
from marketlane.llm.text import small_batches
from marketlane.operators.ranks import with_positions

#: Turns that one cell is parsed from at once, and cells that are joined at once.
SPAN, CELLS = 256, 64
SPACES = " \t\n\v\f\r"

RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: States of the form: at the start, after the system turn, after a user's turn, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
SOUND, BLANK, DUPLICATE, TRUNCATED = "0123"

Cell = dict[tuple[int, int], tuple[int, str]]


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans: by symbol, the least cost and then the first audit in order."""
    out: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(4):
            if (r, q) in right:
                more, rest = right[r, q]
                best = out.get((p, q))
                if best is None or (cost + more, audit + rest) < best:
                    out[p, q] = cost + more, audit + rest
    return out


def _insertions() -> Cell:
    """The cell of a span without turns: every symbol that inserted turns alone can reach."""
    once: Cell = {(p, p): (0, "") for p in range(4)} | {(p, q): (INSERT, "I") for (p, role), q in STEPS.items() if role != "s"}
    return reduce(join_cells, [once] * 3)


EMPTY = _insertions()


@lru_cache
def turn_cell(role: str, fault: str) -> Cell:
    """The cell of one turn, with whatever is inserted after it."""
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in (BLANK, DUPLICATE):
        extra = CUT_OFF if fault == TRUNCATED else 0
        for (p, other), q in STEPS.items():
            ways = [cell[p, q]] if (p, q) in cell else []
            if other == role:
                ways.append((extra, "K"))
            if other != "s":
                ways.append((extra + RELABEL, "R"))
            if ways:
                cell[p, q] = min(ways)
    return join_cells(cell, EMPTY)


def join_spans(cells: list[Cell]) -> Cell:
    """One cell for neighbouring spans, joined in pairs until one is left."""
    while len(cells) > 1:
        cells = [join_cells(*cells[k:k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
    return cells[0]


@lru_cache(1 << 14)
def parse(turns: str) -> Cell:
    """The cell of up to ``SPAN`` turns, each given by its role's initial and its fault."""
    return join_spans([turn_cell(*turns[k:k + 2]) for k in range(0, len(turns), 2)])


def repaired_turns(audit: str) -> Iterator[tuple[int | None, str | None, str]]:
    """For every edit but deletions: the turn it applies to (none if inserted), its new role (none if kept) and its initial.

    An odd number of turns begins with the system's.
    """
    at, side = 0, -(sum(map(audit.count, "IKR")) % 2)
    for edit in audit:
        if edit != "D":
            yield None if edit == "I" else at, None if edit == "K" else ("user", "assistant")[side % 2], edit
            side += 1
        at += edit != "I"


DIGESTS = pa.schema({"conv_id": pa.int64(), "digest": pa.string()})
CELL_TYPE = "array<struct<p: int, q: int, cost: long, audit: string>>"
CELL_ARROW = pa.list_(pa.struct({"p": pa.int32(), "q": pa.int32(), "cost": pa.int64(), "audit": pa.string()}))


def _arrow(cells: Iterable[Cell]) -> pa.Array:
    return pa.array([[(p, q, cost, audit) for (p, q), (cost, audit) in cell.items()] for cell in cells], CELL_ARROW)


def _parse_blocks(turns: Column) -> Column:
    @F.arrow_udf(CELL_TYPE)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for blocks in batches:
            yield _arrow(parse(block) for block in blocks.to_pylist())
    return run(turns)


def _join_blocks(cells: Column) -> Column:
    @F.arrow_udf(CELL_TYPE)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for groups in batches:
            yield _arrow(join_spans([{(c["p"], c["q"]): (c["cost"], c["audit"]) for c in cell} for cell in group])
                         for group in groups.to_pylist())
    return run(cells)


def _cheapest(cell: Column) -> Column:
    """``struct(cost, audit)`` of a whole conversation's cell."""
    @F.arrow_udf("struct<cost: long, audit: string>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for cells in batches:
            whole = [join_cells(EMPTY, {(c["p"], c["q"]): (c["cost"], c["audit"]) for c in cell}) for cell in cells.to_pylist()]
            yield pa.array([min(cell[START, end] for end in ENDS if (START, end) in cell) for cell in whole],
                           pa.struct({"cost": pa.int64(), "audit": pa.string()}))
    return run(cell)


def _edits(audit: Column) -> Column:
    @F.arrow_udf("array<struct<at: long, new_role: string, edit: string>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for audits in batches:
            yield pa.array([list(repaired_turns(a)) for a in audits.to_pylist()],
                           pa.list_(pa.struct({"at": pa.int64(), "new_role": pa.string(), "edit": pa.string()})))
    return run(audit)


class Repaired(NamedTuple):
    """``conversations`` has a row for each one: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.

    ``turns`` has the turns after the repair: conv_id, place (from 0), role, text, edit.
    """

    conversations: DataFrame
    turns: DataFrame


def _marked(turns: DataFrame) -> DataFrame:
    """Every turn with its place ``_pos``, its role's initial and its first fault."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    slim = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.left(text, F.lit(64)).alias("head"),
                        F.sha2(text, 256).alias("key"))
    placed = stored(with_positions(slim, ["conv_id"], ["turn", "role", "head", "key"]).drop("head"), "turns")
    first = placed.groupBy("conv_id", "role", "key").agg(F.min("_pos").alias("_pos")).select("conv_id", "_pos", F.lit(True).alias("first"))
    left = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(left == "", BLANK).when(F.col("first").isNull(), DUPLICATE)
             .when(~F.right(left, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    return placed.join(first, ["conv_id", "_pos"], "left").withColumns({"initial": initial, "fault": fault}).drop("first", "key")


def _illegal(blocks: DataFrame) -> DataFrame:
    """``(conv_id, illegal)``: neighbouring turns whose roles can't follow each other."""
    before = F.right(F.lag("turns").over(Window.partitionBy("conv_id").orderBy("block")), F.lit(2))
    turns = F.concat(F.coalesce(before, F.lit("")), "turns")
    legal = F.regexp_count(turns, F.lit("(?=s.u|u.a|a.u)"))
    return (blocks.select("conv_id", (F.length(turns) / 2 - 1 - legal).cast("long").alias("illegal"))
            .groupBy("conv_id").agg(F.sum("illegal").alias("illegal")))


def repair_conversations(turns: DataFrame) -> Repaired:
    """Count the faults of every conversation and repair it at the least cost.

    ``turns`` holds conv_id, turn, role and text in any order. They are taken by turn, those
    without one first, then by role and text. A turn's first fault counts: it is blank, it
    repeats the role and text of an earlier one, or it doesn't end a sentence. Blank and
    repeated turns are always deleted; a null role is none of the known ones, a null text is
    blank. Rows without a conv_id take no part.
    """
    marked = stored(_marked(turns.where("conv_id is not null")), "marked-turns")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"), *[F.count_if(F.col("fault") == code).alias(name) for name, code
                                                    in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))])

    symbol = F.struct("_pos", F.concat("initial", "fault").alias("turn"))
    joined = F.concat_ws("", F.transform(F.array_sort(F.collect_list(symbol)), lambda t: t["turn"]))  # SPAN turns at most
    blocks = stored(marked.groupBy("conv_id", F.floor(F.col("_pos") / SPAN).alias("block")).agg(joined.alias("turns")), "blocks")
    cells = blocks.select("conv_id", "block", _parse_blocks(F.col("turns")).alias("cell"))
    most = blocks.agg(F.max("block")).first()[0] or 0
    while most > 0:
        group = F.transform(F.array_sort(F.collect_list(F.struct("block", "cell"))), lambda c: c["cell"])  # CELLS at most
        cells = stored(cells.groupBy("conv_id", F.floor(F.col("block") / CELLS).alias("block")).agg(group.alias("cells"))
                       .select("conv_id", "block", _join_blocks(F.col("cells")).alias("cell")), "cells")
        most //= CELLS
    repairs = stored(cells.select("conv_id", _cheapest(F.col("cell")).alias("best")).select("conv_id", "best.*"), "repairs")

    edits = repairs.select("conv_id", F.posexplode(_edits(F.col("audit"))).alias("place", "e")).select("conv_id", "place", "e.*")
    old = marked.select("conv_id", F.col("_pos").alias("at"), "role", "text")
    repaired = edits.join(old, ["conv_id", "at"], "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")
    return Repaired(counts.join(_illegal(blocks), "conv_id").join(repairs, "conv_id"), repaired)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, digest)``: the hash of each conversation's turns by place, each as ``role:text``, on lines of their own.

    Turns stream through the hash one by one, so a conversation of any length takes no more memory than others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "role", "text")]):
                if conv != now or digest is None:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv, sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist([{"conv_id": c, "digest": d} for c, d in done], DIGESTS)
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv_id": now, "digest": digest.hexdigest()}], DIGESTS)

    ordered = small_batches(turns).select("conv_id", "place", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "place").mapInArrow(run, "conv_id long, digest string")
