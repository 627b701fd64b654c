"""Repair the structure of damaged conversations with the fewest changes.

A well-formed conversation is empty, or has an optional system message and then user
and assistant messages in turn. Messages may be kept, given another role or deleted,
and empty ones may be inserted. Every span of a conversation is parsed under a grammar
in Chomsky normal form. Its symbols [p, q] stand for all ways to edit the span so that
it leads from state p of the pattern to state q, and its rules are [p, q] -> [p, r] [r, q].
A cell holds the cheapest edits of each symbol. Cells are joined bottom-up, from single
messages to spans of two, four and so on. As every rule holds at every place where a
span can be cut, cutting it once is enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

#: States of the pattern: 0 nothing yet, 1 after a system message, 2 after a user's, 3 after an assistant's.
STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
ACCEPTED = ((0, 0), (0, 3))
NAMES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}

#: Messages whose marks are put in one string before those of a conversation are joined.
BLOCK_BITS = 10
#: Spans up to this many messages are remembered; most conversations are shorter and look alike.
REMEMBERED = 16

#: For every symbol (p, q): the cheapest edits of a span as (cost, audit).
Cell = dict[tuple[int, int], tuple[int, str]]


def _join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans.

    Of equally cheap edits the first in ASCII order wins. Equally cheap edits of the
    same messages never extend one another, so the best of each part give the best whole.
    """
    out: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for (start, q), (more, rest) in right.items():
            if start == r:
                found = (cost + more, audit + rest)
                if (p, q) not in out or found < out[p, q]:
                    out[p, q] = found
    return out


def _insertions() -> Cell:
    """The cell of an empty span: what insertions alone can reach from every state."""
    one: Cell = {(p, p): (0, "") for p in range(4)}
    one |= {(p, q): (INSERT, "I") for role in NAMES for p, q in STEPS[role].items()}
    return reduce(_join, [one] * 4)


_EMPTY = _insertions()


def _message(initial: str, fault: str) -> Cell:
    """The cell of one message, with insertions on both sides."""
    out: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        for role, steps in STEPS.items():
            edit = (KEEP + extra, "K") if role == initial else (REROLE + extra, "R")
            if role in NAMES or role == initial:
                out |= {step: min(edit, out.get(step, edit)) for step in steps.items()}
    return _join(_join(_EMPTY, out), _EMPTY)


def parse(initials: str, faults: str) -> Cell:
    """The cell of a span of messages, given the first letter of each role and a mark for each fault."""
    return _remembered(initials, faults) if len(initials) <= REMEMBERED else _parse(initials, faults)


def _parse(initials: str, faults: str) -> Cell:
    if len(initials) < 2:
        return _message(initials, faults) if initials else _EMPTY
    half = 1 << (len(initials) - 1).bit_length() - 1
    return _join(parse(initials[:half], faults[:half]), parse(initials[half:], faults[half:]))


_remembered = lru_cache(1 << 16)(_parse)


def cheapest_repair(initials: str, faults: str) -> tuple[int, str]:
    """Cost of the cheapest repair of a conversation, and its edits: one of K, R, D and I for each step."""
    cell = parse(initials, faults)
    return min(cell[x] for x in ACCEPTED if x in cell)


def _repaired(initials: str, audit: str) -> tuple[list[int | None], list[str | None]]:
    """For every message left: which one it was (none if inserted), and its new role (none if kept)."""
    state, at, places, roles = 0, 0, [], []
    for edit in audit:
        if edit != "D":
            role = initials[at] if edit == "K" else "a" if state == 2 else "u"
            state = STEPS[role][state]
            places.append(None if edit == "I" else at)
            roles.append(None if edit == "K" else NAMES[role])
        at += edit != "I"
    return places, roles


def _marked(turns: DataFrame) -> DataFrame:
    """Messages in order, numbered by ``row``, each with the initial of its role and its first fault."""
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    # A long conversation spreads over several partitions, so its messages are never all in one task.
    placed = (rows.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    first = (placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("row").alias("row"))
             .select("row", F.lit(True).alias("first")))
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = (F.when(last == "", "b").when(F.col("first").isNull(), "d").when(~last.isin(".", "!", "?"), "t").otherwise("k"))
    return placed.join(first, "row", "left").select(
        "conv_id", "row", "turn", "role", "text", F.rpad(F.left("role", F.lit(1)), 1, " ").alias("initial"), fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with every conversation, and its messages after the cheapest repair.

    ``turns`` has ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``, in order
    of ``turn``, null first, then of role and text; a null role or text counts as one
    space. Other columns are ignored. Rows are one conversation if their ids are equal or
    all null. A message is faulty if it is blank, repeats an earlier one of its role, or
    does not end in ``.``, ``!`` or ``?``; its first such fault counts. Blank and repeated
    messages must go, so repeated rows leave one.

    The first table has one row per conversation: ``conv_id``, ``gaps`` (missing turn
    numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles
    do not follow one another), ``cost`` and ``audit``, one letter per edit. The second has
    ``conv_id``, ``position``, ``role`` and ``text`` of every message left or inserted.
    An audit is one string, so a task holds some 100 bytes for each message of a
    conversation, but never its texts.
    """
    marked = _marked(turns).checkpoint()
    block = F.shiftright("row", BLOCK_BITS)
    message = F.struct("row", "turn", "initial", "fault")
    blocks = (marked.groupBy("conv_id", block.alias("block")).agg(F.array_sort(F.collect_list(message)).alias("m"))
              .select("conv_id", F.struct(
                  F.col("m.row")[0].alias("row"), F.array_join("m.initial", "").alias("initials"),
                  F.array_join("m.fault", "").alias("faults"), F.array_distinct("m.turn").cast("array<long>").alias("turns"))
                  .alias("block")))
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list("block")).alias("blocks"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_repair(parts) for parts in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, kind) for x, kind in zip(zip(*found), kinds))], ["conv_id", *names])

    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "rows", "roles"]
    kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.string())]
    kind = whole.schema["conv_id"].dataType.simpleString()
    found = whole.mapInArrow(repair, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                     "cost long, audit string, rows array<long>, roles array<string>").checkpoint()
    left = found.select("conv_id", F.posexplode(F.arrays_zip("rows", "roles")).alias("position", "m")).select(
        "conv_id", "position", F.col("m.rows").alias("row"), F.col("m.roles").alias("new"))
    kept = left.where("row is not null").join(marked.select("row", "role", "text"), "row").select(
        "conv_id", "position", F.coalesce("new", "role").alias("role"), "text")
    added = left.where("row is null").select("conv_id", "position", F.col("new").alias("role"), F.lit("").alias("text"))
    return found.drop("rows", "roles"), kept.union(added)


def _repair(blocks: list[dict]) -> tuple:
    initials, faults = ("".join(b[x] for b in blocks) for x in ("initials", "faults"))
    rows = np.concatenate([b["row"] + np.arange(len(b["faults"])) for b in blocks])
    turns = {t for b in blocks for t in b["turns"] if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_repair(initials, faults)
    places, roles = _repaired(initials, audit)
    return (gaps, *(faults.count(x) for x in "bdt"), illegal, cost, audit,
            [None if p is None else int(rows[p]) for p in places], roles)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and a digest of the repaired text of every ``conv_id`` in ``conversations``, with messages or without.

    The digest is of all ``role:text`` lines. A conversation's lines pass through one
    task in order, but are not held there.
    """
    found, messages = repair_conversations(turns)
    kind = found.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or conversation != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conversation, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_pylist([{"of": c, "digest": d} for c, d in done], schema)
        if state is not None:
            yield pa.RecordBatch.from_pylist([{"of": current, "digest": state.hexdigest()}], schema)

    lines = (messages.repartition("conv_id").sortWithinPartitions("conv_id", "position")
             .select("conv_id", F.concat("role", F.lit(":"), "text").alias("line")))
    schema = pa.schema([("of", lines.limit(0).toArrow().schema.field("conv_id").type), ("digest", pa.string())])
    digests = lines.mapInArrow(digest, f"of {kind}, digest string")
    asked = conversations.select(F.col("conv_id").alias("asked")).distinct()
    joined = (asked.join(found, F.col("asked").eqNullSafe(F.col("conv_id")), "left")
              .join(digests, F.col("asked").eqNullSafe(F.col("of")), "left"))
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select(F.col("asked").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("digest", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
