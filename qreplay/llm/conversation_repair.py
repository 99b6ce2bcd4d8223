"""Repair the structure of conversations: blank, repeated and misplaced turns.

Spark brings each conversation's turns together in order and marks their
faults; :mod:`role_grammar` then finds the cheapest edits that restore the
order of roles.  Turns stream through and leave as soon as no later turn can
change their edit, so a conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qreplay.llm import role_grammar

BLANKS = " \t\n\x0b\x0c\r"
TURNS_AT_ONCE = 256
REPAIRED = (
    "place long, edit string, fault string, turn long, old_role string, role string, text string"
)
SUMMARY = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
LEGAL_PAIRS = ("su", "ua", "au")


def _together(rows: DataFrame) -> DataFrame:
    """Each conversation in one partition.  The stated number of partitions
    keeps small inputs from ending in a single task."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id")


def _marked(turns: DataFrame, id: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns in order with their first ``fault`` and the parser's letter."""
    rows = turns.select(
        F.col(id).alias("id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"),
    )
    copy = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn"))
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    fault = (
        F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (
        _together(rows)
        .withColumn("copy", copy)
        .withColumn("fault", fault)
        .withColumn(
            "letter",
            F.when(F.col("fault").isin("blank", "duplicate"), "-")
            .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter),
        )
        .sortWithinPartitions("id", "turn", "role", "text", "copy")
        .drop("copy")
    )


def _edited(turns: Iterator[dict]) -> Iterator[dict]:
    """One conversation's turns with their edits, and the inserted turns."""
    parses, waiting, place, expected = role_grammar.START, [], 0, "user"

    def settle(edits: str) -> Iterator[dict]:
        nonlocal waiting, place, expected
        used = 0
        for edit in edits:
            row = {"edit": edit, "fault": None, "turn": None, "old_role": None, "role": None, "text": None}
            if edit == "I":
                row.update(role=expected, text="")
            else:
                old = waiting[used]
                used += 1
                row.update(fault=old["fault"], turn=old["turn"], old_role=old["role"])
                if edit != "D":
                    row.update(role=old["role"] if edit == "K" else expected, text=old["text"])
            if edit != "D":
                expected = "assistant" if row["role"][:1] == "u" else "user"
            yield row | {"place": place}
            place += 1
        waiting = waiting[used:]

    while chunk := [turn for _, turn in zip(range(TURNS_AT_ONCE), turns)]:
        waiting += chunk
        _, edits, parses = role_grammar.advance(parses, "".join(t["letter"] for t in chunk))
        yield from settle(edits)
    yield from settle(role_grammar.finish(parses)[1])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    size = 2048
    while part := [row for _, row in zip(range(size), rows)]:
        yield pa.RecordBatch.from_pylist(part, schema)


def _arrow(ids: pa.DataType, fields: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([("id", ids), *((name, kinds[kind]) for name, kind in map(str.split, fields.split(", ")))])


def repair_conversations(
    turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of every conversation with the cheapest edits that repair it.

    Returns one row for each edit, numbered by ``place`` in the conversation
    ``id``: ``edit`` (``K`` kept, ``R`` given another role, ``D`` deleted, ``I``
    inserted), the turn's first ``fault`` (``blank``, ``duplicate``,
    ``truncated`` or null), ``turn``, ``old_role``, and the repaired ``role`` and
    ``text``, which are null for deleted turns.

    Turns are taken by ``turn`` (nulls first), then role and text.  A null role
    or text counts as one space, and a null ``id`` as a conversation of its own.
    Blank turns and repetitions of an earlier turn always go.  Ties go to the
    edits that sort first.  An empty table gives an empty result.  Each
    conversation passes through one task, but is never held whole.
    """
    marked = _marked(turns, id, turn, role, text)
    kind = dict(marked.dtypes)["id"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        ids = first.schema.field("id").type

        def rows() -> Iterator[dict]:
            yield from first.to_pylist()
            yield from _rows(batches)

        edited = (row | {"id": key} for key, group in groupby(rows(), lambda r: r["id"]) for row in _edited(group))
        yield from _batches(edited, _arrow(ids, REPAIRED))

    return marked.mapInArrow(repair, f"id {kind}, {REPAIRED}")


def _summary(edits: Iterator[dict]) -> dict:
    """Faults, cost and digest of one repaired conversation."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    low = high = before = None
    distinct = illegal = cost = 0
    audit, digest, opened = [], hashlib.sha256(), False
    price = {"K": 0, "R": role_grammar.REROLE, "D": role_grammar.DELETE, "I": role_grammar.INSERT}
    for row in edits:
        edit, fault, turn, initial = row["edit"], row["fault"], row["turn"], (row["old_role"] or "")[:1]
        audit.append(edit)
        cost += price[edit]
        if fault:
            faults[fault] += 1
            cost += role_grammar.CUT_OFF * (fault == "truncated" and edit != "D")
        if turn is not None and turn != high:
            low, high, distinct = turn if low is None else low, turn, distinct + 1
        if edit != "I":
            illegal += before is not None and before + initial not in LEGAL_PAIRS
            before = initial
        if edit != "D":
            digest.update(f"{chr(10) * opened}{row['role']}:{row['text']}".encode())
            opened = True
    gaps = high - low + 1 - distinct if distinct else 0
    return {"gaps": gaps, **faults, "illegal": illegal, "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`.

    Returns ``id``, missing turn numbers (``gaps``), turns by fault, ``illegal``
    (neighbours whose roles may not follow each other), the ``cost`` and
    initials (``audit``) of the edits, and the SHA-256 of the repaired
    ``role:text`` lines.
    """
    kind = dict(repaired.dtypes)["id"]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        ids = first.schema.field("id").type

        def rows() -> Iterator[dict]:
            yield from first.to_pylist()
            yield from _rows(batches)

        yield from _batches(({"id": key} | _summary(group) for key, group in groupby(rows(), lambda r: r["id"])), _arrow(ids, SUMMARY))

    return _together(repaired).sortWithinPartitions("id", "place").mapInArrow(summarize, f"id {kind}, {SUMMARY}")
