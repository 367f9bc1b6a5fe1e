"""Repairing the order of speakers in conversations at the least cost.

A sound conversation is empty, or an optional system message followed by
pairs of a user's and an assistant's message. Messages may be kept, given
another role or deleted, and empty ones inserted. A walk over the messages
finds the cheapest way: its nodes say how many messages are used and whose
turn it is. The weight of a way is one whole number. Its high digits are the
cost; below them, each edit's letter has a digit of its own, from the left,
with zeros behind the last. So the smallest number is the cheapest way, and
the first in alphabetical order among equals, and it spells out the edits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

# What an edit costs; the letters' order is their digits' order.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
DIGIT = {letter: 1 + i for i, letter in enumerate("DIKR")}
DIGIT_BITS = 3

# Where a repaired conversation can stand: nothing yet, or the last speaker's initial.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
NEXT = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}

FAULTS = ("blank", "duplicate", "truncated")
WHITE_SPACE = " \t\n\x0b\f\r"


def cheapest_edits(initials: Sequence[str], faults: Sequence[str | None]) -> tuple[int, str]:
    """The least cost, and the edits' letters, for messages with these role initials and faults."""
    # No best way inserts more than two messages behind each given one.
    width = DIGIT_BITS * (3 * len(initials) + 3)
    # The weight of the best way to each place, and its number of edits.
    ways: dict[str, tuple[int, int]] = {START: (0, 0)}

    def offer(to: dict, place: str, way: tuple[int, int], letter: str, extra: int = 0) -> None:
        weight, edits = way
        digit = DIGIT[letter] << (width - DIGIT_BITS * (edits + 1))
        found = weight + ((COST[letter] + extra) << width) + digit, edits + 1
        if place not in to or found < to[place]:
            to[place] = found

    def insert() -> None:
        for target in (USER, ASSISTANT):
            for place in [p for p in ways if NEXT[p] == target]:
                offer(ways, target, ways[place], INSERT)

    insert()
    for initial, fault in zip(initials, faults):
        after: dict[str, tuple[int, int]] = {}
        for place, way in ways.items():
            offer(after, place, way, DELETE)
            if fault in ("blank", "duplicate"):
                continue
            extra = fault == "truncated"
            offer(after, NEXT[place], way, REROLE, extra)
            if initial == NEXT[place] or (initial == SYSTEM and place == START):
                offer(after, initial, way, KEEP, extra)
        ways = after
        insert()
    weight, edits = min(ways[place] for place in (START, ASSISTANT) if place in ways)
    letters = (weight >> (width - DIGIT_BITS * (i + 1)) & 7 for i in range(edits))
    return weight >> width, "".join("DIKR"[digit - 1] for digit in letters)


def apply_edits(messages: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The messages ``(role, text)`` that are there after the edits."""
    repaired, place, given = [], START, iter(messages)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(given)
        if edit == DELETE:
            continue
        place = role[:1] if edit == KEEP else NEXT[place]
        repaired.append((role if edit == KEEP else ROLES[place], text))
    return repaired


def find_faults(messages: Sequence[tuple[str, str]]) -> list[str | None]:
    """Each message's first fault: blank, a duplicate of an earlier one, or ended without a full stop."""
    faults, seen = [], set()
    for message in messages:
        told = message[1].rstrip(WHITE_SPACE)
        faults.append(
            "blank" if not told else "duplicate" if message in seen else "truncated" if told[-1] not in ".!?" else None
        )
        seen.add(message)
    return faults


def repair_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``conv_id, turn, role, text``, with its faults and its repaired messages.

    ``gaps`` (missing turn numbers), ``blank, duplicate, truncated`` (messages
    by first fault), ``illegal`` (neighbours whose roles can't follow each
    other), ``cost`` and ``audit`` (letters of the edits: Delete, Insert,
    Keep, Rerole), and ``messages``, an array of ``role, text``.

    Messages are taken by turn, those without one first, and by role and text
    within a turn. A null role or text counts as empty. Rows without a
    ``conv_id`` are one conversation. An empty table gives an empty one, and
    other columns are ignored. Only the messages of one conversation, which
    make one row of the result, are held at a time.
    """
    longs = ["gaps", *FAULTS, "illegal", "cost"]
    message = StructType().add("role", StringType()).add("text", StringType())
    fields = messages.select("conv_id").schema
    for name in longs:
        fields = fields.add(name, LongType())
    fields = fields.add("audit", StringType()).add("messages", ArrayType(message))
    repaired_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def repair(turns: list[int | None], talk: list[tuple[str, str]]) -> tuple:
        known = {t for t in turns if t is not None}
        gaps = max(known) - min(known) + 1 - len(known) if known else 0
        faults, initials = find_faults(talk), [role[:1] for role, _ in talk]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit = cheapest_edits(initials, faults)
        repaired = [{"role": role, "text": text} for role, text in apply_edits(talk, audit)]
        return gaps, *map(faults.count, FAULTS), illegal, cost, audit, repaired

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        current, turns, talk = None, [], []

        def flush(id_type: pa.DataType) -> pa.RecordBatch:
            ids, *numbers, audits, repaired = zip(*rows)
            rows.clear()
            arrays = [pa.array(ids, id_type), *[pa.array(n, pa.int64()) for n in numbers]]
            return pa.RecordBatch.from_arrays(
                [*arrays, pa.array(audits, pa.string()), pa.array(repaired, repaired_type)], fields.names
            )

        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for conversation, turn, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if talk and conversation != current:
                    rows.append((current, *repair(turns, talk)))
                    turns, talk = [], []
                current = conversation
                turns.append(turn)
                talk.append((role, text))
            if rows:
                yield flush(id_type)
        if talk:
            rows.append((current, *repair(turns, talk)))
            yield flush(id_type)

    given = messages.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return given.repartition("conv_id").sortWithinPartitions(*given.columns).mapInArrow(run, fields)


def repair_report(repaired: DataFrame) -> DataFrame:
    """``repair_conversations`` with a digest of the repaired ``role:text`` lines in place of the messages."""
    lines = F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("messages")
