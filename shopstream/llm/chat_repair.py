"""Repairs the structure of conversations with the cheapest edits.

A well-formed conversation is an optional system turn followed by pairs of user
and assistant turns, or it is empty.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What may follow: (part of the grammar, first letter of a role) -> next part.
FOLLOWS = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("user", "a"): "assistant",
           ("assistant", "u"): "user"}
#: Parts at which a conversation may end.
ENDS = ("start", "assistant")
NAMES = {"u": "user", "a": "assistant"}
#: Costs of the edits: keep, give another role, delete, insert; and of keeping a truncated text.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Turns that are searched at once.
SEARCHED_TURNS = 64

SCHEMA = ("conv_id long, place int, edit string, cost int, role string, text string, turn long, old_role string, "
          "fault string, legal boolean")
_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("place", pa.int32()), ("edit", pa.string()), ("cost", pa.int32()), ("role", pa.string()),
    ("text", pa.string()), ("turn", pa.int64()), ("old_role", pa.string()), ("fault", pa.string()), ("legal", pa.bool_())])


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None
    legal: bool


def _edits(turn: Turn | None, part: str) -> Iterator[tuple[int, str, bool, str]]:
    """Edits possible at ``part`` before ``turn``: cost, letter, whether the turn is used up, and the next part."""
    for letter in NAMES:
        if after := FOLLOWS.get((part, letter)):
            yield INSERT, "I", False, after
    if turn is None:
        return
    yield DELETE, "D", True, part
    if turn.fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if turn.fault == "truncated" else 0
    if after := FOLLOWS.get((part, turn.role[:1])):
        yield KEEP + extra, "K", True, after
    for letter in NAMES:
        if after := FOLLOWS.get((part, letter)):
            yield REROLE + extra, "R", True, after


def lightest_edits(turns: list[Turn], begin: dict[str, tuple[int, str]], last: bool) -> dict[str, tuple[int, str]]:
    """The cheapest way through ``turns`` to each part of the grammar, as cost and letters of the edits.

    An item is a number of turns used up and the part reached.  The agenda
    gives up the item with the lowest cost, ties by the least letters; each
    edit derives a heavier one from it, so an item's first weight is its
    lightest.  ``begin`` holds the weights to start with.  At the ``last`` turns
    the search stops at the first item that may end a conversation.
    """
    agenda = [(cost, letters, 0, part) for part, (cost, letters) in begin.items()]
    heapify(agenda)
    final, reached = set(), {}
    while agenda:
        cost, letters, used, part = heappop(agenda)
        if (used, part) in final:
            continue
        final.add((used, part))
        if used == len(turns):
            reached[part] = (cost, letters)
            if last and part in ENDS:
                return {part: reached[part]}
        for more, letter, uses, after in _edits(turns[used] if used < len(turns) else None, part):
            if (used + uses, after) not in final:
                heappush(agenda, (cost + more, letters + letter, used + uses, after))
    return reached


def repaired(turns: Iterator[Turn]) -> Iterator[dict]:
    """The edits of one conversation in order.

    Long conversations are searched in pieces.  Edits that all the ways still
    open have in common are settled at once, so little is held at a time.
    """
    part, ways, waiting, place = "start", {"start": (0, "")}, [], 0
    piece = list(islice(turns, SEARCHED_TURNS))
    while piece:
        following = list(islice(turns, SEARCHED_TURNS))
        ways = lightest_edits(piece, ways, last=not following)
        waiting += piece
        settled = os.path.commonprefix([letters for _, letters in ways.values()])
        ways = {end: (cost, letters[len(settled):]) for end, (cost, letters) in ways.items()}
        used = 0
        for letter in settled:
            old = None if letter == "I" else waiting[used]
            used += letter != "I"
            row = {"place": place, "edit": letter, "cost": {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[letter]}
            if old:
                row |= {"turn": old.turn, "old_role": old.role, "fault": old.fault, "legal": old.legal}
            if letter != "D":
                role = old.role if letter == "K" else "assistant" if part == "user" else "user"
                part = FOLLOWS[part, role[0]]
                row |= {"role": role, "text": old.text if old else ""}
                row["cost"] += TRUNCATED if old and old.fault == "truncated" else 0
            yield row
            place += 1
        del waiting[:used]
        piece = following


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, one row each, numbered by ``place``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns are ordered by ``turn``, NULL first, ties by role and text; a NULL role
    or text is one space.  A turn is at ``fault`` when it is ``blank``, a
    ``duplicate`` of an earlier one with the same role and text, or
    ``truncated``, without a closing ``.``, ``!`` or ``?``; the first of these
    counts.  Blank and duplicate turns are deleted.

    ``edit`` is K (keep), R (give another role), D (delete) or I (insert an
    empty turn); of equally cheap repairs the one whose letters come first is
    taken.  ``role`` and ``text`` are those after the repair, NULL for deleted
    turns; ``turn``, ``old_role`` and ``fault`` are NULL for inserted ones.
    ``legal`` says whether the old role may follow the one before it.

    A conversation's rows pass through one task as a stream; the task remembers
    16 bytes for each turn.  The rows of a conversation follow each other.
    """
    said = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    shown = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    rows = said.withColumns({
        "seen": F.unhex(F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"))),
        "fault": F.when(shown == "", "blank").when(~F.right(shown, F.lit(1)).isin(*".!?"), "truncated")})

    def read(group: Iterator[dict]) -> Iterator[Turn]:
        seen, before = set(), None
        for row in group:
            fault = "duplicate" if row["fault"] != "blank" and row["seen"] in seen else row["fault"]
            seen.add(row["seen"])
            legal = before is None or before + row["role"][:1] in ("su", "ua", "au")
            before = row["role"][:1]
            yield Turn(row["turn"], row["role"], row["text"], fault, legal)

    def edits(rows: Iterator[dict]) -> Iterator[dict]:
        for conv, group in groupby(rows, key=lambda r: r["conv_id"]):
            for row in repaired(read(group)):
                yield {"conv_id": conv} | row

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = edits(row for batch in batches for row in batch.to_pylist())
        while block := list(islice(out, 2_000)):
            yield pa.RecordBatch.from_pylist(block, _ARROW)

    order = ["conv_id", "turn", "role", "text"]
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(repair, SCHEMA)


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`, read in the order in which that gives them.

    Counts missing turn numbers (``gaps``), turns by fault and ``illegal``
    neighbours, sums the cost, and gives the edits' letters as ``audit`` and the
    SHA-256 of the repaired ``role:text`` lines.
    """
    def summed(rows: Iterator[dict]) -> Iterator[dict]:
        for conv, group in groupby(rows, key=lambda r: r["conv_id"]):
            digest, letters, first = hashlib.sha256(), [], True
            counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
            last = None
            for row in group:
                letters.append(row["edit"])
                counts["cost"] += row["cost"]
                counts["illegal"] += row["legal"] is False
                if row["fault"]:
                    counts[row["fault"]] += 1
                if row["turn"] is not None:
                    counts["gaps"] += 0 if last is None else max(0, row["turn"] - last - 1)
                    last = row["turn"]
                if row["role"] is not None:
                    digest.update(f"{'' if first else chr(10)}{row['role']}:{row['text']}".encode())
                    first = False
            yield {"conv_id": conv} | counts | {"audit": "".join(letters), "repaired_sha256": digest.hexdigest()}

    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    arrow = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in numbers], ("audit", pa.string()),
                       ("repaired_sha256", pa.string())])

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = summed(row for batch in batches for row in batch.to_pylist())
        while block := list(islice(out, 2_000)):
            yield pa.RecordBatch.from_pylist(block, arrow)

    return edits.mapInArrow(summary, f"conv_id long, {', '.join(n + ' long' for n in numbers)}, audit string, repaired_sha256 string")
