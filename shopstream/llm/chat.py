"""Renders each conversation once per speaker, with that speaker as the assistant."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.numbering import in_order, placed, runs_of
from shopstream.session import new_run_dir

#: Turns of a conversation that are rendered as one text.
PART_TURNS = 2_000
SCHEMA = ("conv_id long, speaker string, first_turn long, n_turns int, text string, "
          "masks array<struct<start: int, end: int>>")


def render(turns: list[tuple[str, str]], speaker: str, narrator: str) -> tuple[str, list[dict[str, int]]]:
    """The text of ``(speaker, text)`` turns as seen by ``speaker``, and the character spans to learn.

    The speaker's turns are headed ``assistant``, the narrator's ``system`` and
    all others ``user`` with their name.  A span covers a turn of the speaker
    with its end mark.
    """
    pieces, masks, size = [], [], 0
    for who, said in turns:
        role = "assistant" if who == speaker else "system" if who == narrator else f"user name={who}"
        head, body = f"<|{role}|>\n", f"{said}<|end|>"
        if who == speaker:
            masks.append({"start": size + len(head), "end": size + len(head) + len(body)})
        pieces += [head, body, "\n"]
        size += len(head) + len(body) + 1
    return "".join(pieces), masks


def rotate_perspectives(turns: DataFrame, narrator: str = "system", part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation and speaker: the dialogue with that speaker as assistant.

    ``turns`` has ``conv_id, turn, role, text``, where ``role`` names the
    speaker; other columns are ignored.  The ``narrator`` sets the scene and is
    no speaker, so a conversation of its turns alone gives no row.  Turns are
    ordered by ``turn``, then speaker and text; NULL numbers come first, a NULL
    speaker is named ``unknown``, NULL text is empty, and repeated rows are
    repeated turns.  A conversation of more than ``part_turns`` turns gives a
    row for each ``part_turns`` of them, told apart by ``first_turn``; others
    stay whole.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    known = said.groupBy(F.col("conv_id").alias("conv")).agg(
        F.count("*").alias("size"), F.array_sort(F.collect_set("role")).alias("speakers"))
    joined = said.join(known, F.col("conv_id").eqNullSafe(F.col("conv"))).drop("conv")
    order = ["conv_id", "turn", "role", "text"]
    parts = joined.filter(F.col("size") <= part_turns).withColumn("part", F.lit(0))
    if not known.filter(F.col("size") > part_turns).isEmpty():
        # A place in the order that does not depend on how the rows are spread over tasks.
        name = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("name")
        long = in_order(joined.filter(F.col("size") > part_turns).select("*", name).drop("size"), ["name", *order[1:]],
                        new_run_dir(turns.sparkSession, "long-chats"))
        numbered = placed(long, runs_of(long, ["name"]), ["name"]).drop("name", "at")
        parts = parts.unionByName(numbered.withColumn("part", F.floor(F.col("place") / part_turns).cast("int")).drop("place"))

    def views(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv, _), group in groupby(rows, key=lambda r: (r["conv_id"], r["part"])):
            part = list(group)
            talk = [(r["role"], r["text"]) for r in part]
            for speaker in part[0]["speakers"]:
                if speaker != narrator:
                    text, masks = render(talk, speaker, narrator)
                    yield {"conv_id": conv, "speaker": speaker, "first_turn": part[0]["turn"],
                           "n_turns": len(part), "text": text, "masks": masks}

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = views(row for batch in batches for row in batch.to_pylist())
        while block := list(islice(out, 200)):
            yield pa.RecordBatch.from_pylist(block, _ARROW)

    return (parts.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", *order[1:])
            .select(*order, "part", "speakers").mapInArrow(rendered, SCHEMA))


_ARROW = pa.schema([("conv_id", pa.int64()), ("speaker", pa.string()), ("first_turn", pa.int64()),
                    ("n_turns", pa.int32()), ("text", pa.string()),
                    ("masks", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
