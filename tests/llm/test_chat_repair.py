"""Repairs against a plain search over all edits.  The conversations are made up for the tests."""

import hashlib
import random

import pytest

from shopstream.llm import chat_repair

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _cheapest(turns):
    """Cost, letters and repaired turns of the best way, by relaxing every edit until nothing changes."""
    best, changed = {(0, ""): (0, "", ())}, True
    while changed:
        changed = False
        for (used, last), (cost, letters, kept) in list(best.items()):
            ways = [(3, "I", 0, role, "") for role in ("user", "assistant")]
            if used < len(turns):
                turn = turns[used]
                ways.append((4, "D", 1, None, None))
                if turn.fault in (None, "truncated"):
                    extra = 3 if turn.fault else 0
                    ways.append((extra, "K", 1, turn.role, turn.text))
                    ways += [(3 + extra, "R", 1, role, turn.text) for role in ("user", "assistant")]
            for more, letter, uses, role, text in ways:
                after = last if role is None else FOLLOWS.get((last, role[:1]))
                if after is not None:
                    new = (cost + more, letters + letter, kept if role is None else (*kept, (role, text)))
                    if (used + uses, after) not in best or new[:2] < best[used + uses, after][:2]:
                        best[used + uses, after], changed = new, True
    return min(best[len(turns), end] for end in ("", "a") if (len(turns), end) in best)


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 63, 64, 65, 200])
def test_repairs_are_the_cheapest(size):
    rng = random.Random(size)
    for _ in range(20 if size < 10 else 3):
        turns = [chat_repair.Turn(i, rng.choice(["user", "assistant", "system", "tool", ""]), f"t{i}",
                                  rng.choice([None, None, None, "blank", "duplicate", "truncated"]), True) for i in range(size)]
        edits = list(chat_repair.repaired(iter(turns)))
        kept = tuple((e["role"], e["text"]) for e in edits if e["edit"] != "D")
        assert (sum(e["cost"] for e in edits), "".join(e["edit"] for e in edits), kept) == _cheapest(turns)


def _summary(spark, rows):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, edit string, cost int")
    return {r.conv_id: r.asDict() for r in chat_repair.repair_summary(chat_repair.repair_conversations(turns)).collect()}


def test_faults_gaps_and_digest(spark):
    long = "word " * 100_000 + "."
    got = _summary(spark, [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 1, "assistant", "Yes!"), (1, 5, "user", "no end"),
        (2, None, None, None), (2, None, "user", "\t\n"), (3, 4, "user", long), (3, 7, "user", long + " "),
        (None, 1, "user", "Lost?"), (None, 2, "assistant", "Found.")])
    assert got[1] == {"conv_id": 1, "gaps": 3, "blank": 0, "duplicate": 1, "truncated": 1, "illegal": 1, "cost": 8, "audit": "KKDD",
                      "repaired_sha256": hashlib.sha256(b"user:Hi.\nassistant:Yes!").hexdigest()}
    assert (got[2]["gaps"], got[2]["blank"], got[2]["audit"]) == (0, 2, "DD")
    assert got[2]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert (got[3]["gaps"], got[3]["duplicate"], got[3]["illegal"], got[3]["cost"], got[3]["audit"]) == (2, 0, 1, 3, "KR")
    assert (got[None]["cost"], got[None]["audit"]) == (0, "KK")


def test_no_conversations(spark):
    assert _summary(spark, []) == {}
