"""Fingerprints and their likeness against plain Python sets."""

import random

import numpy as np
from pyspark.sql import functions as F

from shopstream.llm import spot_signatures as spots


def test_likeness_is_the_similarity_of_the_sets(monkeypatch):
    monkeypatch.setattr(spots, "COMPARED", 1 << 6)
    rng = random.Random(3)
    sets = [np.array(sorted(rng.sample(range(60), rng.choice([0, 1, 3, 20, 50]))), np.uint32) for _ in range(400)]
    left, right = sets[:200], sets[200:]
    for a, b, found in zip(left, right, spots.likeness(left, right)):
        union = set(a) | set(b)
        assert found == (len(set(a) & set(b)) / len(union) if union else 1.0)
    assert list(spots.likeness([], [])) == []


def test_chains_follow_common_words():
    chain = set(spots.signatures("x " * 20 + "The QUICK of brown fox jumps"))
    assert chain & set(spots.signatures("y " * 30 + "the quick brown fox sleeps")) == set(
        spots.signatures("z " * 30 + "the quick brown fox")) & chain != set()


def test_an_edit_keeps_its_half_and_other_texts_share_nothing(spark, make_docs, sentence):
    rng = random.Random(1)
    words = " ".join("".join(rng.choice("bcdfgklmnprst") + rng.choice("aeiou") for _ in range(3)) for _ in range(900))
    prose = lambda: sentence(rng, 400, words + " the of and in is" * 40)
    one, other, unknown = prose(), prose(), sentence(rng, 300, words)
    half = lambda a, b: a[:len(a) // 2] + b[:len(b) // 2]
    long = one * 300
    rows = [(one, one), (one, half(one, other)), (one, other), (unknown, half(unknown, one)), ("", None), ("", one), ("...", ""),
            (long, long + "!"), ("hut", "hut")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, other string, fingerprint string")
    prints = docs.select(spots.fingerprint(F.col("text")).alias("a"), spots.fingerprint(F.col("other")).alias("b"))
    got = [r.near for r in prints.select(spots.fingerprint_likeness(F.col("a"), F.col("b")).alias("near")).collect()]
    assert got[0] == got[4] == got[6] == got[7] == got[8] == 1.0
    assert got[1] > 0.2 and got[3] > 0.2 and got[2] < 0.02 and got[5] == 0.0
