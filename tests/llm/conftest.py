import os
import random

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words int, hash string, size int, label int"


@pytest.fixture(autouse=True)
def workers_find_the_package(spark):
    spark.sparkContext.environment["PYTHONPATH"] = ROOT


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with columns whose names the operators use themselves."""
    def make(texts):
        rows = [(i, t, "en", "s", len(t or ""), 1, "x", 2, 3) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)
    return make


@pytest.fixture(scope="session")
def sentence():
    """Invented text of a few words, from a generator seeded by the caller."""
    def make(rng: random.Random, n: int, words: str = "ant bee cat dog elk fox gnu hen ibis jay kid lynx") -> str:
        return " ".join(rng.choice(words.split()) for _ in range(n))
    return make
