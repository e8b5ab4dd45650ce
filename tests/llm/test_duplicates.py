"""Exact and near duplicates against brute force over small rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shopstream.llm import jaccard_join
from shopstream.llm.components import connected_components
from shopstream.llm.exact_dedup import exact_duplicates
from shopstream.llm.jaccard_join import prefix_length, similar_documents


@pytest.mark.parametrize("hashed", [F.md5, lambda text: F.lit("same")])
def test_exact_groups(make_docs, hashed):
    texts = ["One", "one", "ONE ", None, "", "É", "é", "one"]
    got = {r["doc_id"]: tuple(r)[1:4] for r in exact_duplicates(make_docs(texts), content_hash=hashed).collect()}
    assert got == {0: (7, 3, False), 1: (7, 3, False), 7: (7, 3, True), 2: (2, 1, True), 3: (4, 2, False),
                   4: (4, 2, True), 5: (5, 1, True), 6: (6, 1, True)}
    sha = exact_duplicates(make_docs(["É A"])).first()["text_sha256"]
    assert sha == hashlib.sha256("É a".encode()).hexdigest()


def test_exact_smallest_and_empty(make_docs):
    assert exact_duplicates(make_docs(["a", "A"]), keep="smallest").filter("kept").first()["doc_id"] == 0
    assert exact_duplicates(make_docs(["a"]).filter("false")).count() == 0
    with pytest.raises(ValueError):
        exact_duplicates(make_docs(["a"]), keep="first")


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 199), (200, 199)]
    got = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 199: 199, 200: 199}


def runs(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_match_brute_force(make_docs, sentence):
    rng = random.Random(3)
    vocabulary = " ".join(f"w{i}" for i in range(400))
    texts = [None, "", "!!!", "two words", "Two Words"]
    for size in (12, 60, 200):
        for _ in range(6):
            base = sentence(rng, size, vocabulary).split()
            for _ in range(rng.randrange(1, 9)):
                copy = list(base)
                for _ in range(rng.randrange(0, 4)):
                    copy[rng.randrange(len(copy))] = f"w{rng.randrange(400)}"
                texts.append(" ".join(copy))
    # One group larger than a block, so that its texts are compared in several tasks.
    base = sentence(rng, 300, vocabulary)
    texts += [f"{base} end{i}" for i in range(300)]
    got = {r["doc_id"]: r for r in similar_documents(make_docs(texts)).collect()}
    sets = [runs(t) for t in texts]
    sets[2] = set()
    links = {i: {j for j, other in enumerate(sets) if other != own and other and len(own & other) >= 0.8 * len(own | other)}
             for i, own in enumerate(sets) if own}
    distinct = {i: len({frozenset(sets[j]) for j in near}) for i, near in links.items()}
    assert {i: got[i]["n_links"] for i in distinct} == distinct
    for i in range(len(texts)):
        same = [j for j, s in enumerate(sets) if s and s == sets[i]] or [i]
        assert (got[i]["text_id"], got[i]["n_copies"]) == (min(same), len(same))
        assert all(got[j]["class_id"] == got[i]["class_id"] for j in links.get(i, ()))
        assert got[i]["class_id"] <= i
    assert [got[i]["class_id"] for i in range(5)] == [0, 1, 2, 3, 3]


@pytest.mark.parametrize("n, block", [(150, 256), (12, 1)])
def test_every_pair_of_a_group_counts_once(make_docs, monkeypatch, n, block):
    """All pairs have a similarity of just 0.8; with blocks for one text each, some stay empty."""
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", block)
    base = " ".join(f"w{i}" for i in range(84))
    docs = make_docs([f"{base} " + " ".join(f"t{t}x{i}" for i in range(10)) for t in range(n)])
    assert {(r["class_id"], r["n_links"]) for r in similar_documents(docs).collect()} == {(0, n - 1)}


def test_texts_that_are_less_alike_form_no_group(spark, make_docs, monkeypatch):
    """600 texts share 0.41 of their runs, and two of them more than 0.8."""
    groups = []
    found = jaccard_join.connected_components
    monkeypatch.setattr(jaccard_join, "connected_components", lambda links: groups.append(found(links)) or groups[-1])
    base = " ".join(f"w{i}" for i in range(62))
    texts = [f"{base} " + " ".join(f"t{t}x{i}" for i in range(42)) for t in range(600)]
    texts[7] = texts[3] + " end"
    own, other = runs(texts[0]), runs(texts[1])
    assert 0.4 < len(own & other) / len(own | other) < 0.42
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_documents(make_docs(texts)).collect()}
    assert got == {i: (3, 1) if i in (3, 7) else (i, 0) for i in range(600)}
    assert groups[0].groupBy("component").count().agg(F.max("count")).first()[0] < 10


def test_near_duplicates_of_nothing(make_docs):
    assert similar_documents(make_docs(["a"]).filter("false")).count() == 0


def test_prefixes_shorten_until_the_recall_is_met():
    assert prefix_length(0.8, 0.5) > prefix_length(0.8, 0.99) >= prefix_length(0.5, 0.99)
