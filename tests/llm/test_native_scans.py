"""Licence scan and decontamination against plain Python over small rows."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shopstream.llm import decontaminate
from shopstream.llm.decontaminate import contamination_report, find_contamination
from shopstream.llm.license_scan import Template, license_report, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def test_licence_names_match_a_plain_search(make_docs):
    rng = random.Random(1)
    parts = ["MIT License", "mit", "license", "General Public", "Apache-License", "public license", "É", "general", "K"]
    texts = [None, "", "!!", "license mit license mit license"] + [
        " ".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(60)] + ["x " * 30000 + "MIT license"]
    docs = make_docs(texts)
    got = {r["doc_id"]: r for r in license_report(docs.unionByName(docs.limit(3))).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w = words(text)
        places = [(j, label) for label, phrase in PHRASES.items() for j in range(len(w))
                  if w[j:j + len(phrase.split())] == phrase.split()]
        starts = [j for j, _ in places]
        assert tuple(got[i])[:6] == (i, len(w), len(places), min(starts, default=None), max(starts, default=None),
                                     ",".join(sorted({label for _, label in places})))
        assert 0 <= got[i]["score"] <= 1


def test_notice_with_an_inserted_word_is_found(make_docs):
    text = ("See: redistribution and use in source and compiled binary forms, with or without modification, "
            "are permitted")
    found = scan_licenses(make_docs([text, "redistribution and use"])).filter("label is not null").collect()
    assert [(r["doc_id"], r["label"], r["start"]) for r in found] == [(0, "bsd", 1)]


def test_notices_with_a_changed_or_missing_word_are_found(make_docs):
    texts = {"Released under CC BY-SA 4.0": "cc-by-sa", "Released under CC BY 4.0": "cc-by",
             "Licensed under CC BY-NC 4.0": "cc-by-nc", "Licensed under CC BY-NC-SA 4.0": "",
             "Licensed under Apache License, Version 2.0": "apache,apache-2.0",
             "Licensed under the Apache License, Version 1.1": "apache",
             "Published under the MIT license": "mit,mit-notice", "Released under the new license": ""}
    got = {r["doc_id"]: r["labels"] for r in license_report(make_docs(list(texts))).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_templates_may_have_any_length(make_docs):
    """A phrase of 700 invented words, of which one text lacks a few and another has only half."""
    phrase = [f"w{i % 90}x{i // 7}" for i in range(700)]
    texts = ["so " + " ".join(phrase), " ".join(phrase[:300] + phrase[302:]), " ".join(phrase[:350])]
    templates = [Template("loose", " ".join(phrase), False), Template("exact", " ".join(phrase), True)]
    found = scan_licenses(make_docs(texts), templates).filter("label is not null").collect()
    assert sorted((r["doc_id"], r["label"], r["start"]) for r in found) == [(0, "exact", 1), (0, "loose", 1), (1, "loose", 0)]


def test_lesser_licence_is_not_the_general_one(make_docs):
    texts = ["Licensed under the GNU Lesser General Public License, version 3",
             "licensed under the GNU General Public License version 3"]
    assert [r["labels"] for r in license_report(make_docs(texts)).orderBy("doc_id").collect()] == ["gpl,lgpl", "gpl,gpl-3.0"]


def test_empty_tables(make_docs):
    none = make_docs(["a"]).filter("false")
    bench = none.select(F.col("doc_id").alias("item_id"), "text")
    assert license_report(none).count() == 0
    assert contamination_report(none, bench).count() == 0
    assert contamination_report(make_docs(["a b", None]), bench).filter("not contaminated").count() == 2


@pytest.mark.parametrize("filter_bits", [1 << 26, 64])
def test_contamination_matches_a_plain_search(spark, make_docs, sentence, monkeypatch, filter_bits):
    """With a filter of the usual size, and with one so small that nearly every place passes."""
    monkeypatch.setattr(decontaminate, "FILTER_BITS", filter_bits)
    rng = random.Random(2)
    items = [sentence(rng, n) for n in (30, 14, 10, 9, 4, 1, 0)] + [None, "zebra zebra zebra " * 6]
    items.append(items[0])
    texts = [None, "", "zebra " * 200]
    for _ in range(60):
        cut = words(rng.choice(items[:5]))
        start = rng.randrange(len(cut))
        texts.append(f"{sentence(rng, rng.randrange(30))}, {' '.join(cut[start:start + rng.randrange(3, 25)]).upper()}! "
                     + sentence(rng, rng.randrange(30)))
    docs = make_docs(texts)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string").withColumn("words", F.lit(1))
    got = {r["doc_id"]: r for r in find_contamination(docs.unionByName(docs.limit(5)), bench).collect()}
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for item, passage in enumerate(items):
            p = words(passage)
            n = min(10, len(p))
            known = {tuple(p[j:j + n]) for j in range(len(p) - n + 1)} if n else set()
            for j in range(len(w) - n + 1):
                if n and tuple(w[j:j + n]) in known:
                    hit |= set(range(j, j + n))
                    found.add(item)
        assert (got[i]["n_words"], got[i]["n_hit"], sorted(got[i]["items"])) == (len(w), len(hit), sorted(found))
