"""Quality, language and mixing: held-out accuracy and odd rows on small invented texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from shopstream.llm import language, mixing, quality

EN = "the and of that with this from have there which would about"
DE = "der und das nicht eine werden schon durch zwischen über für ich"


def test_quality_on_held_out_rows(spark, make_docs, sentence):
    rng = random.Random(4)
    good = [sentence(rng, 40) for _ in range(150)]
    bad = [sentence(rng, 40).upper().replace(" ", "!! ") for _ in range(150)]
    docs = make_docs([t for pair in zip(good, bad) for t in pair] + [None, ""])
    labels = docs.filter("doc_id < 200").select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("label"))
    model = quality.train(docs, labels.unionByName(spark.createDataFrame([(201, None)], "doc_id long, label int")))
    got = {r[0]: r[1] for r in docs.select("doc_id", quality.quality_score(F.col("text"), model)).collect()}
    assert all((got[i] >= 0.5) == (i % 2 == 0) for i in range(200, 300))
    assert 0 <= got[300] == got[301] <= 1


def test_quality_without_labels(make_docs):
    docs = make_docs(["a", None])
    model = quality.train(docs, docs.select("doc_id", "label").filter("false"))
    assert [r[0] for r in docs.select(quality.quality_score(F.col("text"), model)).collect()] == [0.5, 0.5]


def test_languages_and_mixed_spans(make_docs, sentence):
    rng = random.Random(5)
    docs = make_docs([sentence(rng, 30, EN if i % 2 else DE) for i in range(80)])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "en").otherwise("de"))
    model = language.train(docs.filter("doc_id < 60"))
    new = make_docs([r["text"] for r in docs.filter("doc_id >= 60").orderBy("doc_id").collect()] + [
        None, "", "12 !", f"{sentence(rng, 20, EN)}. {sentence(rng, 30, DE)}", sentence(rng, 30000, EN)])
    got = [r[0] for r in new.select(language.identify_language(F.col("text"), model)).collect()]
    assert [g["lang"] for g in got[:20]] == ["de", "en"] * 10
    assert [(g["lang"], g["score"], g["spans"]) for g in got[20:23]] == [("und", 0.0, [])] * 3
    assert [tuple(s) for s in got[23]["spans"]] == [(0, 20, "en"), (20, 50, "de")] and got[23]["lang"] == "de"
    assert got[24]["lang"] == "en" and got[24]["score"] == 1


def test_texts_in_other_languages_are_not_known(make_docs, sentence):
    rng = random.Random(12)
    model = language.train(make_docs([sentence(rng, 400, EN) for _ in range(40)]).withColumn("lang", F.lit("en")))
    new = make_docs([sentence(rng, 30, EN), sentence(rng, 30, "się nie jest który przez tylko było może"), "это не тот язык", "12", None])
    got = new.orderBy("doc_id").select(language.identify_language(F.col("text"), model).alias("found")).select("found.known")
    assert [r.known for r in got.collect()] == [True, False, False, False, False]


def test_best_paths_match_every_sequence():
    rng = np.random.default_rng(6)
    scores = [rng.normal(size=(n, 3)).astype(np.float32) for n in (1, 6, 4, 6, 2)]
    for table, path in zip(scores, language.best_paths(scores, 0.7)):
        total = lambda p: sum(table[i, k] for i, k in enumerate(p)) - 0.7 * np.count_nonzero(np.diff(p))
        best = max(total(p) for p in np.ndindex(*[3] * len(table)))
        assert abs(total(path) - best) < 1e-5


def test_a_sample_of_a_huge_corpus_is_not_empty():
    for total in (50 * 10**9, 10**13):
        assert abs(language.drawn_below(20_000, total) / 2**62 * total - 20_000) < 1
    assert language.drawn_below(20_000, 5) == 2**62


def test_no_learned_language(make_docs):
    model = language.train(make_docs(["a"]).filter("false"))
    assert make_docs(["text"]).select(language.identify_language(F.col("text"), model)).first()[0]["lang"] == "und"


def test_mix_reaches_its_targets(make_docs, sentence):
    rng = random.Random(7)
    docs = make_docs([sentence(rng, 50, EN if i % 4 else DE) for i in range(400)] + [None, ""])
    labelled = docs.filter("doc_id < 200").select(
        "doc_id", F.when(F.col("doc_id") % 4 > 0, "web").otherwise("books").alias("domain"))
    mixed = mixing.mix_documents(docs, labelled, {"web": 0.5, "books": 0.5}, "books")
    used = F.col("rate") * F.col("n_tokens")
    share = mixed.agg(F.sum(F.when(F.col("doc_id") % 4 == 0, used)) / F.sum(used)).first()[0]
    assert abs(share - 0.5) < 0.03
    assert mixed.count() == 402 and mixed.filter("rate < 0").count() == 0
    assert mixed.filter("doc_id % 4 = 0 and n_tokens > 0 and not kept").count() <= 3


def test_a_domain_below_its_share_is_repeated(make_docs, sentence):
    rng = random.Random(12)
    docs = make_docs([sentence(rng, 50, EN if i % 20 else DE) for i in range(800)])
    labelled = docs.filter("doc_id < 400").select(
        "doc_id", F.when(F.col("doc_id") % 20 > 0, "web").otherwise("books").alias("domain"))
    mixed = mixing.mix_documents(docs, labelled, {"web": 0.85, "books": 0.1, "none": 0.05}, "web")
    few, used = F.col("doc_id") % 20 == 0, F.col("rate") * F.col("n_tokens")
    totals = mixed.agg(F.sum(F.when(few, used)), F.sum(F.when(~few, used))).first()
    assert abs(totals[0] / totals[1] - 0.1 / 0.85) < 0.01 and abs(totals[1] / (760 * 50) - 1) < 0.02
    drawn = mixing.draw_documents(docs, mixed)
    counts = drawn.agg(F.count(F.when(few, 1)), F.count(F.when(~few, 1))).first()
    assert drawn.columns == docs.columns and 80 <= counts[0] <= 100 and 740 <= counts[1] <= 780


def test_mix_of_nothing(make_docs):
    docs = make_docs(["a"]).filter("false")
    assert mixing.mix_documents(docs, docs.select("doc_id", F.lit("web").alias("domain")), {"web": 1}, "web").count() == 0


def test_a_few_telling_words_show_among_many_others():
    """Every fifth invented text holds three marking words; all others come from 100,000."""
    draw = np.random.default_rng(7)
    y = np.arange(1200) % 5 // 4
    texts = [" ".join([f"w{w}" for w in draw.integers(0, 100_000, 300)] + ["marka", "markb", "markc"] * k) for k in y]
    stats, words = np.array([quality.statistics(t) for t in texts]), [mixing._buckets(t) for t in texts]
    model = mixing.fit_domains(stats[:900], words[:900], y[:900], ["plain", "marked"], "plain")
    found = model.posteriors(stats[900:], words[900:])[:, 1] > 0.5
    assert (found == y[900:]).mean() > 0.98
