"""Page text, token files, chats and the whole pipeline over small invented rows."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shopstream.llm import chat, html_text, token_store
from shopstream.session import new_run_dir

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>
<div class="ad">Buy, now, this, very, long, advert, text.</div>%s<form><p>Name, please</p></form>
<div id="comments"><p>A reader says, at length, that this is wrong, wrong, wrong.</p></div><footer>&copy; us</footer>"""


@pytest.mark.parametrize("body, text", [
    ("<article><h1>Head &amp; line</h1><p>One\n two<br>three, &eacute;<p><b>Four</b></article>",
     "Head & line\n\nOne two three, é\n\nFour"),
    ("<div><h2>A</h2><p>Text, with commas, and so on.</p><ul><li>x<li>y</ul></div>",
     "A\n\nText, with commas, and so on.\n\nx\n\ny"),
    ("<main><p>whole</p></main>", "whole"),
])
def test_main_text(body, text):
    assert html_text.extract_text(PAGE % body) == text


LONG, SHORT = "word " * 79 + "word.", "Short, but " + "part of it " * 12 + "too."


@pytest.mark.parametrize("page", [
    "<div>%s</div><div>%s</div>Loose end<br>of it",
    "<div><div>%s</div></div><div><div>%s</div></div>Loose end<br>of it",
])
def test_short_sections_beside_a_long_one_stay(page):
    page = page % (f"<p>{LONG}</p>" * 5, f"<p>{SHORT}</p>" * 2) + "<div><a href=x>Home</a> | <a href=y>News</a></div>"
    assert html_text.extract_text(PAGE % page).split("\n\n") == [LONG] * 5 + [SHORT] * 2 + ["Loose end of it"]


@pytest.mark.parametrize("body, text", [
    ('<article><h2 id="search-results">Search results</h2><section id="related-work"><p id="notice">Others</p></section>'
     '<div class="section" id="comments"><p>Remarks</p></div><div id="sidebar">Offers</div></article>',
     "Search results\n\nOthers\n\nRemarks"),
    ('<div><section id="related-work"><p>Others</p></section><section id="comments"><p>I say</p></section></div>', "Others"),
    ("<article><figure><img src=x><figcaption>A cat</figcaption></figure><p>So <math><mi>x</mi><mo>=</mo><mn>1</mn>"
     "<annotation>x=1</annotation></math> holds</article>", "A cat\n\nSo x=1 holds"),
])
def test_names_made_from_titles_captions_and_formulas_stay(body, text):
    assert html_text.extract_text(PAGE % body) == text


@pytest.mark.parametrize("names", ["layout with-sidebar", "site no-sidebar", "share page"])
def test_a_marked_wrapper_keeps_the_text_but_not_its_own_side_parts(names):
    readers = f"<div class='comments'><p>{SHORT}</p>" + f"<p>{LONG}</p>" * 9 + "</div>"
    body = f"<h1 class='page-header'>Head</h1><p>{LONG}</p><p class='notice'>{SHORT}</p><div class='sidebar'>{SHORT}</div>"
    assert html_text.extract_text(f"<body><div class='{names}'>{body}{readers}</div>") == f"Head\n\n{LONG}\n\n{SHORT}"


def test_main_text_of_odd_pages(make_docs):
    pages = make_docs([None, "", "just, text", "<p>" * 3000 + "deep", "<div>" * 3000 + "deep, down", "<!-- open", "<a"])
    got = [r[0] for r in pages.select(html_text.main_text(F.col("text"))).collect()]
    assert got[:5] == ["", "", "just, text", "deep", "deep, down"] and got[5] == ""


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_round_trip(spark, make_docs, sentence, tokenizer_file):
    rng = random.Random(8)
    marks = [" ", "  ", "\n", "\n\n ", "\t", "'s", "don't", "\x1c", " ", " x", "é", "漢字", "12", "...", " ,",
             "<|endoftext|>", "\x85", "🙂", "　 "]
    texts = [None, "", " ", "long " * 20000] + ["".join(rng.choice(marks + [sentence(rng, 1)]) for _ in range(30))
                                                for _ in range(120)]
    path = new_run_dir(spark, "tokens")
    token_store.write_tokens(make_docs(texts), path, tokenizer_file, 2, shard_ids=500)
    tokenizer, start = Tokenizer.from_file(tokenizer_file), 0
    got = token_store.token_summary(spark, path).orderBy("doc_id").collect()
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    for i, (row, expected) in enumerate(zip(got, ids, strict=True)):
        assert tuple(row) == (i, start, len(expected), zlib.crc32(np.array(expected, "<u4").tobytes()))
        start += len(expected)
    found = token_store.read_documents(spark, path, [5, 77, 9999])
    assert {k: v.tolist() for k, v in found.items()} == {5: ids[5], 77: ids[77]}


def test_tokens_of_odd_keys_and_nothing(spark, make_docs, tokenizer_file):
    path = new_run_dir(spark, "tokens")
    rows = spark.createDataFrame([(None, "a"), (None, "b"), (7, "a"), (7, "a"), (-3, "c")], "doc_id long, text string")
    token_store.write_tokens(rows, path, tokenizer_file, 2)
    assert [r["doc_id"] for r in token_store.token_summary(spark, path).orderBy("start").collect()] == [
        None, None, -3, 7, 7]
    path = new_run_dir(spark, "tokens")
    token_store.write_tokens(make_docs(["a"]).filter("false"), path, tokenizer_file, 2)
    assert token_store.token_summary(spark, path).count() == 0


def test_key_index_finds_all_keys_and_no_others():
    keys = np.unique(np.random.default_rng(9).integers(-2**62, 2**62, 20000))
    index = token_store.KeyIndex.build(keys, np.arange(len(keys)))
    assert (index.find(keys) == np.arange(len(keys))).all() and len(index.ordinals) == len(keys)
    assert (index.find(keys + 1) >= 0).sum() <= 1


def test_every_speaker_is_the_assistant_once(spark):
    # Invented chat turns.
    turns = [(1, 1, "bo", "Hi"), (1, 0, "system", "Be kind"), (1, 2, "al", None), (1, 3, "bo", "Yes"), (1, 3, "bo", "Yes"),
             (2, 0, "system", "alone"), (None, None, None, "lost")] + [(3, i, f"s{i % 2}", str(i)) for i in range(25)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("size", F.lit(1))
    got = {(r["conv_id"], r["speaker"], r["first_turn"]): r for r in chat.rotate_perspectives(table, part_turns=10).collect()}
    assert {k[:2] for k in got} == {(1, "al"), (1, "bo"), (None, "unknown"), (3, "s0"), (3, "s1")}
    bo = got[1, "bo", 0]
    assert bo["text"] == ("<|system|>\nBe kind<|end|>\n<|assistant|>\nHi<|end|>\n<|user name=al|>\n<|end|>\n"
                          "<|assistant|>\nYes<|end|>\n<|assistant|>\nYes<|end|>\n")
    assert [bo["text"][m["start"]:m["end"]] for m in bo["masks"]] == ["Hi<|end|>", "Yes<|end|>", "Yes<|end|>"]
    assert sum(r["n_turns"] for k, r in got.items() if k[:2] == (3, "s0")) == 25
    assert [r["n_turns"] for k, r in sorted(got.items(), key=str) if k[:2] == (3, "s0")] == [10, 10, 5]
    shape = lambda parts: sorted((r["conv_id"] or 0, r["speaker"], r["first_turn"] or 0, r["text"]) for r in chat.rotate_perspectives(
        table.repartition(parts), part_turns=10).collect())
    assert shape(2) == shape(7)
    assert chat.rotate_perspectives(table.filter("false")).count() == 0


def test_pipeline_keeps_clean_documents(spark, sentence, make_docs):
    rng = random.Random(10)
    vocabulary = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500))
    texts = [sentence(rng, 80, vocabulary) for _ in range(40)]
    passage = sentence(rng, 20, vocabulary)
    odd = [None, "12", texts[0] + " more", f"{sentence(rng, 30, vocabulary)} {passage}"]
    folder = new_run_dir(spark, "tables")
    make_docs(texts + odd).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    assert sorted(r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()) == list(range(40))


def test_pipeline_rejects_only_languages_without_a_label(spark, sentence, make_docs):
    rng = random.Random(11)
    known, other = "the and of that with this from have there which would about", "się nie jest który przez tylko było może"
    texts = [sentence(rng, 200, known) for _ in range(40)] + [
        sentence(rng, 30, known), sentence(rng, 30, other), "это не тот язык", "这是另一种语言", "12", None]
    docs = make_docs(texts).withColumn("lang", F.when(F.col("doc_id") < 40, "en"))
    stage = corpus_pipeline.keep_known_languages
    assert sorted(r["doc_id"] for r in stage(spark, docs, "").collect()) == list(range(41))
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r["doc_id"] for r in stage(spark, unlabelled, "").collect()) == list(range(44))


def test_stages_hand_whole_texts_to_python_in_small_batches(spark, make_docs):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": pa.array([batch.nbytes])})

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = make_docs(["ant bee cat " * 400] * 4000).coalesce(1)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    found = [r["size"] for r in kept.select("text").mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 4000 * 4800 and max(found) < 6_000_000
