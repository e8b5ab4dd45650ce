"""Finds benchmark passages in documents through winnowed fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.expressions import gram_hash, padded_words, word_places

#: Words in a shared passage that count as contamination.
WINDOW = 10
#: Words hashed together.
GRAM = 8
#: Bits of the filter that documents pass before they are shuffled: at most a million rows of 64, about 40 MB.
FILTER_BITS = 1 << 26


def _fingerprint(length: int) -> Column:
    """The smallest hash of ``GRAM`` consecutive words among the ``length`` words from ``place``.

    NULL where fewer than ``length`` words are left.
    """
    gram = min(GRAM, length)
    grams = [gram_hash(F.col("place") + i, gram) for i in range(length - gram + 1)]
    whole = (F.col("place") > 0) & (F.col("place") + length < F.size("hashes"))
    return F.when(whole, F.least(*grams) if len(grams) > 1 else grams[0])


def _benchmark_windows(benchmark: DataFrame, lengths: list[int]) -> DataFrame:
    """The distinct windows of a benchmark: ``known`` (their fingerprint), ``window`` (their words), ``items``."""
    places = word_places(benchmark, "item_id", "text")
    length = F.least(F.size("words") - 2, F.lit(WINDOW))
    own = F.coalesce(*[F.when(length == n, _fingerprint(n)) for n in lengths])
    return (places.select("item_id", own.alias("known"), F.slice("words", F.col("place") + 1, length).alias("window"))
            .filter("known is not null").groupBy("known", "window")
            .agg(F.array_sort(F.collect_set("item_id")).alias("items")))


def _likely(places: DataFrame, windows: DataFrame) -> DataFrame:
    """The places whose fingerprint may be in ``windows``, with the words around them, and each document's end.

    The filter has a fixed number of bits, so it can be broadcast for a benchmark of any size.
    """
    bit = lambda value: F.pmod(value, F.lit(FILTER_BITS))
    bits = (windows.select(bit(F.col("known")).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("row"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int")))
                 .alias("mask")))
    at = bit(F.col("fingerprint"))
    passes = F.call_function("getbit", F.col("mask"), (at % 64).cast("int")) == 1
    return (places.join(F.broadcast(bits), F.shiftright(at, 6) == F.col("row"), "left")
            .filter(F.col("last") | passes)
            # The ends of documents have no fingerprint; a hash of the id spreads them over all tasks.
            .select("doc_id", "last", "place", F.coalesce("fingerprint", F.xxhash64("doc_id")).alias("fingerprint"),
                    F.when(~F.col("last"), F.slice("words", F.col("place") + 1, F.lit(WINDOW))).alias("ahead")))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the benchmark's texts found.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  A window is ``WINDOW`` consecutive
    words of a benchmark text, or the whole text if it has fewer.  On both
    sides the smallest hash of ``GRAM`` words in each sliding window is its
    fingerprint, so a shared window always shares one; fingerprints are joined
    and each hit is extended to the whole window, whose words must be equal.

    The documents are read once, whatever the size of the benchmark: only those
    of their places are shuffled whose fingerprint passes a filter of
    ``FILTER_BITS`` bits, made of all benchmark fingerprints.

    Returns ``doc_id, n_words, n_hit, items``.  NULL and empty texts have no
    words.  Rows that repeat a document whole count once.  A benchmark text
    with a NULL id counts in ``n_hit`` but is not listed.
    """
    sizes = benchmark.select(F.least(F.size(padded_words(F.col("text"))) - 2, F.lit(WINDOW)).alias("length"))
    lengths = sorted(r["length"] for r in sizes.filter("length > 0").distinct().collect()) or [WINDOW]
    windows = _benchmark_windows(benchmark, lengths)
    places = word_places(docs, "doc_id", "text")
    if len(lengths) == 1:
        places = places.withColumn("fingerprint", _fingerprint(lengths[0]))
    else:
        places = places.withColumn("fingerprint", F.explode(F.array(*[_fingerprint(n) for n in lengths])))
    # The words are compared after the join: as a join condition they would become a second key.
    same = F.slice("ahead", F.lit(1), F.size("window")) == F.col("window")
    hits = (_likely(places, windows).join(windows, F.col("fingerprint") == F.col("known"), "left")
            .filter(F.col("last") | same))
    span = F.when(~F.col("last"), F.struct(F.col("place").alias("start"),
                                           (F.col("place") + F.size("window")).alias("end")))
    hits = hits.select("doc_id", F.when(F.col("last"), F.col("place") - 1).cast("long").alias("n_words"),
                       span.alias("span"), F.when(~F.col("last"), F.col("items")).alias("items"))
    beyond = lambda done, s: F.struct(
        (done["n"] + s["end"] - F.least(F.greatest(done["end"], s["start"]), s["end"])).alias("n"),
        F.greatest(done["end"], s["end"]).alias("end"))
    none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return (hits.groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("span")).alias("spans"),
                 F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
            .select("doc_id", "n_words", F.aggregate("spans", none, beyond)["n"].cast("long").alias("n_hit"), "items"))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """:func:`find_contamination` with the ids found as a count and a digest of their sorted list."""
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
