"""Finds licence notices by letting matching word pairs vote for offset diagonals."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.expressions import gram_hash, word_places


class Template(NamedTuple):
    """A phrase to find and the label it gives.

    An exact phrase counts only where its words stand consecutively; others
    may have words added, changed or missing, except within the parts in
    ``telling``, which set a licence apart from similar ones.
    """
    label: str
    phrase: str
    exact: bool
    telling: tuple[str, ...] = ()


#: Names of licences, which count where they stand word for word.
NAMES = (
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
)
#: Usual notices, which may differ from the text in a few words.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", False, ("apache license", "2 0")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             False),
    Template("cc-by", "licensed under cc by 4 0", False, ("by 4 0",)),
    Template("cc-by-nc", "licensed under cc by nc 4 0", False, ("by nc 4 0",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", False, ("by sa 4 0",)),
    Template("cc0", "dedicated to the public domain under cc0 1 0", False, ("cc0 1 0",)),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", False,
             ("gnu general public license", "version 3")),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
             "is hereby granted", False),
    Template("lgpl", "licensed under the gnu lesser general public license", False, ("lesser general public license",)),
    Template("mit-notice", "released under the mit license", False, ("mit license",)),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             False),
    Template("mit-warranty", "the software is provided as is without warranty of any kind express or implied including "
             "but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement "
             "in no event shall the authors or copyright holders be liable for any claim damages or other liability "
             "whether in an action of contract tort or otherwise arising from out of or in connection with the software "
             "or the use or other dealings in the software", False),
    Template("mpl-2.0", "subject to the terms of the mozilla public license version 2 0", False,
             ("mozilla public license", "2 0")),
    Template("unlicense", "this is free and unencumbered software released into the public domain", False,
             ("unencumbered software",)),
)


def _template_pairs(spark, templates: Sequence[Template]) -> DataFrame:
    rows = []
    for number, t in enumerate(templates):
        words = re.findall("[a-z0-9]+", t.phrase.lower())
        if len(words) < 2:
            raise ValueError(f"a template needs 2 words or more: {t.phrase!r}")
        needed = set()
        for part in map(str.split, t.telling):
            at = next(i for i in range(len(words)) if words[i:i + len(part)] == part)
            needed |= set(range(at, at + len(part) - 1))
        rows += [(number, t.label, t.exact, len(words), sorted(needed), i, list(pair)) for i, pair in
                 enumerate(zip(words, words[1:]))]
    pairs = spark.createDataFrame(
        rows, "template int, label string, exact boolean, size int, needed array<int>, at int, pair array<string>")
    hashes = [F.xxhash64(F.get("pair", F.lit(i))) for i in range(2)]
    return pairs.withColumn("pair_hash", F.xxhash64(*hashes))


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = NAMES + NOTICES, slack: int = 2,
                  coverage: float = 0.85) -> DataFrame:
    """Places of licence phrases: one row per place, and one with a NULL label per document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Every pair
    of neighbouring words is joined by hash to the pairs of the templates
    (compared as text too), and votes for the diagonal "place in the text less
    place in the template".  An exact phrase stands where a diagonal has all
    its pairs.  For other templates, diagonals up to ``slack`` words apart are
    merged, so inserted or missing words do not break a match, and the span
    counts if its pairs hold at least ``coverage`` of the template's words, or
    all but one, and the telling parts whole.

    Returns ``doc_id, label, exact, start, share, n_words``: the word where the
    phrase starts (from 0) and the share of its words found; ``n_words`` is set
    on the document's own row only.  A NULL or empty text has 0 words.  Rows
    that repeat a document whole count once.
    """
    # The templates come from parameters, so the broadcast does not grow with the corpus.
    pairs = F.broadcast(_template_pairs(docs.sparkSession, templates))
    places = word_places(docs, "doc_id", "text").withColumn("hash", gram_hash(F.col("place"), 2))
    # The words are compared after the join: as a join condition they would become a key, built for every row.
    same = F.slice("words", F.col("place") + 1, 2) == F.col("pair")
    votes = (places.join(pairs, F.col("hash") == F.col("pair_hash"), "left").filter(F.col("last") | same)
             .select("doc_id", "template", "label", "exact", "size", "needed", "at",
                     (F.col("place") - 1 - F.col("at")).alias("diagonal"),
                     F.when(F.col("last"), F.col("place") - 1).cast("long").alias("n_words"))
             .repartition("doc_id")
             .groupBy("doc_id", "template", "label", "exact", "size", "needed", "diagonal")
             .agg(F.collect_set("at").alias("found"), F.max("n_words").alias("n_words")))
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > slack)
    spans = (votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("new").over(along))
             .groupBy("doc_id", "template", "label", "exact", "size", "needed", "span")
             .agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"),
                  F.min("diagonal").alias("start"), F.max("n_words").alias("n_words"))
             .withColumn("n_found", F.size(F.array_union("found", F.transform("found", lambda at: at + 1))))
             .withColumn("share", F.col("n_found") / F.col("size")))
    loose = ((F.size(F.array_except("needed", "found")) == 0)
             & ((F.col("share") >= coverage) | (F.col("n_found") >= F.col("size") - 1)))
    enough = F.when(F.col("exact"), F.size("found") == F.col("size") - 1).otherwise(loose)
    return (spans.filter(F.col("template").isNull() | enough)
            .select("doc_id", "label", "exact", F.greatest("start", F.lit(0)).cast("long").alias("start"),
                    "share", "n_words"))


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: its words, the licence names in it, and all its licence labels.

    ``score`` is the largest share of a template found, 0 without any.
    """
    base = F.col("exact")
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return (scan_licenses(docs).groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"),
                 F.count(F.when(base, 1)).alias("n_base"),
                 F.min(F.when(base, F.col("start"))).alias("first_word"),
                 F.max(F.when(base, F.col("start"))).alias("last_word"),
                 joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
                 joined(F.collect_set("label")).alias("labels"),
                 F.coalesce(F.max("share"), F.lit(0.0)).alias("score")))
