"""Column expressions on text that run inside Spark's own engine."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything in ASCII but digits and letters separates words; all other characters belong to one.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def padded_words(text: Column) -> Column:
    """The lower-cased words of ``text`` between two empty strings; NULL has no words.

    Word ``i`` (from 0) is element ``i + 1``, and the last element marks the
    end of the text, so an exploded array keeps a row for a text without words.
    """
    spaced = F.concat(F.lit(" "), ascii_lower(F.coalesce(text, F.lit(""))), F.lit(" "))
    return F.split(spaced, SEPARATORS)


def word_places(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per element of :func:`padded_words`: ``key, words, hashes, place, last``.

    ``words`` and ``hashes`` hold the whole text's words and their hashes, so
    that an expression can look around ``place``; Spark passes them along a
    stage by reference.  Reduce the rows before they are shuffled.
    """
    hashed = (docs.select(key, padded_words(F.col(text)).alias("words"))
              .select(key, "words", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")))
    # An outer explode, as for the other kind Spark adds a filter that splits each text once more.
    return (hashed.select(key, "words", "hashes", F.posexplode_outer("hashes").alias("place", "hash"))
            .withColumn("last", F.col("place") == F.size("hashes") - 1).drop("hash"))


def gram_hash(at: Column, length: int) -> Column:
    """The hash of ``length`` consecutive words from ``at`` in the column ``hashes``."""
    return F.xxhash64(*[F.get("hashes", at + i) for i in range(length)])
