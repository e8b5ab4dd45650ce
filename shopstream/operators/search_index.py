"""An index that finds names by any part of them without reading all names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space in any script, as a pattern that Java and RE2 both read.
WHITE_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
#: Letters in the longest piece of a name that is indexed.
PIECE = 3


def _pieces(text: Column, sizes: Column) -> Column:
    """The distinct parts of a text with as many letters as one of ``sizes``."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))
    cut = lambda size: F.transform(places, lambda i: F.substring(text, i, size))
    return F.array_distinct(F.flatten(F.transform(sizes, lambda size: F.filter(cut(size), lambda p: F.char_length(p) == size))))


def index_names(items: DataFrame, key: str, name: str) -> DataFrame:
    """``piece, key, name``: each item once for every part of its lower-cased name of up to three letters."""
    lower = items.select(F.col(key).alias("key"), F.lower(name).alias("name")).where("name != ''")
    return lower.select(F.explode(_pieces(F.col("name"), F.array(*map(F.lit, range(1, PIECE + 1))))).alias("piece"), "key", "name")


def name_terms(items: DataFrame, name: str) -> DataFrame:
    """Every distinct word of the names, lower-cased."""
    return items.select(F.explode(F.split(F.lower(name), WHITE_SPACE)).alias("term")).where("term != ''").distinct()


def find_names(terms: DataFrame, index: DataFrame) -> DataFrame:
    """``term, key`` for every item whose name contains the term anywhere.

    A term is looked up by its rarest piece alone, and the names found there are
    checked in full.  Terms shorter than three letters are pieces themselves.
    """
    lengths = index.groupBy("piece").agg(F.count("*").alias("items"))
    size = F.least(F.char_length("term"), F.lit(PIECE))
    pieces = terms.where("term != ''").distinct().select("term", F.explode(_pieces(F.col("term"), F.array(size))).alias("piece"))
    rarest = (pieces.join(lengths, "piece", "left")
              .groupBy("term").agg(F.min(F.struct(F.coalesce("items", F.lit(0)).alias("items"), "piece")).alias("rarest")))
    found = rarest.select("term", "rarest.piece").join(index, "piece")
    return found.where(F.col("name").contains(F.col("term"))).select("term", "key")
