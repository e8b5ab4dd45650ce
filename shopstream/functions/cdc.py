"""Expressions over change-feed row images.

An image is ``ARRAY<STRUCT<name, value, is_null>>`` of column names and text
values.  A SQL NULL is marked by ``is_null`` and, by convention, an empty
value, so both read as NULL here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.functions.text import snake_to_camel


def _first_named(image: Column, name: str) -> Column:
    return F.get(F.filter(image, lambda c: c["name"] == F.lit(name)), 0)


def image_value(image: Column, name: str) -> Column:
    """Text of column ``name`` in an image; NULL when absent, flagged null or empty."""
    hit = _first_named(image, name)
    return F.when(~F.coalesce(hit["is_null"], F.lit(False)) & (hit["value"] != ""), hit["value"])


def image_text(image: Column, name: str) -> Column:
    """Text of column ``name`` in an image, also if empty; NULL when absent or flagged null."""
    hit = _first_named(image, name)
    return F.when(~F.coalesce(hit["is_null"], F.lit(False)), hit["value"])


def image_has(image: Column, name: str) -> Column:
    """True when the image carries column ``name`` at all."""
    return F.exists(image, lambda c: c["name"] == F.lit(name))


def columns_to_map(image: Column, camel_case: bool = False) -> Column:
    """Fold an image into ``MAP<STRING, STRING>`` of name to value text.

    Values are kept exactly as given; a NULL value becomes ``''``.  When a
    name repeats, its first occurrence wins.  With ``camel_case`` the names are
    turned from snake_case to camelCase.
    """
    first = F.filter(image, lambda c, i: ~F.exists(F.slice(image, 1, i),
                                                   lambda p: p["name"] == c["name"]))
    named = F.filter(first, lambda c: c["name"].isNotNull())
    entries = F.transform(named, lambda c: F.struct(
        (snake_to_camel(c["name"]) if camel_case else c["name"]).alias("key"),
        F.coalesce(c["value"], F.lit("")).alias("value")))
    return F.map_from_entries(entries)
