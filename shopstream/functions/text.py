"""Text expressions: phone masking, key case conversion and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of asterisks appended by the phone mask, whatever the phone's length.
PHONE_MASK_STARS = 14

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def mask_phone(tel: Column) -> Column:
    """The first 4 characters followed by exactly 14 asterisks; NULL stays NULL.

    A value shorter than 4 characters is kept whole.  Characters are code
    points and nothing is trimmed.
    """
    return F.concat(F.substring(tel, 1, 4), F.lit("*" * PHONE_MASK_STARS))


def snake_to_camel(name: Column) -> Column:
    """``consignee_tel`` -> ``consigneeTel``; ``category3_id`` -> ``category3Id``; ``id`` stays."""
    parts = F.split(name, "_")
    rest = F.filter(parts, lambda p, i: i > 0)
    return F.concat(F.get(parts, 0), F.array_join(F.transform(rest, lambda p: F.initcap(p)), ""))


def whole_number(text: Column, type_: str = "bigint") -> Column:
    """Text holding a whole number (optional sign, digits only) as an integer, else NULL."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(type_))


def trimmed_whole_number(text: Column, type_: str = "bigint") -> Column:
    """Like :func:`whole_number` after trimming surrounding white space."""
    return whole_number(F.trim(text), type_)


def decimal_amount(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """Plain decimal text (``123``, ``-4.5``) as ``DECIMAL(precision, scale)``, else NULL."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast(f"decimal({precision},{scale})"))
