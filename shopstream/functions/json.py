"""JSON expressions for app log bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.schemas import LOG_BODY


#: Follows a body while it is parsed: only a body that ends where its object ends leaves it in place.
_END = "end of body"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_log_body(body: Column) -> Column:
    """Parse a log body against the declared :data:`LOG_BODY` schema.

    Returns an array whose first element holds the fields.  Ask
    :func:`is_json_object` whether the body was one JSON object and nothing
    else: blank or malformed text, other JSON values, single quotes and text
    after the object are refused, a repeated key is not.
    """
    listed = F.concat(F.lit("["), body, F.lit(f',{{"type":"{_END}"}}]'))
    return F.from_json(listed, T.ArrayType(LOG_BODY), _STRICT)


def is_json_object(parsed: Column) -> Column:
    """True when a parsed body is a JSON object (see :func:`parse_log_body`)."""
    whole = (F.size(parsed) == 2) & F.get(parsed, 0).isNotNull() & (F.get(parsed, 1)["type"] == _END)
    return F.coalesce(whole, F.lit(False))


def variant_text(v: Column) -> Column:
    """A variant value as text (numbers and objects rendered as JSON), NULL for JSON null."""
    return F.try_variant_get(v, "$", "string")


def variant_is_text(v: Column) -> Column:
    """True when a variant holds a JSON string."""
    return F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))


def json_field(json: Column, name: str) -> Column:
    """One top-level key of a JSON text, as text."""
    return F.get_json_object(json, f"$.{name}")


def stamp_ingest_time(json: Column, now_ms: Column) -> Column:
    """Set ``ts`` of a JSON object text to ``now_ms``, replacing any client value.

    Every other key keeps its JSON value unchanged (numbers stay numbers).
    Returns NULL for text that is not a JSON object.
    """
    return F.when(is_json_object(parse_log_body(json)), stamp_object(json, now_ms))


def stamp_object(json: Column, now_ms: Column) -> Column:
    """The text of a JSON object, known to be one, with ``ts`` set to ``now_ms``.

    An object that repeats a key cannot become a map; it keeps its text and
    takes the stamp as its last key, which JSON readers prefer to earlier ones.
    """
    # The map is only built for text that passes the variant parser, so no body fails the job.
    unique = F.try_parse_json(json).isNotNull()
    kept = F.map_filter(F.from_json(json, "map<string,variant>"), lambda k, v: k != F.lit("ts"))
    stamped = F.to_json(F.map_concat(kept, F.create_map(F.lit("ts"), F.parse_json(now_ms.cast("string")))))
    appended = F.concat(F.regexp_replace(json, r"\}\s*$", ',"ts":'), now_ms.cast("string"), F.lit("}"))
    return F.when(unique, stamped).otherwise(appended)


def to_json_record(*cols) -> Column:
    """Serialise columns as one JSON object text."""
    return F.to_json(F.struct(*cols))
