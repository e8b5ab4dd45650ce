"""App log intake: parsing, routing, typing and quarantine.

Every function takes the raw log table (``log_offset, collector, received_ms,
body``) and works the same on a batch table or a stream.

A record delivered twice repeats whole with the same ``log_offset``.  Results
that only depend on *which* values occur (distinct devices, earliest start-up)
need no de-duplication; results that count records de-duplicate on the offset,
after projecting to the few columns they need, so the shuffle stays narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.json import is_json_object, parse_log_body, variant_is_text, variant_text
from shopstream.functions.text import whole_number
from shopstream.functions.time import log_time_parts, utc_day_range_ms

STARTUP = "startup"

STARTUP_FIELDS = ("mid", "uid", "os", "appid", "area", "ch", "vs")
EVENT_FIELDS = ("mid", "uid", "os", "appid", "area")


def maybe_startup(body: Column) -> Column:
    """Cheap, exact pre-filter: a body whose type is ``startup`` must contain
    that word, unless the JSON spells letters with ``\\u`` escapes."""
    return body.contains(STARTUP) | body.contains("\\u")


def on_date(logs: DataFrame, date, tz: str = "UTC") -> DataFrame:
    """Keep records received on ``date`` (a plain range on ``received_ms``, so
    Parquet can skip row groups).  Only exact for ``tz='UTC'``; other zones
    widen the range by a day on each side and rely on the exact date filter
    applied later."""
    start, end = utc_day_range_ms(date)
    if tz != "UTC":
        start, end = start - 86_400_000, end + 86_400_000
    return logs.where((F.col("received_ms") >= start) & (F.col("received_ms") < end))


def on_dates(logs: DataFrame, first, last, tz: str = "UTC") -> DataFrame:
    """Keep records received from ``first`` to ``last`` inclusive (range predicate)."""
    start, _ = utc_day_range_ms(first)
    _, end = utc_day_range_ms(last)
    if tz != "UTC":
        start, end = start - 86_400_000, end + 86_400_000
    return logs.where((F.col("received_ms") >= start) & (F.col("received_ms") < end))


def parse_logs(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Parse every record's body against the declared schema.

    Adds ``parsed`` (the body is a JSON object), ``log_type``, the body's
    fields as text, ``mid_is_text``, integer ``pgid``/``npgid``/``itemid``,
    ``is_startup``, ``valid_startup`` (start-up with a non-empty text mid),
    ``ts`` (= ``received_ms``; a client ``ts`` is ignored) and the UTC date
    parts.  One output row per input row.
    """
    # Spark does not copy the parse through a generator into the filters on what it gives.
    listed = logs.select("log_offset", "received_ms", "body", F.explode(F.array(parse_log_body(F.col("body")))).alias("_all"))
    parsed = listed.select("log_offset", "received_ms", "body", is_json_object(F.col("_all")).alias("parsed"),
                           F.get("_all", F.lit(0)).alias("_j"))
    mid = variant_text(F.col("_j.mid"))
    out = parsed.select(
        "log_offset", "received_ms", "body",
        "parsed",
        F.col("_j.type").alias("log_type"),
        mid.alias("mid"),
        (variant_is_text(F.col("_j.mid")) & (F.coalesce(mid, F.lit("")) != "")).alias("mid_is_text"),
        *[F.col(f"_j.{c}").alias(c) for c in ("uid", "os", "appid", "area", "ch", "vs", "evid")],
        *[whole_number(F.col(f"_j.{c}"), "int").alias(c) for c in ("pgid", "npgid", "itemid")],
        F.col("received_ms").alias("ts"),
        *[c.alias(n) for n, c in log_time_parts(F.col("received_ms"), tz).items()],
    )
    is_startup = F.col("parsed") & F.coalesce(F.col("log_type") == STARTUP, F.lit(False))
    return (out.withColumn("is_startup", is_startup)
               .withColumn("valid_startup", is_startup & F.col("mid_is_text")))


def valid_startups(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Start-ups that count: a JSON object body, ``type`` exactly ``startup`` and a
    non-empty text ``mid`` (case and spaces kept).  Copies are not removed."""
    pre = logs.where(maybe_startup(F.col("body")))
    return parse_logs(pre, tz).where(F.col("valid_startup"))


def events(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Event records: JSON object bodies whose type is not exactly ``startup``
    (a missing or null type included).  Copies are not removed."""
    return parse_logs(logs, tz).where(F.col("parsed") & ~F.col("is_startup"))


def route_logs(logs: DataFrame) -> DataFrame:
    """One row per distinct ``log_offset`` whose body is a JSON object, with its
    ``topic``: ``startup`` for type exactly ``startup``, else ``event`` -- a
    missing, null, ``Startup`` or `` startup`` type goes to ``event``."""
    p = parse_logs(logs).where(F.col("parsed"))
    topic = F.when(F.col("is_startup"), F.lit(STARTUP)).otherwise(F.lit("event"))
    return p.select("log_offset", topic.alias("topic")).distinct()


def parse_startup_logs(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Typed start-up records, one per ``log_offset``, with a ``valid`` flag."""
    p = parse_logs(logs.where(maybe_startup(F.col("body"))), tz).where(F.col("is_startup"))
    return p.select("log_offset", *STARTUP_FIELDS, "log_type", "ts", "log_date", "log_hour",
                    "log_hour_minute", F.col("mid_is_text").alias("valid")).distinct()


def parse_event_logs(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Typed in-app event records, one per ``log_offset``."""
    return events(logs, tz).select(
        "log_offset", *EVENT_FIELDS, "log_type", "evid", "pgid", "npgid", "itemid", "ts",
        "log_date").distinct()


def log_rejects(logs: DataFrame, dedupe: bool = True) -> DataFrame:
    """Quarantine list: ``unparseable`` bodies (NULL, blank, not a JSON object)
    and start-ups with ``no_mid`` (absent, null, not text or empty).  A mid with
    a leading space is not rejected.  One row per ``log_offset``; pass
    ``dedupe=False`` when copies were already dropped upstream (streams)."""
    p = parse_logs(logs)
    reason = (F.when(~F.col("parsed"), F.lit("unparseable"))
               .when(F.col("is_startup") & ~F.col("mid_is_text"), F.lit("no_mid")))
    out = p.select("log_offset", reason.alias("reason"), "body").where(F.col("reason").isNotNull())
    return out.distinct() if dedupe else out


def stage_row_counts(logs: DataFrame) -> DataFrame:
    """Row counts at each intake stage, in pipeline order.

    ``records`` counts raw rows; the other stages count distinct offsets or,
    for ``device_days``, distinct (UTC date, mid) pairs of valid start-ups.
    One scan: rows are reduced to one per offset (with its copy count and
    flags), then a single aggregate yields every stage, unpivoted into rows.
    """
    p = parse_logs(logs)
    per_offset = p.groupBy(
        "log_offset", "parsed", "is_startup", "valid_startup",
        F.when(F.col("valid_startup"), F.col("log_date")).alias("d"),
        F.when(F.col("valid_startup"), F.col("mid")).alias("m")).agg(F.count(F.lit(1)).alias("copies"))
    counts = per_offset.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if("parsed").alias("parsed"),
        F.count_if("is_startup").alias("startups"),
        F.count_if(F.col("parsed") & ~F.col("is_startup")).alias("events"),
        F.count_if("valid_startup").alias("valid_startups"),
        F.count_distinct("d", "m").alias("device_days"))
    stages = ["records", "distinct_records", "parsed", "startups", "events", "valid_startups",
              "device_days"]
    rows = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("rows")) for s in stages])
    return counts.select(F.inline(rows))


def batch_row_counts(df: DataFrame, stage: str) -> DataFrame:
    """Attach a named row-count observation to ``df`` (reported per batch or
    action through ``Observation`` / stream progress, without an extra job)."""
    return df.observe(stage, F.count(F.lit(1)).alias("rows"))
