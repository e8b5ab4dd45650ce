"""Named queries over the app log: device activity, events and intake.

Each query takes ``(spark, base_dir, **params)``, reads its tables below
``base_dir`` with their declared schemas and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the raw tables
(registered as views under their table names); the tests run them in DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.time import utc_day_range_ms
from shopstream.operators import activity, events, logs as logops, sessions
from shopstream.plans.params import (DEFAULT_BATCHES, DEFAULT_DATE, DEFAULT_LATE_DAYS, DEFAULT_HOT_SHARE,
                                     DEFAULT_LATE_THRESHOLD_MS)
from shopstream.session import new_run_dir
from shopstream.sources.sinks import read_rebuilt
from shopstream.sources.tables import read_table


def _logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "app_logs")


# Shared SQL: parsed records and valid start-ups of the raw log.
PARSED_LOGS_SQL = """
parsed AS (
  SELECT log_offset, received_ms, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
         CAST(epoch_ms(received_ms) AS DATE) AS log_date,
         strftime(epoch_ms(received_ms), '%H') AS log_hour,
         strftime(epoch_ms(received_ms), '%H:%M') AS log_hour_minute
  FROM app_logs
),
recs AS (
  SELECT *, CASE WHEN is_object THEN coalesce(body->>'$.type' = 'startup', false) ELSE false END AS is_startup,
         CASE WHEN is_object THEN coalesce(json_type(body, '$.mid') = 'VARCHAR' AND body->>'$.mid' <> '', false)
              ELSE false END AS mid_is_text
  FROM parsed
),
startups AS (
  SELECT log_offset, received_ms AS ts, log_date, log_hour, log_hour_minute,
         body->>'$.mid' AS mid, body->>'$.uid' AS uid, body->>'$.os' AS os,
         body->>'$.appid' AS appid, body->>'$.area' AS area, body->>'$.ch' AS ch,
         body->>'$.vs' AS vs, body->>'$.type' AS log_type
  FROM recs WHERE is_startup AND mid_is_text
)"""


def dau_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the DAU table from the whole log in a new folder: one row per device and UTC day."""
    return read_rebuilt(activity.dau_table(_logs(spark, base_dir)), new_run_dir(spark, "dau_batch"), "log_date")


DAU_BATCH_SQL = "WITH" + PARSED_LOGS_SQL + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, log_offset) AS rn FROM startups)
SELECT log_date, mid, uid, os, appid, area, ch, vs, log_type, log_hour, log_hour_minute, ts
FROM ranked WHERE rn = 1"""


def dau_total(spark: SparkSession, base_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Distinct devices with a valid start-up on ``date``."""
    return activity.dau_total(_logs(spark, base_dir), date)


DAU_TOTAL_SQL = "WITH" + PARSED_LOGS_SQL + """
SELECT count(DISTINCT mid) AS dau FROM startups WHERE log_date = DATE '{date}'"""


def startup_count(spark: SparkSession, base_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Launches on ``date`` before de-duplication by device."""
    return activity.startup_count(_logs(spark, base_dir), date)


STARTUP_COUNT_SQL = "WITH" + PARSED_LOGS_SQL + """
SELECT count(DISTINCT log_offset) AS startups FROM startups WHERE log_date = DATE '{date}'"""


def dau_by_hour(spark: SparkSession, base_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Devices of ``date`` by the hour of their first start-up."""
    return activity.dau_by_hour(_logs(spark, base_dir), date)


DAU_BY_HOUR_SQL = "WITH" + PARSED_LOGS_SQL + """,
firsts AS (SELECT mid, arg_min(log_hour, (ts, log_offset)) AS hour FROM startups
           WHERE log_date = DATE '{date}' GROUP BY mid)
SELECT hour, count(*) AS dau FROM firsts GROUP BY hour"""


def cumulative_dau(spark: SparkSession, base_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """First-hour devices of ``date`` and their running total, 24 rows."""
    return activity.cumulative_dau(_logs(spark, base_dir), date)


HOURS_SQL = "hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))"

CUMULATIVE_DAU_SQL = "WITH" + PARSED_LOGS_SQL + ", " + HOURS_SQL + """,
firsts AS (SELECT mid, arg_min(log_hour, (ts, log_offset)) AS hour FROM startups
           WHERE log_date = DATE '{date}' GROUP BY mid),
per AS (SELECT h.hour, count(f.mid) AS dau FROM hours h LEFT JOIN firsts f ON f.hour = h.hour GROUP BY h.hour)
SELECT hour, dau, sum(dau) OVER (ORDER BY hour) AS cumulative_dau FROM per"""


def hourly_active_devices(spark: SparkSession, base_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Distinct devices per hour of ``date``, a device counting in every hour it launches."""
    return activity.hourly_active_devices(_logs(spark, base_dir), date)


HOURLY_ACTIVE_DEVICES_SQL = "WITH" + PARSED_LOGS_SQL + """
SELECT log_hour AS hour, count(DISTINCT mid) AS devices FROM startups
WHERE log_date = DATE '{date}' GROUP BY log_hour"""


def new_devices(spark: SparkSession, base_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Devices whose first valid start-up ever is on ``date``."""
    return activity.new_devices(_logs(spark, base_dir), date)


NEW_DEVICES_SQL = "WITH" + PARSED_LOGS_SQL + """,
firsts AS (SELECT mid, min(log_date) AS first_date FROM startups GROUP BY mid)
SELECT count(*) FILTER (WHERE first_date = DATE '{date}') AS new_devices FROM firsts"""


def seen_devices(spark: SparkSession, base_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Devices already counted as active on ``date``."""
    return activity.seen_devices(_logs(spark, base_dir), date)


SEEN_DEVICES_SQL = "WITH" + PARSED_LOGS_SQL + """
SELECT DISTINCT mid FROM startups WHERE log_date = DATE '{date}'"""


def default_cut(logs: DataFrame, date) -> int:
    """The default incremental boundary of ``date``: the first offset received at
    or after noon UTC of that day (or the first offset after it if none)."""
    start, end = utc_day_range_ms(date)
    noon = start + 12 * 3_600_000
    row = (logs.where((F.col("received_ms") >= noon) & (F.col("received_ms") < end))
               .agg(F.min("log_offset").alias("cut")).first())
    return int(row["cut"]) if row and row["cut"] is not None else 0


def unseen_devices(spark: SparkSession, base_dir: str, date=DEFAULT_DATE, cut: int | None = None) -> DataFrame:
    """Start-ups of ``date`` at offsets ``>= cut`` from devices not seen below ``cut``."""
    logs = _logs(spark, base_dir)
    if cut is None:
        cut = default_cut(logs, date)
    return activity.unseen_devices(logs, date, cut)


UNSEEN_DEVICES_SQL = "WITH" + PARSED_LOGS_SQL + """,
day AS (SELECT * FROM startups WHERE log_date = DATE '{date}'),
cut AS (SELECT coalesce(min(log_offset), 0) AS c FROM app_logs
        WHERE received_ms >= epoch_ms(DATE '{date}') + 43200000 AND received_ms < epoch_ms(DATE '{date}') + 86400000)
SELECT DISTINCT d.log_offset, d.mid, d.ts FROM day d, cut
WHERE d.log_offset >= cut.c
  AND d.mid NOT IN (SELECT s.mid FROM day s, cut WHERE s.log_offset < cut.c)"""


def device_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's first and last active day, active days and launches."""
    return activity.device_first_seen(_logs(spark, base_dir))


DEVICE_FIRST_SEEN_SQL = "WITH" + PARSED_LOGS_SQL + """
SELECT mid, min(log_date) AS first_date, max(log_date) AS last_date,
       count(DISTINCT log_date) AS active_days, count(DISTINCT log_offset) AS startups
FROM startups GROUP BY mid"""


def dau_day_over_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily devices with the previous calendar day's count and the change rate."""
    return activity.dau_day_over_day(_logs(spark, base_dir))


DAU_DAY_OVER_DAY_SQL = "WITH" + PARSED_LOGS_SQL + """,
daily AS (SELECT log_date, count(DISTINCT mid) AS dau FROM startups GROUP BY log_date)
SELECT d.log_date, d.dau, p.dau AS prev_dau,
       CASE WHEN p.dau IS NULL THEN NULL ELSE (d.dau - p.dau) / p.dau END AS rate
FROM daily d LEFT JOIN daily p ON p.log_date = d.log_date - INTERVAL 1 DAY"""


def dau_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices per day and reported area, ranked largest first."""
    return activity.dau_by_area(_logs(spark, base_dir))


DAU_BY_AREA_SQL = "WITH" + PARSED_LOGS_SQL + """,
firsts AS (SELECT log_date, mid, arg_min(area, (ts, log_offset)) AS area FROM startups GROUP BY log_date, mid),
counts AS (SELECT log_date, area, count(*) AS dau FROM firsts GROUP BY log_date, area)
SELECT log_date, area, dau,
       row_number() OVER (PARTITION BY log_date ORDER BY dau DESC, area ASC NULLS LAST) AS rank
FROM counts"""


def dau_by_device_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices per day by operating system, channel and app version."""
    return activity.dau_by_device_profile(_logs(spark, base_dir))


DAU_BY_DEVICE_PROFILE_SQL = "WITH" + PARSED_LOGS_SQL + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, log_offset) AS rn FROM startups)
SELECT log_date, os, ch, vs, count(*) AS dau FROM ranked WHERE rn = 1 GROUP BY log_date, os, ch, vs"""


def realtime_hour_dau(spark: SparkSession, base_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Dashboard curve: first-hour devices of ``date`` against the day before."""
    return activity.realtime_hour_dau(_logs(spark, base_dir), date)


REALTIME_HOUR_DAU_SQL = "WITH" + PARSED_LOGS_SQL + ", " + HOURS_SQL + """,
firsts AS (SELECT log_date, mid, arg_min(log_hour, (ts, log_offset)) AS hour FROM startups
           WHERE log_date IN (DATE '{date}', DATE '{date}' - INTERVAL 1 DAY) GROUP BY log_date, mid)
SELECT h.hour,
       count(f.mid) FILTER (WHERE f.log_date = DATE '{date}') AS today,
       count(f.mid) FILTER (WHERE f.log_date = DATE '{date}' - INTERVAL 1 DAY) AS yesterday
FROM hours h LEFT JOIN firsts f ON f.hour = h.hour GROUP BY h.hour"""


def approx_hourly_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct devices per day and hour, from mergeable sketches."""
    return activity.approx_hourly_active_devices(_logs(spark, base_dir))


def approx_dau_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct devices per day and area, from mergeable sketches."""
    return activity.approx_dau_by_area(_logs(spark, base_dir))


# Exact counts the estimates are checked against.
APPROX_HOURLY_ACTIVE_DEVICES_EXACT_SQL = "WITH" + PARSED_LOGS_SQL + """
SELECT log_date, log_hour, count(DISTINCT mid) AS devices FROM startups GROUP BY log_date, log_hour"""

APPROX_DAU_BY_AREA_EXACT_SQL = "WITH" + PARSED_LOGS_SQL + """
SELECT log_date, area, count(DISTINCT mid) AS devices FROM startups GROUP BY log_date, area"""


def hot_device_report(spark: SparkSession, base_dir: str, share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Devices whose daily log volume exceeds ``share`` of the day's records."""
    return activity.hot_device_report(_logs(spark, base_dir), share)


HOT_DEVICE_REPORT_SQL = "WITH" + PARSED_LOGS_SQL + """,
r AS (SELECT DISTINCT log_offset, log_date, body->>'$.mid' AS mid, is_startup FROM recs WHERE is_object AND mid_is_text),
per AS (SELECT log_date, mid, count(*) AS records, count(*) FILTER (WHERE is_startup) AS startups FROM r GROUP BY ALL),
tot AS (SELECT log_date, sum(records) AS t FROM per GROUP BY log_date)
SELECT per.log_date, mid, records, startups, records / t AS day_share
FROM per JOIN tot USING (log_date) WHERE records > {share} * t"""


def route_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic (``startup`` or ``event``) of every distinct parseable log record."""
    return logops.route_logs(_logs(spark, base_dir))


ROUTE_LOGS_SQL = "WITH" + PARSED_LOGS_SQL + """
SELECT DISTINCT log_offset, CASE WHEN is_startup THEN 'startup' ELSE 'event' END AS topic
FROM recs WHERE is_object"""


def parse_startup_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed start-up records with UTC date parts and a validity flag."""
    return logops.parse_startup_logs(_logs(spark, base_dir))


PARSE_STARTUP_LOGS_SQL = "WITH" + PARSED_LOGS_SQL + """
SELECT DISTINCT log_offset, body->>'$.mid' AS mid, body->>'$.uid' AS uid, body->>'$.os' AS os,
       body->>'$.appid' AS appid, body->>'$.area' AS area, body->>'$.ch' AS ch, body->>'$.vs' AS vs,
       body->>'$.type' AS log_type, received_ms AS ts, log_date, log_hour, log_hour_minute,
       mid_is_text AS valid
FROM recs WHERE is_startup"""


EVENT_FIELDS_SQL = """
       body->>'$.mid' AS mid, body->>'$.uid' AS uid, body->>'$.os' AS os, body->>'$.appid' AS appid,
       body->>'$.area' AS area, body->>'$.type' AS log_type, body->>'$.evid' AS evid,
       CASE WHEN regexp_full_match(body->>'$.pgid', '[+-]?[0-9]+') THEN TRY_CAST(body->>'$.pgid' AS INTEGER) END AS pgid,
       CASE WHEN regexp_full_match(body->>'$.npgid', '[+-]?[0-9]+') THEN TRY_CAST(body->>'$.npgid' AS INTEGER) END AS npgid,
       CASE WHEN regexp_full_match(body->>'$.itemid', '[+-]?[0-9]+') THEN TRY_CAST(body->>'$.itemid' AS INTEGER) END AS itemid,
       received_ms AS ts, log_date"""


def parse_event_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed in-app event records."""
    return logops.parse_event_logs(_logs(spark, base_dir))


PARSE_EVENT_LOGS_SQL = "WITH" + PARSED_LOGS_SQL + """
SELECT DISTINCT log_offset,""" + EVENT_FIELDS_SQL + """
FROM recs WHERE is_object AND NOT is_startup"""


def log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined log records with the reason."""
    return logops.log_rejects(_logs(spark, base_dir))


LOG_REJECTS_SQL = "WITH" + PARSED_LOGS_SQL + """
SELECT DISTINCT log_offset,
       CASE WHEN NOT is_object THEN 'unparseable' ELSE 'no_mid' END AS reason, body
FROM recs WHERE NOT is_object OR (is_startup AND NOT mid_is_text)"""


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts at each intake stage."""
    return logops.stage_row_counts(_logs(spark, base_dir))


STAGE_ROW_COUNTS_SQL = "WITH" + PARSED_LOGS_SQL + """,
o AS (SELECT DISTINCT log_offset, is_object, is_startup, mid_is_text, log_date, body->>'$.mid' AS mid FROM recs)
SELECT * FROM (VALUES
  ('records', (SELECT count(*) FROM app_logs)),
  ('distinct_records', (SELECT count(DISTINCT log_offset) FROM app_logs)),
  ('parsed', (SELECT count(*) FROM o WHERE is_object)),
  ('startups', (SELECT count(*) FROM o WHERE is_startup)),
  ('events', (SELECT count(*) FROM o WHERE is_object AND NOT is_startup)),
  ('valid_startups', (SELECT count(*) FROM o WHERE is_startup AND mid_is_text)),
  ('device_days', (SELECT count(*) FROM (SELECT DISTINCT log_date, mid FROM o WHERE is_startup AND mid_is_text)))
) t(stage, rows)"""


def event_counts_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily events per kind, with distinct devices."""
    return events.event_counts_by_type(_logs(spark, base_dir))


EVENT_COUNTS_BY_TYPE_SQL = "WITH" + PARSED_LOGS_SQL + """
SELECT log_date, body->>'$.evid' AS evid, count(DISTINCT log_offset) AS events,
       count(DISTINCT body->>'$.mid') AS devices
FROM recs WHERE is_object AND NOT is_startup GROUP BY ALL"""


def top_clicked_items(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most clicked items of each day."""
    return events.top_clicked_items(_logs(spark, base_dir), k)


TOP_CLICKED_ITEMS_SQL = "WITH" + PARSED_LOGS_SQL + """,
ev AS (SELECT DISTINCT log_offset,""" + EVENT_FIELDS_SQL + """ FROM recs WHERE is_object AND NOT is_startup),
per AS (SELECT log_date, itemid, count(*) AS clicks FROM ev WHERE evid = 'clickItem' AND itemid IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY clicks DESC, itemid) AS rank FROM per)
SELECT log_date, rank, itemid, clicks FROM ranked WHERE rank <= 10"""


def late_log_report(spark: SparkSession, base_dir: str,
                    threshold_ms: int = DEFAULT_LATE_THRESHOLD_MS) -> DataFrame:
    """Records that arrived more than ``threshold_ms`` behind the newest arrival already read."""
    return events.late_log_report(_logs(spark, base_dir), threshold_ms)


LATE_LOG_REPORT_SQL = "WITH" + PARSED_LOGS_SQL + """,
o AS (SELECT DISTINCT log_offset, received_ms, is_startup FROM recs),
w AS (SELECT *, max(received_ms) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM o)
SELECT log_offset, received_ms, newest - received_ms AS lateness_ms, is_startup FROM w
WHERE newest - received_ms > {threshold_ms}"""


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and change entries delivered more than once, per source and day."""
    return events.redelivery_report(read_table(spark, base_dir, "app_logs"),
                                    read_table(spark, base_dir, "change_entries"))


REDELIVERY_REPORT_SQL = """
WITH l AS (SELECT CAST(epoch_ms(received_ms) AS DATE) AS day, log_offset AS k, count(*) AS n FROM app_logs GROUP BY ALL),
c AS (SELECT CAST(epoch_ms(execute_ms) AS DATE) AS day, entry_id AS k, count(*) AS n FROM change_entries GROUP BY ALL),
u AS (SELECT 'app_logs' AS source, * FROM l UNION ALL SELECT 'change_entries', * FROM c)
SELECT source, day, sum(n) AS deliveries, count(*) AS distinct_items,
       count(*) FILTER (WHERE n > 1) AS repeated_items, sum(n) - count(*) AS extra_copies
FROM u GROUP BY source, day"""


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the devices first active on a day, the share active again 1, 3 and 7 days later."""
    return activity.device_retention(_logs(spark, base_dir))


DEVICE_RETENTION_SQL = "WITH" + PARSED_LOGS_SQL + """,
dd AS (SELECT DISTINCT mid, log_date FROM startups),
f AS (SELECT mid, log_date, min(log_date) OVER (PARTITION BY mid) AS first_date FROM dd),
c AS (SELECT first_date, count(*) FILTER (WHERE log_date = first_date) AS cohort,
             count(*) FILTER (WHERE log_date = first_date + 1) AS r1,
             count(*) FILTER (WHERE log_date = first_date + 3) AS r3,
             count(*) FILTER (WHERE log_date = first_date + 7) AS r7 FROM f GROUP BY first_date),
u AS (SELECT first_date, cohort, 1 AS day_n, r1 AS retained FROM c UNION ALL
      SELECT first_date, cohort, 3, r3 FROM c UNION ALL SELECT first_date, cohort, 7, r7 FROM c)
SELECT first_date, day_n, retained, cohort, retained / cohort AS rate FROM u
WHERE first_date + day_n <= (SELECT max(log_date) FROM dd)"""


def channel_new_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """New devices per first day by the channel and version of their first start-up."""
    return activity.channel_new_devices(_logs(spark, base_dir))


CHANNEL_NEW_DEVICES_SQL = "WITH" + PARSED_LOGS_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, log_offset) AS rn FROM startups)
SELECT log_date AS first_date, ch, vs, count(*) AS new_devices FROM r WHERE rn = 1 GROUP BY ALL"""


def new_devices_by_hour(spark: SparkSession, base_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Devices first seen on ``date`` by the hour of their first start-up."""
    return activity.new_devices_by_hour(_logs(spark, base_dir), date)


NEW_DEVICES_BY_HOUR_SQL = "WITH" + PARSED_LOGS_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY ts, log_offset) AS rn FROM startups)
SELECT log_hour AS hour, count(*) AS new_devices FROM r WHERE rn = 1 AND log_date = DATE '{date}' GROUP BY log_hour"""


def session_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that a device sends between each start-up and its next."""
    return sessions.session_lengths(_logs(spark, base_dir))


SESSION_LENGTHS_SQL = "WITH" + PARSED_LOGS_SQL + """,
r AS (SELECT DISTINCT log_offset, received_ms, is_startup, body->>'$.mid' AS mid FROM recs WHERE is_object AND mid_is_text),
n AS (SELECT *, count(*) FILTER (WHERE is_startup) OVER (PARTITION BY mid ORDER BY received_ms, log_offset) AS session FROM r),
s AS (SELECT mid, session, min(log_offset) FILTER (WHERE is_startup) AS log_offset,
             min(received_ms) FILTER (WHERE is_startup) AS started_ms, count(*) - 1 AS events
      FROM n WHERE session > 0 GROUP BY mid, session)
SELECT log_offset, mid, started_ms, lead(started_ms) OVER (PARTITION BY mid ORDER BY session) AS next_started_ms, events
FROM s"""


def page_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves between the app's pages and each one's share of the page's exits."""
    return sessions.page_flow(_logs(spark, base_dir))


PAGE_FLOW_SQL = "WITH" + PARSED_LOGS_SQL + """,
e AS (SELECT DISTINCT log_offset, body->>'$.pgid' AS p, body->>'$.npgid' AS q FROM recs WHERE is_object AND NOT is_startup),
m AS (SELECT CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS INTEGER) END AS pgid,
             CASE WHEN regexp_full_match(q, '[+-]?[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS npgid FROM e),
c AS (SELECT pgid, npgid, count(*) AS moves FROM m WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY pgid) AS share FROM c"""


def late_startups_dropped(spark: SparkSession, base_dir: str, batches: int = DEFAULT_BATCHES,
                          late_days: int = DEFAULT_LATE_DAYS) -> DataFrame:
    """Start-ups that the DAU stream drops as late when the log arrives in ``batches`` parts."""
    return events.late_startups(_logs(spark, base_dir), batches, late_days)


LATE_STARTUPS_DROPPED_SQL = "WITH" + PARSED_LOGS_SQL + """,
placed AS (SELECT log_offset, (row_number() OVER (ORDER BY log_offset) - 1) * 30 // count(*) OVER () AS batch
           FROM (SELECT DISTINCT log_offset FROM app_logs)),
s AS (SELECT DISTINCT log_offset, log_date, batch FROM startups JOIN placed USING (log_offset)),
newest AS (SELECT DISTINCT s.log_offset, (SELECT max(log_date) FROM s e WHERE e.batch < s.batch) AS day FROM s)
SELECT count(*) FILTER (WHERE day - log_date > 1) AS dropped, count(*) AS startups, 1 AS late_days, 30 AS batches
FROM s JOIN newest USING (log_offset)"""
