"""Named queries over the change feed and the order tables.

Each query takes ``(spark, base_dir, **params)``.  The ``*_SQL`` constants
state the same results in plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import cdc, history, metrics, orders
from shopstream.plans import writes
from shopstream.plans.activity import PARSED_LOGS_SQL
from shopstream.plans.params import DEFAULT_DATE
from shopstream.schemas import BUSINESS_TABLES, ORDER_INFO, PAYMENT_INFO, USER_INFO
from shopstream.session import new_run_dir
from shopstream.sources.tables import business_table_load as load_table
from shopstream.sources.tables import read_table, table_path


def _entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "change_entries")


def image_sql(image: str, name: str) -> str:
    """SQL text of column ``name`` in a change image; NULL when absent, flagged null or empty."""
    hit = f"list_filter({image}, lambda c: c.name = '{name}')[1]"
    return f"(CASE WHEN coalesce({hit}.is_null, false) OR {hit}.value = '' THEN NULL ELSE {hit}.value END)"


def whole_sql(text: str, type_: str = "BIGINT") -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {type_}) END)"


def decimal_sql(text: str, precision: int = 18, scale: int = 2) -> str:
    return (f"(CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({text} AS DECIMAL({precision},{scale})) END)")


def wall_clock_sql(text: str) -> str:
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS TIMESTAMP) END)"


def changes_sql(table: str, events: str) -> str:
    """Exploded row changes of ``table`` with the given event types."""
    return f"""(SELECT entry_id, execute_ms, event_type, unnest(range(len(rows))) AS row_no, unnest(rows) AS r
   FROM change_entries
   WHERE entry_type = 'ROWDATA' AND table_name = '{table}' AND event_type IN ({events}))"""


ORDER_INSERTS_SQL = f"""
inserts AS (
  SELECT DISTINCT entry_id, row_no,
         {whole_sql(image_sql('r.after_columns', 'id'))} AS id,
         {wall_clock_sql(image_sql('r.after_columns', 'create_time'))} AS create_time,
         {decimal_sql(image_sql('r.after_columns', 'total_amount'))} AS total_amount,
         {image_sql('r.after_columns', 'order_status')} AS order_status,
         {whole_sql(image_sql('r.after_columns', 'province_id'), 'INTEGER')} AS province_id
  FROM {changes_sql('order_info', "'INSERT'")}
)"""


def order_amount_total(spark: SparkSession, base_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Amount of order inserts created on ``date``."""
    return orders.order_amount_total(_entries(spark, base_dir), date)


ORDER_AMOUNT_TOTAL_SQL = "WITH" + ORDER_INSERTS_SQL + """
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS order_amount FROM inserts
WHERE CAST(create_time AS DATE) = DATE '{date}'"""


def order_amount_by_hour(spark: SparkSession, base_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Order amount of ``date`` per creation hour."""
    return orders.order_amount_by_hour(_entries(spark, base_dir), date)


ORDER_AMOUNT_BY_HOUR_SQL = "WITH" + ORDER_INSERTS_SQL + """
SELECT strftime(create_time, '%H') AS hour, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS order_amount
FROM inserts WHERE CAST(create_time AS DATE) = DATE '{date}' GROUP BY 1"""


def realtime_hour_order_amount(spark: SparkSession, base_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Dashboard curve: hourly order amount of ``date`` against the day before."""
    return orders.realtime_hour_order_amount(_entries(spark, base_dir), date)


REALTIME_HOUR_ORDER_AMOUNT_SQL = "WITH" + ORDER_INSERTS_SQL + """,
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h)),
i AS (SELECT strftime(create_time, '%H') AS hour, CAST(create_time AS DATE) AS d, total_amount FROM inserts)
SELECT h.hour,
  CAST(coalesce(sum(i.total_amount) FILTER (WHERE i.d = DATE '{date}'), 0) AS DECIMAL(20,2)) AS today,
  CAST(coalesce(sum(i.total_amount) FILTER (WHERE i.d = DATE '{date}' - INTERVAL 1 DAY), 0) AS DECIMAL(20,2)) AS yesterday
FROM hours h LEFT JOIN i ON i.hour = h.hour GROUP BY h.hour"""


def order_amount_day_over_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily order amount with the previous calendar day's amount and the change rate."""
    return orders.order_amount_day_over_day(_entries(spark, base_dir))


ORDER_AMOUNT_DAY_OVER_DAY_SQL = "WITH" + ORDER_INSERTS_SQL + """,
daily AS (SELECT CAST(create_time AS DATE) AS create_date, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS order_amount
          FROM inserts WHERE create_time IS NOT NULL GROUP BY 1)
SELECT d.create_date, d.order_amount, p.order_amount AS prev_amount,
       CASE WHEN p.order_amount IS NULL OR p.order_amount = 0 THEN NULL
            ELSE CAST(d.order_amount - p.order_amount AS DOUBLE) / CAST(p.order_amount AS DOUBLE) END AS rate
FROM daily d LEFT JOIN daily p ON p.create_date = d.create_date - INTERVAL 1 DAY"""


def order_count_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted orders and amount per creation date and initial status."""
    return orders.order_count_by_status(_entries(spark, base_dir))


ORDER_COUNT_BY_STATUS_SQL = "WITH" + ORDER_INSERTS_SQL + """
SELECT CAST(create_time AS DATE) AS create_date, order_status, count(*) AS orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS order_amount
FROM inserts WHERE create_time IS NOT NULL GROUP BY 1, 2"""


def province_order_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted orders and amount per creation date and province, with names."""
    return orders.province_order_amount(_entries(spark, base_dir), read_table(spark, base_dir, "base_province"),
                                        read_table(spark, base_dir, "base_region"))


PROVINCES_SQL = """
prov AS (SELECT id, min((name, region_id)) AS p FROM base_province WHERE id IS NOT NULL GROUP BY id),
reg AS (SELECT id, min(region_name) AS region_name FROM base_region WHERE id IS NOT NULL GROUP BY id),
names AS (SELECT prov.id, prov.p[1] AS province_name, reg.region_name FROM prov LEFT JOIN reg ON reg.id = prov.p[2])"""

PROVINCE_ORDER_AMOUNT_SQL = "WITH" + ORDER_INSERTS_SQL + "," + PROVINCES_SQL + """,
agg AS (SELECT CAST(create_time AS DATE) AS create_date, province_id, count(*) AS orders,
               CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS order_amount
        FROM inserts WHERE create_time IS NOT NULL GROUP BY 1, 2)
SELECT create_date, province_id, province_name, region_name, orders, order_amount
FROM agg LEFT JOIN names ON names.id = agg.province_id"""


def cdc_entry_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change-feed volume per day, table, entry type and change type."""
    return cdc.cdc_entry_counts(_entries(spark, base_dir))


CDC_ENTRY_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT entry_id, CAST(epoch_ms(execute_ms) AS DATE) AS day, table_name, entry_type,
                  event_type, coalesce(len(rows), 0) AS n FROM change_entries)
SELECT day, table_name, entry_type, event_type, count(*) AS entries, sum(n) AS row_changes
FROM e GROUP BY ALL"""


def order_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted order rows that cannot be typed, with the reason."""
    return cdc.order_rejects(_entries(spark, base_dir))


ORDER_REJECTS_SQL = f"""
WITH x AS (SELECT entry_id, row_no,
                  {image_sql('r.after_columns', 'id')} AS id_t,
                  {image_sql('r.after_columns', 'create_time')} AS ct_t,
                  {image_sql('r.after_columns', 'total_amount')} AS am_t
           FROM {changes_sql('order_info', "'INSERT'")}),
y AS (SELECT DISTINCT entry_id, row_no,
        CASE WHEN {whole_sql('id_t')} IS NULL THEN 'no_id'
             WHEN {wall_clock_sql('ct_t')} IS NULL THEN 'bad_create_time'
             WHEN am_t IS NOT NULL AND NOT regexp_full_match(am_t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN 'bad_amount'
        END AS reason FROM x)
SELECT * FROM y WHERE reason IS NOT NULL"""


def order_status_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every status change of every order in feed order."""
    return cdc.order_status_timeline(_entries(spark, base_dir))


ORDER_STATUS_TIMELINE_SQL = f"""
WITH c AS (SELECT DISTINCT entry_id, row_no, event_type, execute_ms,
             {whole_sql(image_sql("CASE WHEN event_type = 'DELETE' THEN r.before_columns ELSE r.after_columns END", 'id'))} AS order_id,
             CASE WHEN event_type = 'DELETE' THEN NULL ELSE {image_sql('r.after_columns', 'order_status')} END AS status
           FROM {changes_sql('order_info', "'INSERT','UPDATE','DELETE'")})
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY entry_id, row_no) AS seq,
       event_type AS change, status, execute_ms AS changed_ms FROM c"""


def deleted_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders deleted in the database with their last state."""
    return cdc.deleted_orders(_entries(spark, base_dir))


DELETED_ORDERS_SQL = f"""
WITH c AS (SELECT DISTINCT entry_id, row_no, execute_ms,
             {whole_sql(image_sql('r.before_columns', 'id'))} AS id,
             {image_sql('r.before_columns', 'order_status')} AS order_status,
             {decimal_sql(image_sql('r.before_columns', 'total_amount'), 10, 2)} AS total_amount,
             {whole_sql(image_sql('r.before_columns', 'user_id'))} AS user_id
           FROM {changes_sql('order_info', "'DELETE'")}),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_no DESC) AS rn FROM c WHERE id IS NOT NULL)
SELECT id, order_status, total_amount, user_id, execute_ms AS deleted_ms FROM r WHERE rn = 1"""


def order_phone_mask(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored order's masked contact phone."""
    return orders.order_phone_mask(read_table(spark, base_dir, "order_info"))


ORDER_PHONE_MASK_SQL = """
SELECT id, CASE WHEN consignee_tel IS NULL THEN NULL ELSE substring(consignee_tel, 1, 4) || repeat('*', 14) END AS masked_tel
FROM order_info"""


def derive_payments(spark: SparkSession, base_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """The payments of ``date``, added to a new payment table: paid orders created or operated that day."""
    path = new_run_dir(spark, "payments")
    writes.append_payments(spark, base_dir, path, date)
    return spark.read.schema(PAYMENT_INFO).parquet(path).select(*PAYMENT_INFO.fieldNames())


DERIVE_PAYMENTS_SQL = """
SELECT id AS order_id, out_trade_no, user_id, CAST(total_amount AS DECIMAL(16,2)) AS total_amount,
       coalesce(operate_time, create_time) AS payment_time
FROM order_info
WHERE order_status = '2' AND (CAST(create_time AS DATE) = DATE '{date}' OR CAST(operate_time AS DATE) = DATE '{date}')"""


def first_order_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order flagged 1 when it is its user's first order."""
    return orders.first_order_flag(read_table(spark, base_dir, "order_info"))


FIRST_ORDER_FLAG_SQL = """
SELECT id, user_id,
       CASE WHEN user_id IS NULL THEN 0
            WHEN row_number() OVER (PARTITION BY user_id ORDER BY create_time NULLS LAST, id) = 1 THEN 1 ELSE 0 END AS is_first
FROM order_info"""


def advance_order_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with a status update in the feed moved one status forward."""
    return orders.advance_order_status(read_table(spark, base_dir, "order_info"), _entries(spark, base_dir))


ADVANCE_ORDER_STATUS_SQL = f"""
WITH c AS (SELECT DISTINCT entry_id, row_no,
             {whole_sql(image_sql('r.after_columns', 'id'))} AS id,
             {wall_clock_sql(image_sql('r.after_columns', 'operate_time'))} AS op
           FROM {changes_sql('order_info', "'UPDATE'")}),
l AS (SELECT id, op FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_no DESC) AS rn
                          FROM c WHERE id IS NOT NULL) WHERE rn = 1),
j AS (SELECT o.*, l.id IS NOT NULL AS has_change, l.op, {whole_sql('o.order_status', 'INTEGER')} AS st
      FROM order_info o LEFT JOIN l ON l.id = o.id)
SELECT id,
       CASE WHEN has_change AND st < 5 THEN CAST(st + 1 AS VARCHAR) ELSE order_status END AS order_status,
       CASE WHEN has_change AND st < 5 THEN op ELSE operate_time END AS operate_time,
       coalesce(has_change AND st < 5, false) AS changed
FROM j"""


def apply_user_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with the feed's last level and gender update applied."""
    return orders.apply_user_changes(read_table(spark, base_dir, "user_info"), _entries(spark, base_dir))


APPLY_USER_CHANGES_SQL = f"""
WITH c AS (SELECT DISTINCT entry_id, row_no,
             {whole_sql(image_sql('r.after_columns', 'id'))} AS id,
             {image_sql('r.after_columns', 'user_level')} AS lvl,
             {image_sql('r.after_columns', 'gender')} AS g
           FROM {changes_sql('user_info', "'UPDATE'")}),
l AS (SELECT id, lvl, g FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_no DESC) AS rn
                              FROM c WHERE id IS NOT NULL) WHERE rn = 1)
SELECT u.id, CASE WHEN l.id IS NOT NULL THEN l.lvl ELSE u.user_level END AS user_level,
       coalesce(l.g, u.gender) AS gender
FROM user_info u LEFT JOIN l ON l.id = u.id"""


def _typed_sql(image: str, fields) -> str:
    cols = []
    for name, t in fields:
        v = image_sql(image, name)
        if t in ("BIGINT", "INTEGER"):
            v = whole_sql(v, t)
        elif t.startswith("DECIMAL"):
            p, s = t[8:-1].split(",")
            v = decimal_sql(v, int(p), int(s))
        elif t == "TIMESTAMP":
            v = wall_clock_sql(v)
        elif t == "DATE":
            v = f"CAST({wall_clock_sql(v)} AS DATE)"
        cols.append(f"{v} AS {name}")
    return ",\n         ".join(cols)


ORDER_FIELDS_SQL = [("id", "BIGINT"), ("consignee", "VARCHAR"), ("consignee_tel", "VARCHAR"),
                    ("total_amount", "DECIMAL(10,2)"), ("order_status", "VARCHAR"), ("user_id", "BIGINT"),
                    ("payment_way", "VARCHAR"), ("delivery_address", "VARCHAR"), ("order_comment", "VARCHAR"),
                    ("out_trade_no", "VARCHAR"), ("trade_body", "VARCHAR"), ("create_time", "TIMESTAMP"),
                    ("operate_time", "TIMESTAMP"), ("expire_time", "TIMESTAMP"), ("tracking_no", "VARCHAR"),
                    ("parent_order_id", "BIGINT"), ("img_url", "VARCHAR"), ("province_id", "INTEGER")]
USER_FIELDS_SQL = [("id", "BIGINT"), ("login_name", "VARCHAR"), ("nick_name", "VARCHAR"), ("passwd", "VARCHAR"),
                   ("name", "VARCHAR"), ("phone_num", "VARCHAR"), ("email", "VARCHAR"), ("head_img", "VARCHAR"),
                   ("user_level", "VARCHAR"), ("birthday", "DATE"), ("gender", "VARCHAR"),
                   ("create_time", "TIMESTAMP")]


def _mirror_sql(table: str, fields) -> str:
    names = ", ".join(n for n, _ in fields)
    return f"""
WITH c AS (SELECT entry_id, row_no, event_type, r,
             {whole_sql(image_sql("CASE WHEN event_type = 'DELETE' THEN r.before_columns ELSE r.after_columns END", 'id'))} AS key
           FROM {changes_sql(table, "'INSERT','UPDATE','DELETE'")}),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY entry_id DESC, row_no DESC) AS rn
                     FROM c WHERE key IS NOT NULL) WHERE rn = 1),
up AS (SELECT {_typed_sql('r.after_columns', fields)} FROM l WHERE event_type <> 'DELETE')
SELECT {names} FROM {table} WHERE id NOT IN (SELECT key FROM l)
UNION ALL SELECT {names} FROM up"""


def order_mirror_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The order table with the feed's inserts, updates and deletes applied by id."""
    return spark.read.schema(ORDER_INFO).parquet(
        writes.write_order_mirror(spark, base_dir, new_run_dir(spark, "order_mirror")))


ORDER_MIRROR_UPSERT_SQL = _mirror_sql("order_info", ORDER_FIELDS_SQL)


def user_mirror_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The user table with the feed's inserts, updates and deletes applied by id."""
    return spark.read.schema(USER_INFO).parquet(
        writes.write_user_mirror(spark, base_dir, new_run_dir(spark, "user_mirror")))


USER_MIRROR_UPSERT_SQL = _mirror_sql("user_info", USER_FIELDS_SQL)


def realtime_total(spark: SparkSession, base_dir: str, date=DEFAULT_DATE) -> DataFrame:
    """Dashboard totals of ``date``: active devices, new devices, order amount."""
    return metrics.realtime_total(read_table(spark, base_dir, "app_logs"), _entries(spark, base_dir), date)


def daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per day: launches, active and new devices, order count and amount."""
    return metrics.daily_metrics(read_table(spark, base_dir, "app_logs"), _entries(spark, base_dir))


def _dashboard_sql() -> tuple[str, str]:
    total = "WITH" + PARSED_LOGS_SQL + "," + ORDER_INSERTS_SQL + """,
firsts AS (SELECT mid, min(log_date) AS first_date FROM startups GROUP BY mid)
SELECT * FROM (VALUES
  (1, 'dau', '新增日活', (SELECT CAST(count(DISTINCT mid) AS DOUBLE) FROM startups WHERE log_date = DATE '{date}')),
  (2, 'newMid', '新增设备', (SELECT CAST(count(*) AS DOUBLE) FROM firsts WHERE first_date = DATE '{date}')),
  (3, 'orderAmount', '新增交易额', (SELECT CAST(coalesce(sum(total_amount), 0) AS DOUBLE) FROM inserts
                                WHERE CAST(create_time AS DATE) = DATE '{date}'))
) t(ord, id, name, value)"""
    daily = "WITH" + PARSED_LOGS_SQL + "," + ORDER_INSERTS_SQL + """,
s AS (SELECT log_date AS day, count(DISTINCT log_offset) AS startups, count(DISTINCT mid) AS dau FROM startups GROUP BY 1),
n AS (SELECT first_date AS day, count(*) AS new_devices FROM (SELECT mid, min(log_date) AS first_date FROM startups GROUP BY mid) GROUP BY 1),
o AS (SELECT CAST(create_time AS DATE) AS day, count(*) AS orders, sum(total_amount) AS order_amount
      FROM inserts WHERE create_time IS NOT NULL GROUP BY 1),
days AS (SELECT day FROM s UNION SELECT day FROM n UNION SELECT day FROM o)
SELECT days.day, coalesce(s.startups, 0) AS startups, coalesce(s.dau, 0) AS dau,
       coalesce(n.new_devices, 0) AS new_devices, coalesce(o.orders, 0) AS orders,
       CAST(coalesce(o.order_amount, 0) AS DECIMAL(20,2)) AS order_amount
FROM days LEFT JOIN s USING (day) LEFT JOIN n USING (day) LEFT JOIN o USING (day)"""
    return total, daily


REALTIME_TOTAL_SQL, DAILY_METRICS_SQL = _dashboard_sql()


CDC_ORDER_RELAY_SQL = f"""
WITH x AS (SELECT DISTINCT entry_id, row_no, r.after_columns AS a
           FROM {changes_sql('order_info', "'INSERT'")})
SELECT entry_id, row_no,
       map_from_entries(list_transform(a, lambda c: {{'key': string_split(c.name, '_')[1] || array_to_string(
           list_transform(string_split(c.name, '_')[2:], lambda p: upper(substring(p, 1, 1)) || lower(substring(p, 2))), ''),
           'value': coalesce(c.value, '')}})) AS fields
FROM x"""


def business_table_load(spark: SparkSession, base_dir: str, target_dir: str | None = None,
                        mode: str = "overwrite", truncate: bool = False) -> DataFrame:
    """Load the nine business tables found below ``base_dir`` into typed tables
    below ``target_dir`` (default: a fresh folder under the checkpoint folder)
    and report the rows each table holds afterwards."""
    target_dir = target_dir or new_run_dir(spark, "business_table_load")
    out = None
    for name in BUSINESS_TABLES:
        raw = spark.read.parquet(table_path(spark, base_dir, name))
        load_table(raw, name, f"{target_dir}/{name}", mode=mode, truncate=truncate)
        loaded = read_table(spark, target_dir, name).agg(F.count(F.lit(1)).alias("rows"))
        row = loaded.select(F.lit(name).alias("table_name"), "rows", F.lit(mode).alias("mode"))
        out = row if out is None else out.unionByName(row)
    return out


def daily_buyer_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: active users, how many of them ordered that day, and the share."""
    return orders.daily_buyer_conversion(read_table(spark, base_dir, "app_logs"), _entries(spark, base_dir))


def _conversion_sql() -> str:
    return "WITH" + PARSED_LOGS_SQL + "," + f"""
u AS (SELECT DISTINCT log_date, {whole_sql('uid')} AS user_id FROM startups),
o AS (SELECT DISTINCT CAST({wall_clock_sql(image_sql('r.after_columns', 'create_time'))} AS DATE) AS log_date,
             {whole_sql(image_sql('r.after_columns', 'user_id'))} AS user_id
      FROM {changes_sql('order_info', "'INSERT'")})
SELECT u.log_date AS day, count(*) AS active_users, count(o.user_id) AS buyers,
       count(o.user_id) / count(*) AS conversion
FROM u LEFT JOIN o ON o.log_date = u.log_date AND o.user_id = u.user_id
WHERE u.user_id IS NOT NULL GROUP BY u.log_date"""


DAILY_BUYER_CONVERSION_SQL = _conversion_sql()


def realtime_hour(spark: SparkSession, base_dir: str, id: str = "dau", date=DEFAULT_DATE) -> DataFrame:
    """The dashboard's hourly curve of the metric ``id`` (``dau`` or ``orderAmount``) against the day before."""
    curve = metrics.realtime_hour(id, read_table(spark, base_dir, "app_logs"), _entries(spark, base_dir), date)
    return curve.select("hour", *[F.col(c).cast("decimal(20,2)").alias(c) for c in ("today", "yesterday")])


REALTIME_HOUR_SQL = "WITH" + PARSED_LOGS_SQL + """,
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h)),
firsts AS (SELECT log_date, mid, strftime(epoch_ms(min(ts)), '%H') AS hour FROM startups GROUP BY log_date, mid)
SELECT h.hour, CAST(count(*) FILTER (WHERE log_date = DATE '{date}') AS DECIMAL(20,2)) AS today,
       CAST(count(*) FILTER (WHERE log_date = DATE '{date}' - INTERVAL 1 DAY) AS DECIMAL(20,2)) AS yesterday
FROM hours h LEFT JOIN firsts f ON f.hour = h.hour GROUP BY h.hour"""


def order_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose stored row is not the state the change feed ends in."""
    return history.order_reconciliation(read_table(spark, base_dir, "order_info"), _entries(spark, base_dir))


def order_user_level_then(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order with the loyalty level its customer held when ordering."""
    return history.order_user_level_then(_entries(spark, base_dir), read_table(spark, base_dir, "user_info"))


ORDER_USER_LEVEL_THEN_SQL = f"""
WITH ins AS (SELECT entry_id, row_no, {whole_sql(image_sql('r.after_columns', 'id'))} AS order_id,
                    {whole_sql(image_sql('r.after_columns', 'user_id'))} AS user_id,
                    {decimal_sql(image_sql('r.after_columns', 'total_amount'), 10, 2)} AS total_amount
             FROM {changes_sql('order_info', "'INSERT'")}),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY entry_id, row_no) AS rn
                     FROM ins WHERE order_id IS NOT NULL) WHERE rn = 1),
c AS (SELECT DISTINCT entry_id * 1000 + row_no AS pos, event_type, {whole_sql(image_sql('r.after_columns', 'id'))} AS user_id,
             {image_sql('r.after_columns', 'user_level')} AS level, {image_sql('r.before_columns', 'user_level')} AS was
      FROM {changes_sql('user_info', "'INSERT','UPDATE'")}),
past AS (SELECT o.order_id, arg_max(struct_pack(v := c.level), c.pos) AS l FROM o JOIN c
         ON c.user_id = o.user_id AND c.pos < o.entry_id * 1000 + o.row_no GROUP BY o.order_id),
firsts AS (SELECT user_id, arg_min(struct_pack(v := was), pos) AS l FROM c WHERE event_type = 'UPDATE' GROUP BY user_id)
SELECT o.order_id, o.user_id, o.total_amount,
       CASE WHEN past.l IS NOT NULL THEN past.l.v WHEN firsts.l IS NOT NULL THEN firsts.l.v ELSE u.user_level END AS user_level
FROM o LEFT JOIN past ON past.order_id = o.order_id LEFT JOIN firsts ON firsts.user_id = o.user_id
LEFT JOIN user_info u ON u.id = o.user_id"""
