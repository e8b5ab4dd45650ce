"""Edge cases of the column functions and operators, on small rows built here.

All log bodies, phone numbers and change images below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.functions import (columns_to_map, image_value, log_time_parts, mask_phone,
                                  parse_wall_clock, previous_day, snake_to_camel, stamp_ingest_time,
                                  whole_number)
from shopstream.operators import activity, cdc, logs, orders

DAY = 86_400_000
T0 = 1741996800000  # 2025-03-15 00:00:00 UTC


def _logs(spark, rows):
    return spark.createDataFrame([(o, "c", ms, b) for o, ms, b in rows], schemas.APP_LOGS)


def test_route_only_exact_startup(spark):
    df = _logs(spark, [(1, T0, '{"type":"startup","mid":"a"}'), (2, T0, '{"type":"Startup","mid":"a"}'),
                       (3, T0, '{"type":"event","mid":"a"}'), (4, T0, '{"mid":"a"}'),
                       (5, T0, '{"type":" startup"}'), (6, T0, '{"type":null}'), (7, T0, "   "),
                       (8, T0, '{"type":"st'), (9, T0, None), (1, T0, '{"type":"startup","mid":"a"}')])
    got = {r.log_offset: r.topic for r in logs.route_logs(df).collect()}
    assert got == {1: "startup", 2: "event", 3: "event", 4: "event", 5: "event", 6: "event"}


def test_valid_startup_and_rejects(spark):
    df = _logs(spark, [(1, T0, '{"type":"startup","mid":" mid_1"}'), (2, T0, '{"type":"startup","mid":""}'),
                       (3, T0, '{"type":"startup","mid":12}'), (4, T0, '{"type":"startup","mid":null}'),
                       (5, T0, '{"type":"startup"}'), (6, T0, '[1,2]'), (7, T0, ""),
                       (8, T0, '{"type":"event"}')])
    valid = [r.log_offset for r in logs.valid_startups(df).collect()]
    assert valid == [1]
    rejects = {r.log_offset: r.reason for r in logs.log_rejects(df).collect()}
    assert rejects == {2: "no_mid", 3: "no_mid", 4: "no_mid", 5: "no_mid", 6: "unparseable", 7: "unparseable"}


def test_stamp_replaces_ts_and_keeps_types(spark):
    df = spark.createDataFrame([('{"ts":1,"pgid":3,"a":"x"}',)], "body string")
    out = df.select(stamp_ingest_time(F.col("body"), F.lit(5)).alias("v")).first().v
    import json
    assert json.loads(out) == {"ts": 5, "pgid": 3, "a": "x"}


def test_log_time_parts_utc_and_zone(spark):
    df = spark.createDataFrame([(1592409599999,), (1592409600000,)], "ms long")
    sh = df.select(*[c.alias(n) for n, c in log_time_parts(F.col("ms"), "Asia/Shanghai").items()]).collect()
    assert [(r.log_date, r.log_hour_minute) for r in sh] == [(dt.date(2020, 6, 17), "23:59"),
                                                           (dt.date(2020, 6, 18), "00:00")]
    utc = df.select(*[c.alias(n) for n, c in log_time_parts(F.col("ms")).items()]).collect()
    assert [(r.log_date, r.log_hour, r.log_hour_minute) for r in utc] == [
        (dt.date(2020, 6, 17), "15", "15:59"), (dt.date(2020, 6, 17), "16", "16:00")]


def test_parse_wall_clock(spark):
    df = spark.createDataFrame([("2020-06-21 01:02:03.0",), ("2020-06-21",), ("",), ("2020-02-30",),
                                (None,), ("x",)], "t string")
    got = [r.v for r in df.select(parse_wall_clock(F.col("t")).alias("v")).collect()]
    assert got == [dt.datetime(2020, 6, 21, 1, 2, 3), dt.datetime(2020, 6, 21), None, None, None, None]


def test_mask_phone(spark):
    df = spark.createDataFrame([("13812345678",), ("13",), (None,), ("电话号码12",), ("+86 138",)], "t string")
    got = [r.v for r in df.select(mask_phone(F.col("t")).alias("v")).collect()]
    assert got == ["1381" + "*" * 14, "13" + "*" * 14, None, "电话号码" + "*" * 14, "+86 " + "*" * 14]


def test_snake_to_camel_and_previous_day(spark):
    df = spark.createDataFrame([("consignee_tel", dt.date(2020, 3, 1)), ("category3_id", dt.date(2021, 1, 1)),
                                ("id", dt.date(2024, 3, 1))], "n string, d date")
    got = df.select(snake_to_camel(F.col("n")).alias("c"), previous_day(F.col("d")).alias("p")).collect()
    assert [r.c for r in got] == ["consigneeTel", "category3Id", "id"]
    assert [r.p for r in got] == [dt.date(2020, 2, 29), dt.date(2020, 12, 31), dt.date(2024, 2, 29)]


def test_whole_number(spark):
    df = spark.createDataFrame([("12",), ("-3",), ("12.5",), ("abc",), (" 12",), (None,)], "t string")
    assert [r.v for r in df.select(whole_number(F.col("t"), "int").alias("v")).collect()] == \
        [12, -3, None, None, None, None]


def _image(*pairs):
    return [{"name": n, "value": v, "is_null": f} for n, v, f in pairs]


def test_change_images(spark):
    img = _image(("id", "7", False), ("consignee_tel", "", True), ("note", "", False), ("id", "8", False),
                 ("trade_body", None, False))
    df = spark.createDataFrame([(img,)], T_IMAGE)
    r = df.select(image_value(F.col("a"), "id").alias("id"), image_value(F.col("a"), "consignee_tel").alias("t"),
                  image_value(F.col("a"), "note").alias("n"), image_value(F.col("a"), "missing").alias("m"),
                  columns_to_map(F.col("a"), camel_case=True).alias("map")).first()
    assert (r.id, r.t, r.n, r.m) == ("7", None, None, None)
    assert r.map == {"id": "7", "consigneeTel": "", "note": "", "tradeBody": ""}


T_IMAGE = "a array<struct<name:string,value:string,is_null:boolean>>"


def _entry(eid, table, event, before=None, after=None, ms=T0, entry_type="ROWDATA"):
    return (eid, "f", eid, ms, "shop", table, entry_type, event,
            [{"before_columns": before or [], "after_columns": after or []}])


def test_amount_counts_inserts_only(spark):
    a = _image(("id", "1", False), ("create_time", "2025-03-15 09:30:00", False), ("total_amount", "100.00", False))
    b = _image(("id", "1", False), ("create_time", "2025-03-15 09:30:00", False), ("total_amount", "5.00", False))
    rows = [_entry(1, "order_info", "INSERT", after=a), _entry(1, "order_info", "INSERT", after=a),
            _entry(2, "order_info", "UPDATE", before=a, after=b), _entry(3, "order_info", "DELETE", before=b),
            _entry(4, "order_detail", "INSERT", after=a), _entry(5, "", None, entry_type="TRANSACTIONEND")]
    e = spark.createDataFrame(rows, schemas.CHANGE_ENTRIES)
    assert orders.order_amount_total(e, "2025-03-15").first()[0] == Decimal("100.00")
    hours = {r.hour: r.order_amount for r in orders.order_amount_by_hour(e, "2025-03-15").collect()}
    assert hours == {"09": Decimal("100.00")}
    deleted = cdc.deleted_orders(e).collect()
    assert [(r.id, r.total_amount) for r in deleted] == [(1, Decimal("5.00"))]


def test_first_hour_versus_every_hour(spark):
    rows = [(1, T0 + 9 * 3600000, '{"type":"startup","mid":"d"}'),
            (2, T0 + 15 * 3600000, '{"type":"startup","mid":"d"}')]
    df = _logs(spark, rows)
    assert {r.hour: r.dau for r in activity.dau_by_hour(df, "2025-03-15").collect()} == {"09": 1}
    assert {r.hour: r.devices for r in activity.hourly_active_devices(df, "2025-03-15").collect()} == \
        {"09": 1, "15": 1}
    curve = activity.cumulative_dau(df, "2025-03-15").collect()
    assert len(curve) == 24 and curve[-1].cumulative_dau == 1


def test_advance_status_stops_at_five(spark):
    o = spark.createDataFrame([(1, "5", None), (2, "1", None), (3, None, None), (4, "2", None)],
                              "id long, order_status string, operate_time timestamp_ntz")

    def upd(i, eid, t):
        return _entry(eid, "order_info", "UPDATE", after=_image(("id", str(i), False), ("operate_time", t, False)))

    e = spark.createDataFrame([upd(1, 1, "2025-03-15 10:00:00"), upd(2, 2, "2025-03-15 10:00:00"),
                               upd(2, 3, "2025-03-15 11:00:00"), upd(3, 4, "2025-03-15 10:00:00")],
                              schemas.CHANGE_ENTRIES)
    got = {r.id: (r.order_status, r.operate_time, r.changed) for r in orders.advance_order_status(o, e).collect()}
    assert got == {1: ("5", None, False), 2: ("2", dt.datetime(2025, 3, 15, 11), True), 3: (None, None, False),
                   4: ("2", None, False)}


def test_row_count_observation(spark):
    from pyspark.sql import Observation
    df = spark.range(10)
    obs = Observation("intake")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).collect()
    assert obs.get["rows"] == 10
    from shopstream.operators.logs import batch_row_counts
    assert batch_row_counts(df, "stage").count() == 10


def test_seen_set_union(spark):
    seen = spark.createDataFrame([(dt.date(2025, 3, 15), "a")], "log_date date, mid string")
    new = spark.createDataFrame([(dt.date(2025, 3, 15), "a"), (dt.date(2025, 3, 15), "b")],
                                "log_date date, mid string")
    assert sorted(r.mid for r in activity.seen_set_union(seen, new).collect()) == ["a", "b"]


def test_business_date_does_not_follow_the_session_zone(spark):
    from shopstream.functions import business_date
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        late = F.timestamp_seconds(F.lit(1742004000))  # 2025-03-15 02:00 UTC
        row = spark.range(1).select(business_date(late, "UTC"), business_date(late, "Asia/Shanghai"),
                                    business_date(late, "America/New_York")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [d.day for d in row] == [15, 15, 14]
