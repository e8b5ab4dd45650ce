"""Audits, sessions, baskets and body parsing on a few rows made up for each test."""

import pytest
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.operators.cdc import checked_orders, order_message_rows, row_changes
from shopstream.operators.history import order_reconciliation, order_user_level_then
from shopstream.operators.logs import parse_logs, route_logs
from shopstream.operators.orders import order_stream_rows
from shopstream.operators.sessions import session_lengths
from shopstream.sources.streams import posted_logs


def _image(**values):
    return [(k, v or "", v is None) for k, v in values.items()]


def _entries(spark, rows):
    full = [(n, "f", n, 0, "shop", table, "ROWDATA", event, [(before, after)]) for n, table, event, before, after in rows]
    return spark.createDataFrame(full, schemas.CHANGE_ENTRIES)


def test_order_reconciliation_names_each_problem(spark):
    stored = spark.createDataFrame([(1, "2", "10.50"), (2, "1", "5.00"), (3, "1", "5.00"), (4, "1", None), (6, "", "1.00")],
                                   "id long, order_status string, total_amount string")
    stored = stored.select(*[(stored[f.name] if f.name in stored.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in schemas.ORDER_INFO.fields])
    order = lambda i, status, amount: _image(id=str(i), order_status=status, total_amount=amount)
    entries = _entries(spark, [
        (1, "order_info", "INSERT", [], order(1, "1", "9")), (2, "order_info", "UPDATE", [], order(1, "2", "10.5")),
        (3, "order_info", "DELETE", order(2, "1", "5"), []), (4, "order_info", "INSERT", [], order(4, "3", "much")),
        (5, "order_info", "INSERT", [], order(5, "1", "1")), (6, "order_info", "INSERT", [], order(6, None, "1"))])
    got = {r.order_id: (r.problem, r.differing) for r in order_reconciliation(stored, entries).collect()}
    assert got == {2: ("deleted", []), 3: ("not_in_feed", []), 4: ("different", ["order_status", "total_amount"]),
                   5: ("missing", []), 6: ("different", ["order_status"])}


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_user_level_is_the_one_at_the_order(spark, block):
    order = lambda i, user: _image(id=str(i), user_id=user, total_amount="1")
    level = lambda i, v: _image(id=str(i), user_level=v)
    entries = _entries(spark, [
        (1, "order_info", "INSERT", [], order(1, "7")), (2, "user_info", "UPDATE", level(7, "1"), level(7, "2")),
        (3, "order_info", "INSERT", [], order(2, "7")), (4, "user_info", "UPDATE", level(7, "2"), level(7, None)),
        (5, "order_info", "INSERT", [], order(3, "7")), (6, "order_info", "INSERT", [], order(4, "8")),
        (7, "order_info", "INSERT", [], order(5, None)), (8, "order_info", "INSERT", [], order(2, "8"))])
    users = spark.createDataFrame([(7, "5"), (8, "4")], "id long, user_level string")
    got = {r.order_id: r.user_level for r in order_user_level_then(entries, users, block).collect()}
    assert got == {1: "1", 2: "2", 3: None, 4: "4", 5: None}


@pytest.mark.parametrize("block_ms", [1, 10, 10_000])
def test_sessions_go_on_across_blocks(spark, block_ms):
    kinds = "eessese" + "eee" + "s"
    logs = spark.createDataFrame([(n, "c", 7 * n, '{"type":"%s","mid":"a"}' % {"s": "startup", "e": "event"}[k])
                                  for n, k in enumerate(kinds)] * 2, schemas.APP_LOGS)
    got = sorted((r.log_offset, r.next_started_ms, r.events) for r in session_lengths(logs, block_ms).collect())
    assert got == [(2, 21, 0), (3, 35, 1), (5, 70, 4), (10, None, 0)]


def test_only_one_whole_json_object_is_a_log_body(spark):
    good = ['{"a":1}', ' {} ', '{"a":1,"a":2}', '{"mid":{"x":1,"x":2}}']
    bad = ["{'a':1}", '{"a":1} x', '{"a":1}]', '{"a":1},{"b":2}', '{"a":1}}', '{"a":NaN}', "[{}]", "5", "null", "", " ", None]
    logs = spark.createDataFrame([(n, "c", 0, b) for n, b in enumerate(good + bad)], schemas.APP_LOGS)
    assert {r.log_offset for r in parse_logs(logs).where("parsed").collect()} == set(range(len(good)))
    assert route_logs(logs).count() == len(good)


def test_orders_are_fit_for_the_table_or_rejected_with_a_reason(spark):
    # Made-up values: id, create_time, total_amount and the reason expected.
    cases = [(" 7 ", " 2025-03-01 ", " 1.5 ", None), ("7", "2025-03-01 10:00:00", None, None), (" ", "2025-03-01", "1", "no_id"),
             ("99999999999999999999", "x", "x", "no_id"), ("7", "2025-02-30", "1", "bad_create_time"),
             ("7", "2025-03-01T10:00:00", "1", "bad_create_time"), ("7", None, "1", "bad_create_time"),
             ("7", "2025-03-01", " ", "bad_amount"), ("7", "2025-03-01", "1,000.00", "bad_amount"),
             ("7", "2025-03-01", "99999999.994", None), ("7", "2025-03-01", "99999999.995", "bad_amount")]
    entries = _entries(spark, [(n, "order_info", "INSERT", [], _image(id=i, create_time=t, total_amount=a))
                               for n, (i, t, a, _) in enumerate(cases)])
    rows = checked_orders(row_changes(entries, "order_info", ["INSERT"]))
    assert [r.reason for r in rows.orderBy("entry_id").collect()] == [c[3] for c in cases]
    fit = order_stream_rows(rows.where("reason is null"))
    assert fit.where("id is null or create_time is null").count() == 0


def test_order_messages_read_back_as_images(spark):
    messages = spark.createDataFrame([(1, 0, '{"id":"7","provinceId":"3","createTime":"2025-03-01","outTradeNo":""}'),
                                      (2, 0, "broken")], "entry_id long, row_no int, value string")
    values = {c["name"]: c["value"] for c in order_message_rows(messages).orderBy("entry_id").first().after}
    assert (values["id"], values["province_id"], values["out_trade_no"]) == ("7", "3", "")
    good, bad = checked_orders(order_message_rows(messages)).orderBy("entry_id").collect()
    assert (good.reason, good.id, good.province_id, good.out_trade_no) == (None, 7, 3, None)
    assert bad.reason == "no_id"


def test_posts_keep_their_text_where_they_cannot_be_decoded(spark):
    posts = spark.createDataFrame([(1, 5, "a=1&log=%7B%22a%22%3A%22x+y%22%7D"), (2, 5, "log=%zz"), (3, 5, "{}"), (4, 5, None)],
                                  "log_offset long, received_ms long, post string")
    got = {r.log_offset: r.body for r in posted_logs(posts).collect()}
    assert got == {1: '{"a":"x y"}', 2: "log=%zz", 3: "{}", 4: None}
