"""Versions, indexes and summaries on small made-up rows."""

import datetime as dt
import json

from shopstream import schemas
from shopstream.operators import device_summaries, order_versions, search_index

DAY = 86_400_000


def _image(order_id, status):
    return [{"name": "id", "value": order_id, "is_null": False}, {"name": "order_status", "value": status, "is_null": False}]


def _entry(entry_id, ms, event, before=None, after=None):
    row = {"before_columns": before or [], "after_columns": after or []}
    return (entry_id, "f", entry_id, ms, "shop", "order_info", "ROWDATA", event, [row])


def test_versions_fold_newer_changes_and_keep_deletes(spark, scratch):
    feed = [_entry(1, 10, "INSERT", None, _image("1", "1")), _entry(2, 20, "UPDATE", _image("2", "1"), _image("2", "2")),
            _entry(3, 30, "DELETE", _image("2", "2")), _entry(4, 40, "UPDATE", _image("1", "1"), _image("1", "3")),
            _entry(5, 50, "INSERT", None, _image("9", "1")), _entry(6, 60, "UPDATE", _image("3", "4"), _image("3", "5"))]
    stored = spark.createDataFrame([(i,) + (None,) * 17 for i in (1, 2, 3, 7, 9)], schemas.ORDER_INFO)

    def states(entries, ms):
        table = spark.createDataFrame(entries, schemas.CHANGE_ENTRIES)
        version = order_versions.write_order_version(table, scratch + "/v", ms)
        return {r.id: r.order_status for r in order_versions.orders_as_of(stored, version, table, ms).collect()}

    assert states(feed, 5) == {2: "1", 3: "4", 7: None}
    assert states(feed, 25) == {1: "1", 2: "2", 3: "4", 7: None}
    assert states(feed, 35) == {1: "1", 3: "4", 7: None}
    # A copy of an old entry comes again: the deleted order stays away.
    assert states(feed + [feed[1]], 65) == {1: "3", 3: "5", 7: None, 9: "1"}
    # An entry that came late, with an earlier time than the newest version.
    assert states(feed + [_entry(7, 55, "UPDATE", _image("1", "3"), _image("1", "5"))], 65)[1] == "5"


def test_names_are_found_by_any_part(spark):
    names = {1: "Red Shoe", 2: "blue  SHOES", 3: None, 4: "", 5: "x%_y", 6: "\u00c9t\u00e9\u00a0red", 7: "aaaa"}
    items = spark.createDataFrame(list(names.items()), "id long, label string")
    words = ["shoe", "sh", "e", "red", "%", "_y", "aaa", "zzz", "shoes", "\u00e9t\u00e9"]
    terms = spark.createDataFrame([(w,) for w in words], "term string")
    got = {tuple(r) for r in search_index.find_names(terms, search_index.index_names(items, "id", "label")).collect()}
    assert got == {(w, i) for w in words for i, n in names.items() if n and w in n.lower()}
    assert {r.term for r in search_index.name_terms(items, "label").collect()} == {
        "red", "shoe", "blue", "shoes", "x%_y", "\u00e9t\u00e9", "aaaa"}


def _logs(spark, days):
    rows = [(n, "c", day * DAY + n, json.dumps({"type": "startup", "mid": mid, "n": 1})) for n, (day, mid) in enumerate(days)]
    return spark.createDataFrame(rows + rows[:3], schemas.APP_LOGS)


def test_rolling_devices_are_exact_when_few_and_close_when_many(spark):
    active = {0: range(50), 1: range(40, 60), 8: range(55, 30_000), 15: range(20_000, 40_000), 40: range(3)}
    logs = _logs(spark, [(day, f"m{i}") for day, ids in active.items() for i in ids])
    got = {(r.day - dt.date(1970, 1, 1)).days: r for r in device_summaries.rolling_devices(
        device_summaries.hourly_summaries(logs)).collect()}
    assert sorted(got) == list(range(41))
    within = lambda last, days: {i for d, ids in active.items() if last - days < d <= last for i in ids}
    for day, row in got.items():
        week, before = within(day, 7), within(day - 7, 7)
        for found, exact in ((row.day_devices, within(day, 1)), (row.week_devices, week), (row.month_devices, within(day, 30))):
            assert abs(found - len(exact)) <= (0.05 * len(exact) if len(exact) >= 100 else 0)
        assert abs(row.kept_devices - len(week & before)) <= (0.05 * len(week | before) if len(week | before) >= 100 else 0)


def test_growth_adds_up(spark):
    logs = _logs(spark, [(0, "a"), (0, "b"), (1, "a"), (3, "b"), (3, "c"), (4, "b")])
    rows = device_summaries.device_growth(device_summaries.device_days(logs)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in rows] == [(2, 2, 0, 0, 0), (1, 0, 1, 0, 1), (0, 0, 0, 0, 1), (2, 1, 0, 1, 0), (1, 0, 1, 0, 1)]
