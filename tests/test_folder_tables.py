"""Stream queries over tables stored as a folder ``<name>.parquet`` of several files.

The log bodies and order images are made up for the tests.
"""

import json
import os

import pytest

from shopstream import schemas
from shopstream.plans import streams

T0 = 1_741_996_800_000


def _order(order_id, amount):
    values = {"id": order_id, "total_amount": amount, "create_time": "2025-03-15 09:30:00"}
    return [{"name": k, "value": v, "is_null": False} for k, v in values.items()]


def _insert(entry_id, order_id, amount="10.00"):
    return (entry_id, "f", entry_id, T0, "shop", "order_info", "ROWDATA", "INSERT", [([], _order(order_id, amount))])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    bodies = [{"type": "startup", "mid": "a"}, {"type": "startup", "mid": "b"}, {"type": "event", "mid": "a", "evid": "e"},
              {"type": "event", "mid": "b", "evid": "e"}]
    tables = {"app_logs": [(n, "c", T0, json.dumps(body)) for n, body in enumerate(bodies)],
              "change_entries": [_insert(1, "7"), _insert(2, "8")],
              "import_entries": [_insert(1, "9", "much"), _insert(2, "10", "more")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).repartition(2).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


#: The values that a column of each query must have.
EXPECTED = {
    "cdc_order_relay": ("entry_id", [1, 2]),
    "dau_stream": ("mid", ["a", "b"]),
    "event_stream": ("log_offset", [2, 3]),
    "log_collect": ("log_offset", [0, 1, 2, 3]),
    "order_relay_messages": ("entry_id", [1, 2]),
    "order_stream": ("id", [7, 8]),
    "order_stream_rejects": ("entry_id", [1, 2]),
    "stream_dau_by_hour": ("dau", [2]),
    "stream_event_counts": ("events", [2]),
    "stream_order_amount_by_minute": ("orders", [2]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_stream_reads_every_file_of_a_folder(spark, folder, name):
    column, values = EXPECTED[name]
    assert sorted(r[0] for r in getattr(streams, name)(spark, folder).select(column).collect()) == values
