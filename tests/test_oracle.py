"""Every query with a SQL statement gives the same rows as that statement run
in DuckDB over the same tables, on the regular tables and on the odd copy
(nulls, repeated rows, repeated keys)."""

import os

import pytest

from shopstream.plans import activity, orders, params, streams
from tests.compare import duck, rows_equal

PARAMS = dict(date=params.DEFAULT_DATE, share=params.DEFAULT_HOT_SHARE,
              threshold_ms=params.DEFAULT_LATE_THRESHOLD_MS)


def _cases(modules):
    out = []
    for mod in modules:
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and name.isupper():
                query = name[:-4].lower()
                fn = getattr(mod, query, None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(mod, name), id=query))
    return out
STREAMS = _cases([streams])


def _check(spark, base, fn, sql):
    got = [tuple(r) for r in fn(spark, base).collect()]
    want = duck(base).execute(params.render_sql(sql, **PARAMS)).fetchall()
    ok, msg = rows_equal(got, want)
    assert ok, msg


@pytest.mark.parametrize("fn,sql", STREAMS)
def test_stream_query_matches_sql(spark, sf001, fn, sql):
    _check(spark, sf001, fn, sql)


@pytest.mark.parametrize("fn,sql", STREAMS)
def test_stream_query_matches_sql_on_odd_rows(spark, data_root, fn, sql):
    _check(spark, os.path.join(data_root, "odd"), fn, sql)


def test_queries_on_a_date_without_rows(spark, sf001):
    day = "1999-01-01"
    assert activity.dau_total(spark, sf001, day).collect()[0][0] == 0
    assert float(orders.order_amount_total(spark, sf001, day).collect()[0][0]) == 0.0
    curve = activity.realtime_hour_dau(spark, sf001, day).collect()
    assert len(curve) == 24 and all(r.today == 0 and r.yesterday == 0 for r in curve)
    amounts = orders.realtime_hour_order_amount(spark, sf001, day).collect()
    assert len(amounts) == 24 and all(float(r.today) == 0 for r in amounts)
    assert activity.dau_by_hour(spark, sf001, day).count() == 0
