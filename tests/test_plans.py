"""Plan shape: filters reach the Parquet scan, only the needed columns are
read, and no batch query runs Python code."""

import pytest

from shopstream.operators.orders import derive_payments
from shopstream.plans import activity, orders
from shopstream.plans.params import DEFAULT_DATE
from shopstream.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_the_log_scan(spark, sf001):
    plan = _plan(activity.dau_total(spark, sf001))
    assert "GreaterThanOrEqual(received_ms,1741996800000)" in plan
    assert "ReadSchema: struct<received_ms:bigint,body:string>" in plan


def test_feed_filters_reach_the_change_scan(spark, sf001):
    plan = _plan(orders.order_amount_total(spark, sf001))
    for f in ("EqualTo(entry_type,ROWDATA)", "EqualTo(table_name,order_info)", "EqualTo(event_type,INSERT)"):
        assert f in plan
    assert "log_file" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_payment_date_filter_is_pushed(spark, sf001):
    plan = _plan(derive_payments(read_table(spark, sf001, "order_info"), DEFAULT_DATE))
    assert "Or(And(GreaterThanOrEqual(create_time" in plan


@pytest.mark.parametrize("fn", [activity.dau_batch, activity.realtime_hour_dau, activity.stage_row_counts,
                                activity.late_log_report, orders.order_mirror_upsert, orders.daily_metrics,
                                 orders.first_order_flag])
def test_batch_plans_have_no_python(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_first_order_join_is_on_the_unique_order_id(spark, sf001):
    df = orders.first_order_flag(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join = [line for line in plan.splitlines() if "Join LeftOuter" in line][0]
    assert "_first_id" in join and "user_id" not in join


def test_filters_on_parsed_logs_do_not_parse_again(spark, sf001):
    for query in (activity.parse_event_logs, activity.route_logs, activity.dau_batch):
        plan = query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") <= 1
