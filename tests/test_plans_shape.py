"""Physical plans of the native jobs: no Python stage, no single-task exchange, pruned scans."""

import pytest

from tidepool.plans import clicks, lateness, logins, orders, payments, profiles, topics, txn_running, txn_windows

NATIVE = [
    txn_windows.window_top_locations, txn_windows.user_hourly_stats, txn_windows.location_cumulative_daily,
    txn_windows.arrival_sessions, txn_windows.moving_avg_amount_10s, txn_running.running_user_sum,
    txn_running.count_sliding_totals, txn_running.count_cumulative_all, payments.fraud_small_then_large,
    payments.fraud_rule_alerts, payments.txn_cube, logins.login_failure_bursts, clicks.page_sessions,
    clicks.ad_click_purchase_match, orders.enrich_orders_with_profile, orders.order_shipment_delay,
    lateness.watermark_trace, lateness.window_revisions, profiles.current_profiles, topics.decode_sensor_json,
]
PYTHON_NODES = ["ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


@pytest.mark.parametrize("job", NATIVE, ids=lambda f: f.__name__)
def test_native_plan(spark, sf001, job):
    df = job(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in PYTHON_NODES:
        assert node not in plan, f"{job.__name__} runs Python: {node}"
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # only the per-chunk carry summary of a global scan (one row per chunk) may
            # be gathered into one task
            assert "keys=[_chunk" in lines[i + 1], f"{job.__name__} gathers rows into one task"


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = txn_windows.window_top_locations(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ts:string" not in plan and "arrival_time" not in plan
