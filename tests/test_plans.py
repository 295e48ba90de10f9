"""Tests that the most used operators' query plans avoid unnecessary scans, parsing and shuffles."""

import re

import pytest
from waybill.operators import kpis
from waybill.operators.state import fold_feed
from waybill.reports import dashboard, history
from waybill.sources.tables import read_feed, read_stored_orders, read_table


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_json_parsing_nodes(plan_text):
    """Return the names of the plan nodes that parse JSON."""
    nodes = re.findall(r"^\(\d+\) (\w+)(.*?)^$", plan_text, re.MULTILINE | re.DOTALL)
    return [name for name, details in nodes if "from_json(" in details]


def count_plan_nodes(plan_text, name):
    return len(re.findall(rf"^\(\d+\) {name}", plan_text, re.MULTILINE))


def count_shuffles(plan_text):
    return count_plan_nodes(plan_text, "Exchange")


def test_order_state_uses_one_parse_and_one_shuffle_with_partial_aggregation(
    spark, small_dir, plan
):
    plan_text = plan(fold_feed(read_feed(spark, small_dir)))

    assert find_json_parsing_nodes(plan_text) == ["Generate"]
    assert (plan_text.count("from_json(ArrayType"), count_shuffles(plan_text)) == (1, 1)
    assert "partial_min_by" in plan_text


def test_daily_kpi_uses_one_scan_and_one_shuffle(spark, small_dir, plan):
    plan_text = plan(kpis.daily_kpi(read_stored_orders(spark, small_dir)))

    assert (plan_text.count("ReadSchema"), count_shuffles(plan_text)) == (1, 1)
    assert "payment_type" not in plan_text


def test_status_reports_prune_payload_column(spark, small_dir, plan):
    assert "payload_json" not in plan(history.status_drift(read_feed(spark, small_dir)))


def test_top_n_avoids_global_sort(spark, small_dir, plan):
    plan_text = plan(dashboard.newest_events(read_feed(spark, small_dir)))

    assert "TakeOrderedAndProject" in plan_text
    assert count_shuffles(plan_text) == 0


def test_order_lookup_uses_predicate_pushdown(spark, small_dir, plan):
    plan_text = plan(
        dashboard.find_order(read_stored_orders(spark, small_dir), "\tORD-000001 ")
    )

    assert "EqualTo(order_id,ORD-000001)" in plan_text


def test_chained_windows_scan_and_shuffle_input_once(spark, small_dir, plan):
    plan_text = plan(history.status_history(read_feed(spark, small_dir)))
    expected_scans = (
        3  # One for the input rows and two for values carried across partitions.
    )

    assert (count_plan_nodes(plan_text, "Scan"), count_shuffles(plan_text)) == (
        expected_scans,
        1,
    )


def test_tracking_pages_do_not_rescan_feed(spark, small_dir, plan):
    requests_df = read_table(spark, small_dir, "tracking_requests")
    pages_df = dashboard.tracking_pages(
        requests_df, read_stored_orders(spark, small_dir), read_feed(spark, small_dir)
    )

    assert "order_events" not in plan(pages_df)
