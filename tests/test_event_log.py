"""Tests for building ID maps, the event log, published messages and backfilled state from exports."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import by_hand, six_orders
from tests.support.compare import assert_same_rows, fetch_sql_rows
from tests.support.tables import make_event, read_csv_folder, read_rows, write_tables
from waybill.operators.kpis import daily_kpi, kpi_summary
from waybill.plans.backfill import seller_report_from_exports
from waybill.queries.catalog import load_reference_sql
from waybill.schemas import EVENT, ORDER_PAYLOAD, PAYMENT_PAYLOAD, STRING
from waybill.sources.exports import read_export_tables


def reference_events(data_dir):
    """Yield the expected events as (event time, event type, order ID, payload) tuples."""
    for order in fetch_sql_rows(load_reference_sql()["enrich_orders"], data_dir):
        base = {key: order[key] for key in ORDER_PAYLOAD}
        status = order["original_order_status"]
        order_id = order["order_id"]
        yield order["order_purchase_timestamp"], "ORDER_CREATED", order_id, base
        yield order["order_approved_at"], "PAYMENT_APPROVED", order_id, base | {
            k: order[k] for k in PAYMENT_PAYLOAD
        }
        yield order[
            "shipping_limit_date"
        ], "SELLER_SHIPPING_DEADLINE_SET", order_id, base
        yield order[
            "order_delivered_carrier_date"
        ], "SHIPPED_TO_CARRIER", order_id, base
        yield order[
            "order_delivered_customer_date"
        ], "DELIVERED_TO_CUSTOMER", order_id, base
        if status in ("canceled", "unavailable"):
            yield order[
                "order_purchase_timestamp"
            ], "ORDER_TERMINATED", order_id, base | {"terminal_status": status}

    id_maps = fetch_sql_rows(load_reference_sql()["export_id_maps"], data_dir)
    readable_ids = {
        (row["id_column"], row["original_id"]): row["readable_id"] for row in id_maps
    }
    for review in read_rows(data_dir, "raw_reviews"):
        order_id = readable_ids.get(("order_id", review["order_id"]))
        original_id = review["review_id"] or None
        review_ids = {
            "review_id": readable_ids.get(("review_id", original_id)),
            "original_review_id": original_id,
        }
        score_payload = review_ids | {"review_score": review["review_score"]}
        yield by_hand.parse_timestamp(
            review["review_creation_date"]
        ), "REVIEW_CREATED", order_id, score_payload
        yield by_hand.parse_timestamp(
            review["review_answer_timestamp"]
        ), "REVIEW_ANSWERED", order_id, review_ids


@pytest.fixture
def exports(spark, tmp_path):
    return read_export_tables(
        spark, write_tables(tmp_path / "tables", **six_orders.SIX_ORDERS)
    )


def test_backfill_produces_expected_state_and_reports(spark, exports, out):
    report_df = seller_report_from_exports(exports, out)
    state_df = spark.read.parquet(f"{out}/order_state")
    orders = sorted(state_df.collect())

    assert_same_rows(report_df, six_orders.EXPECTED_SELLERS)
    assert [
        row["seller_id"] for row in read_csv_folder(f"{out}/seller_report.csv")
    ] == ["SEL-000001", "", "SEL-000002"]
    assert [order.status for order in orders] == six_orders.EXPECTED_FINAL_STATUSES
    assert (orders[0].payment_type, orders[0].payment_value) == (
        "credit_card,voucher",
        Decimal("12.50"),
    )
    assert kpi_summary(state_df).first().asDict() == six_orders.EXPECTED_SUMMARY
    daily_counts = {
        row.event_date.day: row[1:4] for row in daily_kpi(state_df).collect()
    }
    assert daily_counts == {
        1: (1, 0, 0),
        2: (2, 0, 0),
        3: (2, 0, 0),
        6: (0, 2, 0),
        10: (0, 2, 1),
    }


def test_backfill_quarantines_events_that_fail_consumer_validation(
    spark, tmp_path, out
):
    timestamp = "2024-01-01 00:00:00"
    orders = [("o1", "c1", "created", timestamp, None, None, None, "pending")]
    reviews = [("r1", "unknown", 5, None, timestamp, None)]
    exports = read_export_tables(
        spark, write_tables(tmp_path / "tables", raw_orders=orders, raw_reviews=reviews)
    )

    assert seller_report_from_exports(exports, out).isEmpty()
    rejected_df = spark.read.parquet(f"{out}/rejected_events").select(
        "event_type", "reject_reason"
    )
    assert_same_rows(
        rejected_df,
        [("ORDER_CREATED", "bad_value"), ("REVIEW_CREATED", "missing_field")],
    )
