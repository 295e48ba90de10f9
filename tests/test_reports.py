"""Tests for reports on small datasets with manually computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import make_event, march_timestamp, write_tables
from waybill.reports.customers import customer_cohorts, repurchase_after_delivery
from waybill.reports.dashboard import status_at_request
from waybill.reports.fulfilment import stage_durations
from waybill.reports.order_lines import category_scorecard
from waybill.schemas import EVENT_FEED, STORED_ORDER, TRACKING_REQUEST
from waybill.sources.exports import read_export_tables

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)


@pytest.fixture
def shop(spark, tmp_path):
    """Return exports where customer p orders on 1 Jan (delivered late), 21 Jan and 1 Mar; q on 5 Jan; r on 2 Mar."""

    def make_order(index, purchase, delivery=None, estimate=None):
        purchase, delivery, estimate = (
            day and f"2024-{day} 00:00:00" for day in (purchase, delivery, estimate)
        )
        return (
            f"o{index}",
            f"c{index}",
            "delivered",
            purchase,
            None,
            None,
            delivery,
            estimate,
        )

    def make_item(order_id, product_id, price):
        return {"order_id": order_id, "product_id": product_id, "price": Decimal(price)}

    tables = {
        "raw_orders": [
            *[make_order(1, "01-01", "01-11", "01-10")] * 2,
            make_order(2, "01-21", "01-31", "02-10"),
            make_order(3, "03-01"),
            make_order(4, "01-05", "01-09", "01-09"),
            make_order(5, "03-02"),
        ],
        "raw_customers": [
            (f"c{index}", unique_id) for index, unique_id in enumerate("pppqr", 1)
        ],
        "raw_items": [
            make_item("o1", "ball", 10),
            make_item("o1", "ball", 5),
            make_item("o3", "ball", 1),
            make_item("o4", "odd", 7),
        ],
        "raw_products": [("ball", "bola"), ("ball", "bola"), ("odd", "outro")],
        "raw_translations": [("bola", "toys")],
        "raw_reviews": [
            ("r1", "o1", 1),
            ("r2", "o1", 2),
            ("r3", "o3", 5),
            ("r4", "o4", 10),
        ],
    }
    return read_export_tables(spark, write_tables(tmp_path / "shop", **tables))


def test_cohorts_count_customers_and_orders_by_months_since_first_purchase(shop):
    assert_same_rows(
        customer_cohorts(shop),
        [(JANUARY, 0, 2, 3, 1.0), (JANUARY, 2, 1, 1, 0.5), (MARCH, 0, 1, 1, 1.0)],
    )


def test_repurchase_interval_is_measured_from_each_delivery(shop):
    assert_same_rows(
        repurchase_after_delivery(shop),
        [(JANUARY, 1, 1, 1, 10.0), (JANUARY, 0, 2, 1, 30.0)],
    )


def test_scorecard_averages_valid_review_scores_per_order_first(shop):
    expected = [
        ("toys", 3, Decimal(16), 2, 1, 1, 3.25),
        ("unknown", 1, Decimal(7), 1, 1, 0, None),
    ]
    assert_same_rows(category_scorecard(shop), expected)


def test_stage_percentiles_use_nearest_rank_and_exclude_negative_durations(frame):
    start = datetime(2024, 1, 9)
    orders = [
        {
            "order_purchase_timestamp": start,
            "order_approved_at": start + timedelta(seconds=seconds),
        }
        for seconds in (-5, 0, 10, 10, 10, 20, 30, 40, 50, 60, 770)
    ]
    assert_same_rows(
        stage_durations(frame(STORED_ORDER, orders)),
        [(JANUARY, "approval", 10, 100.0, 20, 60, 770)],
    )


def test_status_reflects_events_consumed_as_of_request_time(frame):
    orders_df = frame(
        STORED_ORDER,
        [{"order_id": "ORD-1", "status": "CREATED", "updated_at": march_timestamp(1)}],
    )
    feed_df = frame(
        EVENT_FEED,
        [
            make_event(1, "SHIPPED_TO_CARRIER", march_timestamp(2))
            | {"consumed_at": march_timestamp(3)}
        ],
    )
    requests = [
        (1, march_timestamp(2, 12), "ORD-1"),
        (2, march_timestamp(3), " ORD-1 "),
        (3, march_timestamp(4), "ord-1"),
        (4, march_timestamp(4), " "),
    ]

    assert_same_rows(
        status_at_request(frame(TRACKING_REQUEST, requests), orders_df, feed_df),
        [
            (1, "ORD-1", True, "CREATED", 36.0),
            (2, "ORD-1", True, "SHIPPED", 0.0),
            (3, "ord-1", False, None, None),
        ],
    )
