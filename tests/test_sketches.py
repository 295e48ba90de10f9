"""Tests that approximate reports stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import pytest

from tests.support import by_hand
from tests.support.tables import read_rows
from waybill.queries import feed, orders
from waybill.reports import sketches
from waybill.sources.tables import read_feed


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, abs=max(0.05 * count, 3))


def test_delivery_percentiles_are_within_rank_error(spark, data_dir):
    days_by_seller = defaultdict(list)
    for row in read_rows(data_dir, "stored_orders"):
        if row["order_purchase_timestamp"] and row["order_delivered_customer_date"]:
            duration = (
                row["order_delivered_customer_date"] - row["order_purchase_timestamp"]
            )
            days_by_seller[row["seller_id"] or ""].append(
                duration.total_seconds() / 86400
            )

    actual = orders.approx_delivery_percentiles(spark, data_dir).collect()
    assert {row.seller_id: row.order_count for row in actual} == {
        seller: len(days) for seller, days in days_by_seller.items()
    }
    for seller_id, count, *percentiles in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert value in sorted(days_by_seller[seller_id])[min_rank - 1 : max_rank]


def test_buyers_are_deduplicated_at_every_grouping_level(spark, data_dir):
    buyers = defaultdict(list, {("*", "*"): []})
    for row in by_hand.filter_complete_events(read_rows(data_dir, "order_events")):
        if row["event_type"] == "ORDER_CREATED":
            buyer_id = by_hand.payload_value(row["payload_json"], "customer_unique_id")
            state = by_hand.payload_value(row["payload_json"], "customer_state")
            groups = product(
                (f"{row['event_time']:%Y-%m}", "*"),
                ("unknown" if state is None else state, "*"),
            )
            for group in groups if buyer_id is not None else ():
                buyers[group].append(buyer_id)

    actual = {
        row[:2]: row[2:]
        for row in feed.approx_distinct_buyers(spark, data_dir).collect()
    }
    assert actual == {
        group: (len(ids), approx_count(len(set(ids)))) for group, ids in buyers.items()
    }


def test_daily_sketches_estimate_active_orders_for_any_date_range(spark, data_dir):
    orders_by_day = defaultdict(list)
    for row in by_hand.filter_complete_events(read_rows(data_dir, "order_events")):
        orders_by_day[row["event_time"].date()].append(row["order_id"])

    def expected_count(start, end):
        return approx_count(
            len(
                {
                    order_id
                    for day, ids in orders_by_day.items()
                    if start <= day <= end
                    for order_id in ids
                }
            )
        )

    actual = {
        row[0]: row[1:] for row in feed.approx_active_orders(spark, data_dir).collect()
    }
    assert actual == {
        day: (
            len(ids),
            expected_count(day, day),
            expected_count(day - timedelta(days=29), day),
        )
        for day, ids in orders_by_day.items()
    }
    date_range = (date(2025, 3, 9), date(2025, 5, 20))
    daily_sketches = sketches.daily_order_sketches(read_feed(spark, data_dir))
    assert sketches.active_orders_between(
        daily_sketches, *date_range
    ).first().active_orders == expected_count(*date_range)


def test_noisy_keys_include_heavy_hitters_and_exclude_rare_keys(spark, data_dir):
    rows = read_rows(data_dir, "order_events")
    counts = Counter(("order", row["order_id"]) for row in rows)
    for key_type in ("seller", "product"):
        counts.update(
            (key_type, by_hand.payload_value(row["payload_json"], f"{key_type}_id"))
            for row in rows
        )
    counts = {key: count for key, count in counts.items() if key[1] is not None}

    actual = {
        row[:2]: row[2]
        for row in sketches.noisy_keys(
            read_feed(spark, data_dir).repartition(5)
        ).collect()
    }
    assert {key for key, count in counts.items() if count >= 0.01 * len(rows)} <= set(
        actual
    )
    for key, estimate in actual.items():
        assert abs(estimate - counts[key]) <= 0.005 * len(rows) <= counts[key]
