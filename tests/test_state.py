"""Tests that aggregating, merging and rebuilding order state match applying events sequentially."""

import pytest

from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.tables import make_event, march_timestamp, read_rows
from waybill.operators.state import BY_EVENT_TIME, fold_feed
from waybill.plans.order_state import OrderStateTable, rebuild_state
from waybill.schemas import EVENT_FEED
from waybill.sources.tables import read_feed


@pytest.fixture
def events(awkward_dir):
    return by_hand.filter_complete_events(read_rows(awkward_dir, "order_events"))


def test_fold_feed_does_not_depend_on_partitioning(spark, awkward_dir, events):
    assert_same_rows(
        fold_feed(read_feed(spark, awkward_dir).repartition(7)),
        by_hand.apply_events(events),
    )


def test_status_uses_arrival_order_unless_overridden(frame):
    feed = frame(
        EVENT_FEED,
        [
            make_event(1, "DELIVERED_TO_CUSTOMER", march_timestamp(5)),
            make_event(2, "REVIEW_CREATED", march_timestamp(6)),
            make_event(3, "SHIPPED_TO_CARRIER", march_timestamp(3)),
            make_event(4, "REVIEW_CREATED", march_timestamp(6), "ORD-2"),
        ],
    )

    def collect_statuses(**options):
        return [
            status
            for _, status in sorted(fold_feed(feed, ["status"], **options).collect())
        ]

    assert collect_statuses() == ["SHIPPED", "EVENT_RECEIVED"]
    assert collect_statuses(position=BY_EVENT_TIME) == [
        "EVENT_RECEIVED",
        "EVENT_RECEIVED",
    ]
    assert collect_statuses(position=BY_EVENT_TIME, keep_status=True) == [
        "DELIVERED",
        "EVENT_RECEIVED",
    ]
