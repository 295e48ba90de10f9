"""Regional delivery reports. These read the event feed because stored order state has no location columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.delivery import delivery_days
from waybill.operators.kpis import (
    filter_delivered,
    delivery_measures,
    region_deliveries,
)
from waybill.operators.state import DELIVERY_COLUMNS, fold_feed
from waybill.operators.totals import cube_totals


def region_delay(feed: DataFrame) -> DataFrame:
    """Compute deliveries, late deliveries and mean delivery time in calendar days by customer state."""
    return region_deliveries(fold_feed(feed, [*DELIVERY_COLUMNS, "customer_state"]))


def route_delay(feed: DataFrame) -> DataFrame:
    """Compute delivery metrics by route (seller state to customer state), by origin, by destination and overall."""
    route_keys = ["seller_state", "customer_state"]
    orders = filter_delivered(fold_feed(feed, [*DELIVERY_COLUMNS, *route_keys])).fillna(
        "unknown", route_keys
    )
    routes = orders.groupBy(*route_keys).agg(
        *delivery_measures(),
        F.sum(delivery_days()).alias("days"),
        F.count(delivery_days()).alias("timed"),
    )
    totals = cube_totals(
        routes,
        route_keys,
        F.expr(
            "element_at(array('route', 'origin', 'destination', 'all'), int(grouping_id()) + 1) AS route_level"
        ),
        F.expr("coalesce(sum(delivered_orders), 0) AS delivered_orders"),
        F.expr("coalesce(sum(late_deliveries), 0) AS late_deliveries"),
        F.expr("try_divide(sum(days), sum(timed)) AS avg_delivery_days"),
    )
    return totals.select(
        "route_level",
        *route_keys,
        "delivered_orders",
        "late_deliveries",
        "avg_delivery_days",
    )
