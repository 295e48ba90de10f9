"""Queries for the dashboard pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.delivery import delivery_days, display_status
from waybill.functions.text import display_label, is_not_blank, strip_whitespace
from waybill.functions.times import elapsed_hours
from waybill.operators import kpis
from waybill.operators.events import complete_events
from waybill.operators.joins import skew_join
from waybill.operators.ordering import (
    OrderedGroups,
    validate_limit,
    preceding_max,
    number_rows,
    top,
)
from waybill.operators.state import STATE_COLUMNS
from waybill.operators.timelines import timeline_entries
from waybill.schemas import EVENT
from waybill.scratch import scratch_table


def newest_events(feed: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest events ranked by event time. A limit of 0 ranks the entire feed."""
    sort_order = [F.desc_nulls_last("event_time"), "arrival_seq"]
    if limit == 0:
        ranked = number_rows(feed, sort_order, "feed_rank").rows
    else:
        ranked = top(feed, sort_order, limit, "feed_rank")
    return ranked.select("arrival_seq", "feed_rank", *EVENT, "consumed_at")


def recent_orders(orders: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most recently active orders, ranked by last event time."""
    display_columns = (
        "customer_id",
        "seller_id",
        "status",
        "last_event_time",
        "payment_value",
        "review_score",
    )
    ranked = top(
        orders, [F.desc_nulls_last("last_event_time"), "order_id"], limit, "recent_rank"
    )
    return ranked.select("order_id", "recent_rank", *display_columns)


def latest_days(orders: DataFrame, limit: int = 30) -> DataFrame:
    """Return daily counts for the most recent days with a purchase or delivery."""
    validate_limit(limit)
    return (
        kpis.daily_kpi(orders)
        .drop("avg_delivery_days")
        .orderBy(F.desc("event_date"))
        .limit(limit)
    )


def top_late_sellers(orders: DataFrame, limit: int = 20) -> DataFrame:
    """Return the sellers with the most late deliveries, with mean delivery days rounded to one decimal for display."""
    # Average as decimal so that halfway values round correctly; floating-point error could round them the wrong way.
    exact_mean = F.avg(delivery_days().cast("decimal(24,12)")).alias("exact_mean")
    rounded_mean = F.expr("CAST(coalesce(exact_mean, 0) AS decimal(18,1))")
    sellers = kpis.seller_deliveries(orders, exact_mean).withColumn(
        "avg_delivery_days", rounded_mean
    )
    return kpis.seller_leaderboard(sellers.drop("exact_mean"), limit)


def find_order(orders: DataFrame, raw_order_id: str) -> DataFrame:
    """Return the rows matching a user-entered order ID. The predicate is pushed down to the file scan."""
    return orders.where(F.col("order_id") == raw_order_id.strip())


def _clean_requests(requests: DataFrame) -> DataFrame:
    return requests.where(is_not_blank("order_id")).withColumn(
        "order_id", strip_whitespace("order_id")
    )


def requested_orders(requests: DataFrame) -> DataFrame:
    """Return each distinct requested ``order_id``, with surrounding whitespace trimmed."""
    return _clean_requests(requests).select("order_id").distinct()


def lookup_requested_orders(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join non-blank requests to order state, setting ``found`` to false for unmatched requests."""
    joined = skew_join(
        _clean_requests(requests),
        orders.selectExpr("*", "true AS found"),
        "order_id",
        "left",
    )
    return joined.selectExpr(
        "request_id", "order_id", "found IS NOT NULL AS found", *STATE_COLUMNS
    )


def tracking_pages(
    requests: DataFrame, orders: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return each requested order's stored status and full timeline. Entry 0 marks an order with no events."""
    matched_orders = orders.join(
        requests.select(strip_whitespace("order_id").alias("order_id")).distinct(),
        "order_id",
        "semi",
    )
    tracked_orders = scratch_table(
        matched_orders.select("order_id", "status", "last_event_time")
    )
    events = feed.select(
        "order_id", "arrival_seq", "event_id", "event_time", "event_type"
    )
    entries = timeline_entries(
        skew_join(events, tracked_orders, "order_id"), "arrival_seq"
    )
    orders_without_events = tracked_orders.join(
        entries.select("order_id").distinct(), "order_id", "anti"
    )
    return entries.unionByName(
        orders_without_events.selectExpr("*", "0L AS entry_number"),
        allowMissingColumns=True,
    ).select(
        "order_id",
        "entry_number",
        display_label("status").alias("status_label"),
        "last_event_time",
        "event_id",
        "event_time",
        display_label("event_type").alias("event_label"),
    )


def status_at_request(
    requests: DataFrame, orders: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the order status as of each non-blank request, and the hours since its last update.

    ``orders`` is the state snapshot from before the feed began. The as-of join unions and sorts updates
    and requests, so an order with many of both produces the sum of their row counts, not the product.
    """
    initial_state = orders.selectExpr("order_id", "status", "updated_at")
    events = complete_events(feed).withColumn("status", display_status())
    updates = events.selectExpr(
        "order_id",
        "status",
        "consumed_at AS updated_at",
        "consumed_at AS time",
        "arrival_seq",
    )
    valid_requests = _clean_requests(requests).withColumnRenamed("requested_at", "time")
    combined = updates.unionByName(initial_state, allowMissingColumns=True).unionByName(
        valid_requests, allowMissingColumns=True
    )
    timelines = OrderedGroups.of(
        combined, ["order_id"], ["time", "request_id", "arrival_seq"]
    )
    latest_update = preceding_max(
        "if(request_id IS NULL, struct(arrival_seq, status, updated_at), NULL)"
    )
    request_statuses = (
        timelines.with_columns(shown=latest_update)
        .rows()
        .where("request_id IS NOT NULL")
    )
    return request_statuses.select(
        "request_id",
        "order_id",
        F.expr("shown IS NOT NULL AS found"),
        "shown.status",
        elapsed_hours("shown.updated_at", "time").alias("hours_since_update"),
    )
