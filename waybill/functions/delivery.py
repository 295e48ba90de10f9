"""Business definitions shared across reports: status, lateness and delivery time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.times import calendar_days
from waybill.vocabulary import OTHER_EVENT_STATUS, STATUS_BY_EVENT_TYPE

# Milestone columns in the order state table.
PURCHASE = "order_purchase_timestamp"
APPROVAL = "order_approved_at"
DEADLINE = "shipping_limit_date"
CARRIER = "order_delivered_carrier_date"
DELIVERY = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"


def lifecycle_status(event_type_col: str = "event_type") -> Column:
    """Map a lifecycle event type to its order status, or null for reviews and unknown types."""
    cases = " ".join(
        f"WHEN '{event_type}' THEN '{status}'"
        for event_type, status in STATUS_BY_EVENT_TYPE.items()
    )
    return F.expr(f"CASE {event_type_col} {cases} END")


def display_status(event_type_col: str = "event_type") -> Column:
    """Map any event type to the status shown in order state, defaulting to ``OTHER_EVENT_STATUS``."""
    return F.coalesce(lifecycle_status(event_type_col), F.lit(OTHER_EVENT_STATUS))


def event_time_if_sql(event_type: str) -> str:
    """Return the SQL for :func:`event_time_if`, for use in a larger expression."""
    return f"if(event_type = '{event_type}', event_time, NULL)"


def event_time_if(event_type: str) -> Column:
    """Return ``event_time`` if the event has the given type, otherwise null."""
    return F.expr(event_time_if_sql(event_type))


def is_late() -> Column:
    """Return whether delivery is strictly after the estimate; false rather than null if either is missing.

    Compares full timestamps, so a noon delivery on the estimated date is late against a midnight estimate.
    """
    return F.expr(f"coalesce({DELIVERY} > {ESTIMATE}, false)")


def is_terminated() -> Column:
    """Return whether the order status is TERMINATED; false rather than null if the status is missing."""
    return F.expr("status <=> 'TERMINATED'")


def delivery_days() -> Column:
    """Return the calendar days from purchase to delivery, negative if the dates are out of order."""
    return calendar_days(PURCHASE, DELIVERY)


def seller_key() -> Column:
    """Coalesce ``seller_id`` to an empty string so that orders without a seller form one group."""
    return F.expr("coalesce(seller_id, '') AS seller_id")


def valid_review_score() -> Column:
    """Return ``review_score`` if it is between 1 and 5, otherwise null."""
    return F.expr("if(review_score BETWEEN 1 AND 5, review_score, NULL)")


def money_sum(amount: str) -> Column:
    """Sum a monetary amount as an exact decimal, treating nulls as zero."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS decimal(18,2))")
