"""Aggregate events into one current-state row per order.

Every order state column is a first or last value. Each event is converted to a *patch*, a partial
state row with only the fields that event provides, and a single aggregation merges an order's patches
by ``position``. The merge is associative, so Spark can partially aggregate hot keys in each task, the
result is independent of partition and micro-batch boundaries, and a stored row or a previously merged
result can be treated as another patch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill import vocabulary as v
from waybill.functions.delivery import (
    APPROVAL,
    CARRIER,
    DEADLINE,
    DELIVERY,
    ESTIMATE,
    PURCHASE,
    display_status,
    event_time_if_sql,
)
from waybill.functions.payload import with_payload_values
from waybill.operators.events import complete_events
from waybill.schemas import ORDER_STATE, PAYLOAD

STATE_COLUMNS = tuple(name for name in ORDER_STATE if name != "order_id")
# Streaming jobs also track the customer's state for the region table.
LIVE_COLUMNS = (*STATE_COLUMNS, "customer_state")
DELIVERY_COLUMNS = (PURCHASE, DELIVERY, ESTIMATE)

# SQL expressions for ordering the events in a feed.
BY_ARRIVAL = "arrival_seq"
BY_EVENT_TIME = "struct(event_time, event_type, arrival_seq)"

_MIN_ARRIVAL_SEQ = -(2**63)


@dataclass(frozen=True)
class _MergeRule:
    """Merge rule for a column: take ``value`` from the first or last patch matching the ``counts`` predicate."""

    value: str
    pick: str
    counts: str = "{column} IS NOT NULL"


# Payments and reviews overwrite earlier values even with nulls, so each patch flags whether it contains one.
PATCH_FLAGS = {"has_payment": v.PAYMENT_APPROVED, "has_review": v.REVIEW_CREATED}

_RULES = {
    "customer_id": _MergeRule("customer_id", "min_by"),
    "seller_id": _MergeRule("seller_id", "min_by"),
    "product_id": _MergeRule("product_id", "min_by"),
    "customer_state": _MergeRule("customer_state", "min_by"),
    "seller_state": _MergeRule("seller_state", "min_by"),
    "total_price": _MergeRule("total_price", "min_by"),
    "total_freight": _MergeRule("total_freight", "min_by"),
    ESTIMATE: _MergeRule("estimated_delivery_date", "min_by"),
    # Only an order's first event can set its purchase time; a later creation event can't fill it in.
    PURCHASE: _MergeRule(event_time_if_sql(v.ORDER_CREATED), "min_by", "true"),
    APPROVAL: _MergeRule(event_time_if_sql(v.PAYMENT_APPROVED), "max_by"),
    DEADLINE: _MergeRule(event_time_if_sql(v.SELLER_SHIPPING_DEADLINE_SET), "max_by"),
    CARRIER: _MergeRule(event_time_if_sql(v.SHIPPED_TO_CARRIER), "max_by"),
    DELIVERY: _MergeRule(event_time_if_sql(v.DELIVERED_TO_CUSTOMER), "max_by"),
    "payment_type": _MergeRule("payment_type", "max_by", "has_payment"),
    "payment_value": _MergeRule("payment_value", "max_by", "has_payment"),
    "review_score": _MergeRule("review_score", "max_by", "has_review"),
    "status": _MergeRule("status", "max_by"),
    "last_event_time": _MergeRule("event_time", "max_by"),
}


def payload_keys(columns: Sequence[str] = STATE_COLUMNS) -> list[str]:
    """Return the payload keys needed to compute the given state columns."""
    return [
        _RULES[column].value for column in columns if _RULES[column].value in PAYLOAD
    ]


def to_patches(
    events: DataFrame, position: str, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Add order state patch columns to events whose payload is already flattened into columns."""
    patch_exprs = {column: _RULES[column].value for column in columns}
    patch_exprs |= {
        flag: f"event_type = '{event_type}'" for flag, event_type in PATCH_FLAGS.items()
    }
    patch_exprs["position"] = position
    derived_columns = {
        name: F.expr(expr) for name, expr in patch_exprs.items() if expr != name
    }
    return events.withColumns({**derived_columns, "status": display_status()})


def patch_aggregates(
    columns: Sequence[str] = STATE_COLUMNS, keep_status: bool = False
) -> list[Column]:
    """Return the aggregate expressions that merge patches into the given state columns.

    By default the last event sets the status, so a review changes DELIVERED to EVENT_RECEIVED. With
    ``keep_status``, lifecycle events take precedence over events that have no status of their own.
    """

    def build_aggregate(column: str) -> Column:
        rule = _RULES[column]
        position = "position"
        if keep_status and column == "status":
            position = f"struct(status != '{v.OTHER_EVENT_STATUS}', position)"
        condition = rule.counts.format(column=column)
        return F.expr(
            f"{rule.pick}({column}, if({condition}, {position}, NULL)) AS {column}"
        )

    return [build_aggregate(column) for column in columns]


def fold_events(
    events: DataFrame,
    position: str,
    columns: Sequence[str] = STATE_COLUMNS,
    keep_status: bool = False,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Aggregate batch or streaming events with flattened payloads into order state.

    If ``stored`` state is given, its rows are ordered before all events and ``position`` must be numeric.
    """
    patches = to_patches(events, position, columns).select(
        "order_id", *columns, *PATCH_FLAGS, "position"
    )
    if stored is not None:
        patch_exprs = [
            *(f"true AS {flag}" for flag in PATCH_FLAGS),
            f"{_MIN_ARRIVAL_SEQ} AS position",
        ]
        stored_columns = (column for column in columns if column in ORDER_STATE)
        patches = patches.unionByName(
            stored.selectExpr("order_id", *stored_columns, *patch_exprs),
            allowMissingColumns=True,
        )
    return patches.groupBy("order_id").agg(*patch_aggregates(columns, keep_status))


def fold_feed(
    feed: DataFrame,
    columns: Sequence[str] = STATE_COLUMNS,
    position: str = BY_ARRIVAL,
    keep_status: bool = False,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Aggregate a feed's complete events into order state, parsing only the required payload keys."""
    events = with_payload_values(complete_events(feed), *payload_keys(columns))
    return fold_events(events, position, columns, keep_status, stored)


def compute_updated_orders(
    stored: DataFrame, feed: DataFrame, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Apply the feed to the stored state and return the updated row for each affected order."""
    events = with_payload_values(complete_events(feed), *payload_keys(columns))
    affected_order_ids = complete_events(feed).select("order_id").distinct()
    return fold_events(
        events,
        BY_ARRIVAL,
        columns,
        stored=stored.join(affected_order_ids, "order_id", "semi"),
    )
