"""Derive events from orders and reviews, and validate, sort and deduplicate them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill import vocabulary as v
from waybill.functions.delivery import APPROVAL, CARRIER, DEADLINE, DELIVERY, PURCHASE
from waybill.functions.json_text import json_object
from waybill.functions.text import empty_text_as_null
from waybill.functions.times import parse_time
from waybill.operators.ids import ID_DOMAINS, IdMaps, with_readable_ids
from waybill.operators.ordering import NumberedRows, number_rows_in_groups, row_hash
from waybill.schemas import (
    ENVELOPE,
    ORDER_PAYLOAD,
    PAYLOAD,
    PAYMENT_PAYLOAD,
    REVIEW_PAYLOAD,
)

# Maps each event type to the SQL expression for its timestamp in the source row.
ORDER_EVENT_TIMES = {
    v.ORDER_CREATED: PURCHASE,
    v.PAYMENT_APPROVED: APPROVAL,
    v.SHIPPED_TO_CARRIER: CARRIER,
    v.DELIVERED_TO_CUSTOMER: DELIVERY,
    v.ORDER_TERMINATED: f"if(order_status IN {v.TERMINAL_SHOP_STATUSES}, {PURCHASE}, NULL)",
}
ITEM_EVENT_TIMES = {v.SELLER_SHIPPING_DEADLINE_SET: DEADLINE}
REVIEW_EVENT_TIMES = {
    v.REVIEW_CREATED: "review_creation_date",
    v.REVIEW_ANSWERED: "review_answer_timestamp",
}

# Payload keys for event types that don't use the default order payload.
_SPECIAL_PAYLOADS = {
    v.PAYMENT_APPROVED: [*ORDER_PAYLOAD, *PAYMENT_PAYLOAD],
    v.ORDER_TERMINATED: [*ORDER_PAYLOAD, "terminal_status"],
    v.REVIEW_CREATED: [*REVIEW_PAYLOAD, "review_score"],
    v.REVIEW_ANSWERED: [*REVIEW_PAYLOAD],
}

LOG_SORT_COLUMNS = ("event_time", "event_type", "order_id")
# Break ties on order, time and type by earliest estimate; the other columns keep reruns deterministic.
TIE_BREAKER_COLUMNS = (
    "estimated_delivery_date",
    "customer_id",
    "review_id",
    "review_score",
)


def unpivot_times(df: DataFrame, time_exprs: Mapping[str, str]) -> DataFrame:
    """Unpivot non-null timestamps into ``event_type`` and ``event_time`` rows in a single scan."""
    stack_args = ", ".join(
        f"'{event_type}', {time_expr}" for event_type, time_expr in time_exprs.items()
    )
    unpivoted = df.selectExpr(
        "*", f"stack({len(time_exprs)}, {stack_args}) AS (event_type, event_time)"
    )
    return unpivoted.where("event_time IS NOT NULL")


def _null_unless_event_type(event_type: str, column: str) -> Column:
    return F.expr(f"if(event_type = '{event_type}', {column}, NULL) AS {column}")


def lifecycle_events(enriched_orders: DataFrame) -> DataFrame:
    """Return one event per milestone reached, plus a termination event at purchase time for terminated orders."""
    orders = enriched_orders.selectExpr("*", "original_order_status AS order_status")
    return unpivot_times(orders, ORDER_EVENT_TIMES | ITEM_EVENT_TIMES).select(
        "event_time",
        "event_type",
        *ORDER_PAYLOAD,
        *(_null_unless_event_type(v.PAYMENT_APPROVED, key) for key in PAYMENT_PAYLOAD),
        _null_unless_event_type(v.ORDER_TERMINATED, "order_status").alias(
            "terminal_status"
        ),
    )


def review_events(reviews: DataFrame, id_maps: IdMaps) -> DataFrame:
    """Return created and answered events for each review. Reviews of unknown orders get a null ``order_id``."""
    parsed = empty_text_as_null(reviews).withColumns(
        {name: parse_time(name) for name in REVIEW_EVENT_TIMES.values()}
    )
    events = unpivot_times(
        with_readable_ids(parsed, id_maps, "review_id", "order_id"), REVIEW_EVENT_TIMES
    )
    return events.select(
        *LOG_SORT_COLUMNS,
        "original_order_id",
        *REVIEW_PAYLOAD,
        _null_unless_event_type(v.REVIEW_CREATED, "review_score"),
    )


def derive_events(
    enriched_orders: DataFrame, reviews: DataFrame, id_maps: IdMaps
) -> DataFrame:
    """Return all order and review events, unsorted, with duplicates and without event ids.

    Payload values stay as columns, so batch jobs can use them without serializing or parsing JSON.
    """
    order_events = lifecycle_events(enriched_orders)
    return order_events.unionByName(
        review_events(reviews, id_maps), allowMissingColumns=True
    )


def with_payload_json(events: DataFrame) -> DataFrame:
    """Add ``payload_json`` to derived events, with exactly the keys defined for each event type."""
    payload = json_object(ORDER_PAYLOAD)
    for event_type, keys in _SPECIAL_PAYLOADS.items():
        payload = F.when(
            F.expr(f"event_type = '{event_type}'"), json_object(keys)
        ).otherwise(payload)
    return events.withColumn("payload_json", payload)


def log_sort_order(*tie_breakers: str) -> list[Column]:
    """Return the event log sort order: time, type and order id, with nulls last."""
    return [F.asc_nulls_last(name) for name in (*LOG_SORT_COLUMNS, *tie_breakers)]


def to_event_log(events: DataFrame, earlier_ties: str = "0") -> NumberedRows:
    """Sort derived events into a log and add ``event_id`` and ``payload_json``.

    Each id is a hash of the natural key (source order id, event type and event time) followed by a
    sequence number within that key, offset by ``earlier_ties``. Ids are therefore independent of other
    orders, and tied events sort by id as they do in a backfill. The input is scanned more than once.
    """
    non_id_payload = events.select(*(key for key in PAYLOAD if key not in ID_DOMAINS))
    keyed_events = events.withColumns(
        {"is_orphan": F.isnull("order_id"), "digest": row_hash(non_id_payload)}
    )
    group_keys = [
        "event_time",
        "event_type",
        "is_orphan",
        "order_id",
        "original_order_id",
    ]
    numbered_events = number_rows_in_groups(
        keyed_events, group_keys, [*TIE_BREAKER_COLUMNS, "digest"], "tie"
    )
    natural_key_hash = F.md5(
        json_object(["original_order_id", "event_type", "event_time"])
    )
    event_id = F.concat(
        natural_key_hash, F.expr(f"'-' || lpad(tie + {earlier_ties}, 12, '0')")
    )
    event_log = numbered_events.select(*events.columns, event_id.alias("event_id"))
    return NumberedRows(with_payload_json(event_log), numbered_events.count())


def is_complete() -> Column:
    """Return a predicate that checks the required fields (event id, time, type and order id) are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in ENVELOPE))


def complete_events(events: DataFrame) -> DataFrame:
    """Return events that have all required fields."""
    return events.where(is_complete())


def incomplete_events(events: DataFrame) -> DataFrame:
    """Return events that lack a required field, with a ``reject_reason`` naming the first one missing."""
    when_clauses = " ".join(
        f"WHEN {name} IS NULL THEN 'missing_{name}'" for name in ENVELOPE
    )
    return events.where(~is_complete()).withColumn(
        "reject_reason", F.expr(f"CASE {when_clauses} END")
    )


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the given columns from the earliest arrival.

    Uses an aggregate rather than a window so that duplicates are combined before the shuffle.
    """
    first_arrival = F.expr(
        f"min_by(struct({', '.join(columns)}), arrival_seq) AS first_copy"
    )
    return (
        events.groupBy("event_id").agg(first_arrival).select("event_id", "first_copy.*")
    )
