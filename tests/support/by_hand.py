"""Row-by-row Python reference implementation of message parsing and order state updates."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from waybill.schemas import (
    ENVELOPE,
    INTEGER,
    MONEY,
    ORDER_STATE,
    PAYLOAD,
    STRING,
    TIMESTAMP,
)
from waybill.vocabulary import STATUS_BY_EVENT_TYPE

_MILESTONES = {
    "PAYMENT_APPROVED": "order_approved_at",
    "SELLER_SHIPPING_DEADLINE_SET": "shipping_limit_date",
    "SHIPPED_TO_CARRIER": "order_delivered_carrier_date",
    "DELIVERED_TO_CUSTOMER": "order_delivered_customer_date",
}
_WRITE_ONCE_FIELDS = (
    "customer_id",
    "seller_id",
    "product_id",
    "total_price",
    "total_freight",
)
_OVERWRITTEN_FIELDS_BY_EVENT_TYPE = {
    "PAYMENT_APPROVED": ("payment_type", "payment_value"),
    "REVIEW_CREATED": ("review_score",),
}


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(
            text, parse_float=Decimal, parse_constant=lambda name: {"NaN": None}[name]
        )
    except (TypeError, ValueError, KeyError):
        return None
    return value if isinstance(value, dict) else None


def parse_timestamp(text) -> datetime | None:
    try:
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        return None
    return timestamp if str(timestamp) == text else None


def payload_value(payload_json: str | None, key: str):
    value = (parse_json_object(payload_json) or {}).get(key)
    is_valid_number = type(value) in (int, Decimal) and abs(value) < (
        10**16 if PAYLOAD[key] == MONEY else 2**31
    )
    return {
        STRING: lambda: value if isinstance(value, str) else None,
        TIMESTAMP: lambda: parse_timestamp(value),
        MONEY: lambda: (
            Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if is_valid_number
            else None
        ),
        INTEGER: lambda: int(value) if is_valid_number and value % 1 == 0 else None,
    }[PAYLOAD[key]]()


def filter_complete_events(feed: list[dict]) -> list[dict]:
    """Return the rows whose four envelope fields are all non-null, in arrival order."""
    rows = (row for row in feed if all(row[name] is not None for name in ENVELOPE))
    return sorted(rows, key=lambda row: row["arrival_seq"])


def parse_valid_events(messages: list[dict]) -> list[dict]:
    """Parse messages and their payloads, returning the events valid for a timeline in queue order."""
    events = []
    for message in sorted(messages, key=lambda row: row["message_seq"]):
        body = parse_json_object(message["body"]) or {}
        raw_payload = body.get("payload_json")
        payload = (
            parse_json_object(raw_payload)
            if isinstance(raw_payload, str)
            else {} if raw_payload is None else raw_payload
        )
        event = {
            **{name: body.get(name) for name in ENVELOPE},
            "event_time": parse_timestamp(body.get("event_time")),
        }
        if None not in event.values() and isinstance(payload, dict):
            events.append({**event, "payload": payload})
    return events


def apply_events(events: list[dict], stored_orders: list[dict] = ()) -> list[tuple]:
    """Apply the events in input order and return the resulting state of each order."""
    orders = {
        row["order_id"]: {name: row[name] for name in ORDER_STATE}
        for row in stored_orders
    }
    for event in events:
        event_type, event_time, payload = (
            event["event_type"],
            event["event_time"],
            event["payload_json"],
        )
        initial_state = {
            "order_id": event["order_id"],
            "order_purchase_timestamp": (
                event_time if event_type == "ORDER_CREATED" else None
            ),
        }
        order = orders.setdefault(
            event["order_id"], dict.fromkeys(ORDER_STATE) | initial_state
        )
        write_once_values = {
            key: payload_value(payload, key) for key in _WRITE_ONCE_FIELDS
        }
        write_once_values["order_estimated_delivery_date"] = payload_value(
            payload, "estimated_delivery_date"
        )
        order |= {
            column: value
            for column, value in write_once_values.items()
            if order[column] is None
        }
        order |= {
            key: payload_value(payload, key)
            for key in _OVERWRITTEN_FIELDS_BY_EVENT_TYPE.get(event_type, ())
        }
        order |= {
            "status": STATUS_BY_EVENT_TYPE.get(event_type, "EVENT_RECEIVED"),
            "last_event_time": event_time,
        }
        if event_type in _MILESTONES:
            order[_MILESTONES[event_type]] = event_time
    return [tuple(order.values()) for order in orders.values()]
