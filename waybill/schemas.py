"""Schemas of the tables that the library reads and writes."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

STRING = "string"
INTEGER = "int"
BIGINT = "bigint"
MONEY = "decimal(18,2)"
TIMESTAMP = "timestamp_ntz"
DATE = "date"

# The eight shop exports. Timestamps are read as strings because many of them are invalid.
EXPORTS: dict[str, Schema] = {
    "raw_orders": {
        "order_id": STRING,
        "customer_id": STRING,
        "order_status": STRING,
        "order_purchase_timestamp": STRING,
        "order_approved_at": STRING,
        "order_delivered_carrier_date": STRING,
        "order_delivered_customer_date": STRING,
        "order_estimated_delivery_date": STRING,
    },
    "raw_items": {
        "order_id": STRING,
        "order_item_id": INTEGER,
        "product_id": STRING,
        "seller_id": STRING,
        "shipping_limit_date": STRING,
        "price": MONEY,
        "freight_value": MONEY,
    },
    "raw_payments": {
        "order_id": STRING,
        "payment_type": STRING,
        "payment_installments": INTEGER,
        "payment_value": MONEY,
    },
    "raw_reviews": {
        "review_id": STRING,
        "order_id": STRING,
        "review_score": INTEGER,
        "review_comment_message": STRING,
        "review_creation_date": STRING,
        "review_answer_timestamp": STRING,
    },
    "raw_customers": {
        "customer_id": STRING,
        "customer_unique_id": STRING,
        "customer_city": STRING,
        "customer_state": STRING,
    },
    "raw_sellers": {"seller_id": STRING, "seller_city": STRING, "seller_state": STRING},
    "raw_products": {"product_id": STRING, "product_category_name": STRING},
    "raw_translations": {
        "product_category_name": STRING,
        "product_category_name_english": STRING,
    },
}

# An event can only be applied if these four fields are present.
ENVELOPE: Schema = {
    "event_id": STRING,
    "event_time": TIMESTAMP,
    "event_type": STRING,
    "order_id": STRING,
}

EVENT: Schema = {**ENVELOPE, "payload_json": STRING}

# One row per event arrival; arrival_seq is unique and increases in arrival order.
EVENT_FEED: Schema = {"arrival_seq": BIGINT, **EVENT, "consumed_at": TIMESTAMP}

# One row per queued message; message_seq is unique and increases in queue order.
MESSAGE: Schema = {"message_seq": BIGINT, "received_at": TIMESTAMP, "body": STRING}

ORDER_STATE: Schema = {
    "order_id": STRING,
    "customer_id": STRING,
    "seller_id": STRING,
    "product_id": STRING,
    "status": STRING,
    "order_purchase_timestamp": TIMESTAMP,
    "order_approved_at": TIMESTAMP,
    "shipping_limit_date": TIMESTAMP,
    "order_delivered_carrier_date": TIMESTAMP,
    "order_delivered_customer_date": TIMESTAMP,
    "order_estimated_delivery_date": TIMESTAMP,
    "payment_type": STRING,
    "payment_value": MONEY,
    "total_price": MONEY,
    "total_freight": MONEY,
    "review_score": INTEGER,
    "last_event_time": TIMESTAMP,
}

STORED_ORDER: Schema = {**ORDER_STATE, "updated_at": TIMESTAMP}

LIVE_ORDER: Schema = {**STORED_ORDER, "customer_state": STRING}

TRACKING_REQUEST: Schema = {
    "request_id": BIGINT,
    "requested_at": TIMESTAMP,
    "order_id": STRING,
}

# Payload keys common to all lifecycle events, with the types they are parsed as.
ORDER_PAYLOAD: Schema = {
    "order_id": STRING,
    "customer_id": STRING,
    "customer_unique_id": STRING,
    "seller_id": STRING,
    "product_id": STRING,
    "customer_city": STRING,
    "customer_state": STRING,
    "seller_city": STRING,
    "seller_state": STRING,
    "product_category": STRING,
    "original_order_id": STRING,
    "original_customer_id": STRING,
    "original_seller_id": STRING,
    "original_product_id": STRING,
    "original_order_status": STRING,
    "estimated_delivery_date": TIMESTAMP,
    "total_price": MONEY,
    "total_freight": MONEY,
    "item_count": INTEGER,
}

PAYMENT_PAYLOAD: Schema = {
    "payment_type": STRING,
    "payment_value": MONEY,
    "payment_installments": INTEGER,
}

REVIEW_PAYLOAD: Schema = {"review_id": STRING, "original_review_id": STRING}

PAYLOAD: Schema = {
    **ORDER_PAYLOAD,
    **PAYMENT_PAYLOAD,
    "terminal_status": STRING,
    **REVIEW_PAYLOAD,
    "review_score": INTEGER,
}

TABLES: dict[str, Schema] = {
    **EXPORTS,
    "stored_orders": STORED_ORDER,
    "order_events": EVENT_FEED,
    "order_messages": MESSAGE,
    "tracking_requests": TRACKING_REQUEST,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
