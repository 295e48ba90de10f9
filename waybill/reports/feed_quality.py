"""Data quality checks for the event feed: duplicates, ignored attribute changes, and payload profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.json_text import explode_json_keys
from waybill.functions.payload import with_payload_values
from waybill.operators.events import complete_events
from waybill.schemas import STRING
from waybill.scratch import scratch_table

_FIRST_VALUE_ATTRIBUTES = ["seller_id", "product_id", "estimated_delivery_date"]


def find_duplicate_events(feed: DataFrame) -> DataFrame:
    """Return duplicated event IDs. More than one variant means the duplicates have conflicting content."""
    # Compare hashes to avoid shuffling full payloads.
    content_columns = [
        "event_time",
        "event_type",
        "order_id",
        F.expr("unhex(sha2(payload_json, 256))"),
    ]
    agg_specs = {
        "first_arrival_seq": (F.min, "arrival_seq"),
        "last_arrival_seq": (F.max, "arrival_seq"),
        "first_consumed_at": (F.min, "consumed_at"),
        "last_consumed_at": (F.max, "consumed_at"),
    }
    variants = (
        feed.where("event_id IS NOT NULL")
        .groupBy("event_id", *content_columns)
        .agg(
            F.count("*").alias("copies"),
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in agg_specs.items()
            ),
        )
    )
    events = variants.groupBy("event_id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in agg_specs.items()),
    )
    return events.where("copies > 1")


def ignored_attribute_changes(feed: DataFrame) -> DataFrame:
    """Find seller, product and delivery estimate changes that order state ignores by keeping the first value."""
    group_keys = ["order_id", "attribute_name"]
    string_types = dict.fromkeys(_FIRST_VALUE_ATTRIBUTES, STRING)
    values = scratch_table(
        with_payload_values(complete_events(feed), *string_types, types=string_types)
        .unpivot(
            ["order_id", "arrival_seq"],
            _FIRST_VALUE_ATTRIBUTES,
            "attribute_name",
            "value",
        )
        .where("value IS NOT NULL")
        .groupBy(*group_keys, "value")
        .agg(
            F.min("arrival_seq").alias("first_seq"),
            F.max("arrival_seq").alias("last_seq"),
        )
    )
    summaries = values.groupBy(*group_keys).agg(
        F.count("*").alias("distinct_values"),
        F.min_by("value", "first_seq").alias("kept_value"),
        F.max_by("value", "last_seq").alias("latest_value"),
    )
    changed = summaries.where("distinct_values > 1")
    # Include the value in the join key to avoid skew from orders with many distinct values.
    ignored = values.join(
        changed.withColumnRenamed("kept_value", "value"), [*group_keys, "value"], "anti"
    )
    return changed.join(
        ignored.groupBy(*group_keys).agg(F.min("first_seq").alias("first_change_seq")),
        group_keys,
    )


def payload_key_profile(feed: DataFrame) -> DataFrame:
    """Profile top-level payload keys by event type and JSON type, with counts and first-seen times."""
    events = feed.where("event_type IS NOT NULL").select(
        "event_type", "consumed_at", "payload_json"
    )
    keys = explode_json_keys(events, "payload_json").withColumnRenamed(
        "json_key", "payload_key"
    )
    return keys.groupBy("event_type", "payload_key", "value_kind").agg(
        F.count("*").alias("event_count"), F.min("consumed_at").alias("first_seen_at")
    )
