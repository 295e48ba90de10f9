"""Batch queries over the feed of consumed events."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.json_text import to_json_text
from waybill.functions.times import time_literal
from waybill.operators import replay, timelines
from waybill.operators.events import complete_events
from waybill.operators.messages import open_messages
from waybill.plans import analytics, event_log, order_state
from waybill.plans.archive import EventArchive
from waybill.reports import feed_quality, history, regions, sketches
from waybill.schemas import EVENT
from waybill.scratch import new_scratch_path
from waybill.sources.csv_files import write_csv
from waybill.sources.tables import read_feed, read_stored_orders, replace_table

SECOND_ARCHIVE_LOAD = date(2025, 6, 1)


def publish_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to a CSV log, publish it in event-time order and return the parsed messages."""
    output_dir = new_scratch_path(spark, "publish")
    log_path = f"{output_dir}/{event_log.LOG_NAME}"
    write_csv(read_feed(spark, data_dir).select(*EVENT), log_path)
    messages = event_log.publish_events(
        event_log.read_event_log(spark, log_path), f"{output_dir}/queue"
    )
    return open_messages(messages).selectExpr("message_seq AS publish_position", *EVENT)


def replay_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 50
) -> DataFrame:
    """Report progress after each batch of a replay in event-time order."""
    return replay.replay_progress(read_feed(spark, data_dir), batch_size)


def limited_replay_state(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return order statuses after replaying the earliest ``limit`` events (half by default, all if 0)."""
    feed = read_feed(spark, data_dir)
    return replay.state_after(
        feed, math.ceil(complete_events(feed).count() / 2) if limit is None else limit
    )


def sample_replay_log(
    spark: SparkSession, data_dir: str, share: float = 0.1
) -> DataFrame:
    """Write a log of all events for a deterministic sample of orders, and return a summary per sampled order."""
    sample = event_log.write_sample_log(
        read_feed(spark, data_dir), new_scratch_path(spark, "sample"), share
    )
    return sample.groupBy("order_id").agg(
        F.count("*").alias("event_count"),
        F.min("arrival_seq").alias("first_arrival_seq"),
        F.max("arrival_seq").alias("last_arrival_seq"),
    )


def merge_events_into_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of stored order state and return the merged state."""
    state_table = order_state.OrderStateTable(spark, new_scratch_path(spark, "merge"))
    state_table.start_from(read_stored_orders(spark, data_dir))
    state_table.merge(read_feed(spark, data_dir))
    return state_table.state.read().drop("updated_at")


def rebuild_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild order state from the feed in event-time order, correcting for late-arriving events."""
    state = order_state.rebuild_state(
        read_feed(spark, data_dir), new_scratch_path(spark, "rebuild")
    )
    return state.drop("updated_at")


def incremental_daily_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally apply the feed to the stored state's daily KPI table and return the days that changed."""
    orders = read_stored_orders(spark, data_dir)
    daily_counts = analytics.DailyCounts(spark, new_scratch_path(spark, "daily-counts"))
    daily_counts.start_from(orders)
    return daily_counts.apply(orders, read_feed(spark, data_dir), batch_id=1)


def archive_event_log(
    spark: SparkSession, data_dir: str, second_load: date = SECOND_ARCHIVE_LOAD
) -> DataFrame:
    """Archive the feed by month in two loads, split on ``consumed_at``, and return the manifest."""
    feed = read_feed(spark, data_dir)
    archive = EventArchive(spark, new_scratch_path(spark, "archive"))
    in_first_load = F.col("consumed_at") < time_literal(second_load)
    archive.load(feed.where(in_first_load))
    archive.load(feed.where(~in_first_load))
    return archive.manifest()


def region_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table of deliveries, late deliveries and delivery days by customer state."""
    report = regions.region_delay(read_feed(spark, data_dir))
    return analytics.replace_analytics_table(
        report, analytics.REGION_TABLE, new_scratch_path(spark, "analytics")
    )


def route_delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lateness by route (seller state to customer state), with subtotals and a grand total."""
    return regions.route_delay(read_feed(spark, data_dir))


def order_timeline_documents(
    spark: SparkSession, data_dir: str, page_size: int = timelines.PAGE_SIZE
) -> DataFrame:
    """Serialize each order's full timeline as paginated JSON documents for a document store."""
    entries = timelines.timeline_entries(
        read_feed(spark, data_dir).where("order_id IS NOT NULL"), "arrival_seq"
    )
    return timelines.timeline_pages(entries, page_size).withColumn(
        "events", to_json_text("events")
    )


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history with validity intervals."""
    return history.status_history(read_feed(spark, data_dir))


def daily_status_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status at the end of each day."""
    return history.daily_status_census(read_feed(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of transitions between consecutive events within an order."""
    return history.event_transitions(read_feed(spark, data_dir))


def status_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose displayed status is misleading because events arrived out of order or a review overwrote it."""
    return history.status_drift(read_feed(spark, data_dir))


def ignored_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes to the seller, product or estimated delivery date that order state ignores."""
    return feed_quality.ignored_attribute_changes(read_feed(spark, data_dir))


def repeated_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events and flag those with conflicting values."""
    return feed_quality.find_duplicate_events(read_feed(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys and value types observed for each event type."""
    return feed_quality.payload_key_profile(read_feed(spark, data_dir))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month and customer state, with subtotals and a grand total."""
    return sketches.distinct_buyers(read_feed(spark, data_dir))


def approx_active_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch of active orders per day and return the daily and trailing 30-day estimates."""
    daily_sketches = sketches.daily_order_sketches(read_feed(spark, data_dir))
    return sketches.active_orders(
        replace_table(daily_sketches, new_scratch_path(spark, "daily-order-sketches"))
    )


def approx_noisy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed's approximate heavy hitters among orders, sellers and products."""
    return sketches.noisy_keys(read_feed(spark, data_dir))
