"""Streaming queries that process a stored queue or feed to completion over several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.plans import analytics, event_log
from waybill.schemas import MESSAGE
from waybill.scratch import new_scratch_path
from waybill.sources.exports import read_export_tables
from waybill.sources.queues import FileQueue, replay_table
from waybill.sources.tables import read_stored_orders, read_table
from waybill.streaming import consumers, feed_monitors, order_monitors, seller_monitors
from waybill.streaming.expiry import ExpiringStateConsumer
from waybill.streaming.job import StreamJob
from waybill.streaming.live import ContinuousAnalytics, LiveSystem, serve_analytics
from waybill.streaming.tracking import OrderTracker

_MESSAGES_TABLE = "order_messages"
_FEED_TABLE = "order_events"


def _run_to_completion(
    job: type[StreamJob], spark: SparkSession, data_dir: str, table: str, **options
) -> DataFrame:
    return job(spark, new_scratch_path(spark, job.name), **options).drain(
        replay_table(spark, data_dir, table)
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages into accepted and rejected, and return each message's rejection reason, if any."""
    return _run_to_completion(
        consumers.MessageValidator, spark, data_dir, _MESSAGES_TABLE
    )


def decode_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every parseable message into a typed event feed."""
    return _run_to_completion(
        consumers.FeedDecoder, spark, data_dir, _MESSAGES_TABLE
    ).drop("payload_json", "consumed_at")


def consume_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log deduplicated events, upsert one state row per order, and return the final state."""
    return _run_to_completion(
        consumers.StateConsumer, spark, data_dir, _MESSAGES_TABLE
    ).drop("updated_at")


def replay_exports_into_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event log from the shop exports, replay it through a queue, and return the final state."""
    scratch_dir = new_scratch_path(spark, "replay")
    event_log.build_event_log(
        read_export_tables(spark, data_dir), scratch_dir, gzip=True
    )
    event_log.publish_events(
        event_log.read_event_log(spark, f"{scratch_dir}/{event_log.LOG_NAME}"),
        f"{scratch_dir}/queue",
    )
    messages = FileQueue(spark, f"{scratch_dir}/queue", MESSAGE).replay()
    return (
        consumers.StateConsumer(spark, scratch_dir).drain(messages).drop("updated_at")
    )


def consume_order_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each event to the live feed and its order's timeline, and return the timelines."""
    return _run_to_completion(
        consumers.TimelineConsumer, spark, data_dir, _MESSAGES_TABLE
    ).selectExpr(
        "order_id",
        "entry_number",
        "event_id",
        "event_time",
        "event_type",
        "payload_json AS payload",
        "last_event_time",
        "last_event_type",
    )


def track_live_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update state and timelines from the feed, and return each requested order's status and full timeline."""
    scratch_dir = new_scratch_path(spark, OrderTracker.name)
    read_stored_orders(spark, data_dir).write.parquet(f"{scratch_dir}/earlier_state")
    tracker = OrderTracker(
        spark, scratch_dir, start_from=f"{scratch_dir}/earlier_state"
    )
    tracker.run(replay_table(spark, data_dir, _FEED_TABLE))
    return tracker.look_up(read_table(spark, data_dir, "tracking_requests"))


def stream_state_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order state in bounded memory, and return the state and which orders have expired."""
    return _run_to_completion(ExpiringStateConsumer, spark, data_dir, _MESSAGES_TABLE)


def fan_out_live_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both subscribers and the analytics, and return a per-order comparison of the subscribers' outputs."""
    system = LiveSystem(spark, new_scratch_path(spark, "live"))
    system.run(replay_table(spark, data_dir, _MESSAGES_TABLE), dashboard_interval=None)
    return system.compare_sides()


def live_dashboard_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard every few seconds while both subscribers run, and return the latest snapshot."""
    system = LiveSystem(spark, new_scratch_path(spark, "live"))
    system.run(
        replay_table(spark, data_dir, _MESSAGES_TABLE),
        analytics_interval=None,
        dashboard_interval=2,
    )
    return system.dashboard.latest().drop("snapshot_id", "published_at")


def continuous_analytics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the delivery analytics as order state changes, and return the final daily table."""
    return _run_to_completion(ContinuousAnalytics, spark, data_dir, _FEED_TABLE).drop(
        "avg_delivery_days", "updated_at"
    )


def serve_analytics_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily, seller and region tables from the message stream, and return their union."""
    scratch_dir = new_scratch_path(spark, "served")
    serve_analytics(replay_table(spark, data_dir, _MESSAGES_TABLE), scratch_dir)

    def read_report(table: str, *columns: str) -> DataFrame:
        df = analytics.read_analytics_table(spark, table, scratch_dir)
        return df.selectExpr(*columns, "late_deliveries", "avg_delivery_days")

    daily = read_report(
        analytics.DAILY_TABLE,
        "'daily'",
        "string(event_date)",
        "orders_created",
        "NULL",
        "orders_delivered",
    )
    sellers = read_report(
        analytics.SELLER_TABLE,
        "'seller'",
        "seller_id",
        "NULL",
        "shipped_orders",
        "delivered_orders",
    )
    regions = read_report(
        analytics.REGION_TABLE,
        "'region'",
        "customer_state",
        "NULL",
        "NULL",
        "delivered_orders",
    )
    count_columns = (
        "orders_created",
        "shipped_orders",
        "delivered_orders",
        "late_deliveries",
    )
    return (
        daily.union(sellers)
        .union(regions)
        .toDF("report", "row_key", *count_columns, "avg_delivery_days")
    )


def dedup_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an event log deduplicated by event ID."""
    log = _run_to_completion(
        feed_monitors.EventDeduplicator, spark, data_dir, _FEED_TABLE
    )
    return log.select(
        "event_id",
        "arrival_seq",
        "event_time",
        "event_type",
        "order_id",
        "payload_json",
    )


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals and distinct events by hour and type."""
    return _run_to_completion(
        feed_monitors.HourlyEventCounts, spark, data_dir, _FEED_TABLE
    )


def stream_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily lag metrics for late and out-of-order events."""
    return _run_to_completion(
        feed_monitors.ArrivalLagMonitor, spark, data_dir, _FEED_TABLE
    )


def stream_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the summary KPIs directly from the feed."""
    return _run_to_completion(order_monitors.LiveSummary, spark, data_dir, _FEED_TABLE)


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every order status change."""
    return _run_to_completion(
        order_monitors.StatusChanges, spark, data_dir, _FEED_TABLE
    )


def stream_late_delivery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per order delivered after its original delivery estimate."""
    stored_orders = read_stored_orders(spark, data_dir)
    return _run_to_completion(
        order_monitors.LateDeliveryAlerts,
        spark,
        data_dir,
        _FEED_TABLE,
        stored_orders=stored_orders,
    )


def stream_missed_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track orders that missed the seller's shipping deadline."""
    return _run_to_completion(
        order_monitors.MissedDeadlines, spark, data_dir, _FEED_TABLE
    )


def stream_transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each delivery with the shipment that preceded it."""
    return _run_to_completion(order_monitors.TransitTimes, spark, data_dir, _FEED_TABLE)


def stream_seller_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each seller's new orders over seven-day sliding windows."""
    return _run_to_completion(
        seller_monitors.SellerOrderVolume, spark, data_dir, _FEED_TABLE
    )


def stream_dispatch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each seller's carrier handovers into dispatch runs."""
    return _run_to_completion(
        seller_monitors.DispatchSessions, spark, data_dir, _FEED_TABLE
    )
