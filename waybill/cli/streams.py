"""CLI commands that subscribe to the message queue."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from waybill.cli.command import (
    KEEP_STATUS,
    OUTPUT,
    CommandGroup,
    argument,
    create_stop_event,
    flag,
)
from waybill.plans.analytics import REFRESH_INTERVAL_SECONDS
from waybill.schemas import MESSAGE
from waybill.sources.files import HadoopFileSystem
from waybill.sources.queues import FileQueue, read_kafka_stream
from waybill.sources.stored import open_order_state
from waybill.streaming import consumers, feed_monitors, order_monitors, seller_monitors
from waybill.streaming import live as live_system
from waybill.streaming.expiry import ExpiringStateConsumer, Retention
from waybill.streaming.job import run_jobs
from waybill.streaming.live import (
    DASHBOARD_INTERVAL_SECONDS,
    ContinuousAnalytics,
    LiveSystem,
)
from waybill.streaming.tracking import OrderTracker

commands = CommandGroup()

_MONITORS = {
    job.name: job
    for job in (
        feed_monitors.EventDeduplicator,
        feed_monitors.HourlyEventCounts,
        feed_monitors.ArrivalLagMonitor,
        order_monitors.LiveSummary,
        order_monitors.StatusChanges,
        order_monitors.MissedDeadlines,
        order_monitors.TransitTimes,
        seller_monitors.SellerOrderVolume,
        seller_monitors.DispatchSessions,
    )
}

_SUBSCRIPTION_ARGS = (
    argument("queue", "folder of published messages, or a topic if --kafka is given"),
    OUTPUT,
    flag(
        "--loop",
        "keep waiting for messages until interrupted, and don't stop when the queue is drained",
    ),
    argument("--kafka", "bootstrap servers to read the topic from", metavar="SERVERS"),
    argument(
        "--intake",
        "most bytes of files, or Kafka records, in one micro-batch",
        type=int,
    ),
)
_START_FROM = argument(
    "--start-from",
    "folder of order state from before the queue began; give it on every run",
)
_INTERVAL = argument(
    "--interval",
    "seconds between analytics refreshes",
    type=float,
    default=REFRESH_INTERVAL_SECONDS,
)


def _read_message_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.kafka:
        return read_kafka_stream(spark, options.kafka, options.queue, options.intake)
    if not options.loop:
        HadoopFileSystem(spark).require([options.queue])
    return FileQueue(spark, options.queue, MESSAGE).stream(options.intake)


@commands(*_SUBSCRIPTION_ARGS)
def validate_messages(spark: SparkSession, options: Namespace) -> None:
    """Split messages into valid and rejected records, with a reason for each rejection."""
    consumers.MessageValidator(spark, options.output).run(
        _read_message_stream(spark, options), create_stop_event(options)
    )


@commands(*_SUBSCRIPTION_ARGS)
def decode_feed(spark: SparkSession, options: Namespace) -> None:
    """Append every parseable message to a feed with typed payload columns."""
    consumers.FeedDecoder(spark, options.output).run(
        _read_message_stream(spark, options), create_stop_event(options)
    )


@commands(*_SUBSCRIPTION_ARGS, KEEP_STATUS, _START_FROM)
def consume_state(spark: SparkSession, options: Namespace) -> None:
    """Maintain a deduplicated event log and one current state row per order."""
    job = consumers.StateConsumer(
        spark, options.output, options.keep_status, options.start_from
    )
    job.run(_read_message_stream(spark, options), create_stop_event(options))


@commands(
    *_SUBSCRIPTION_ARGS,
    argument(
        "--days",
        "how long to remember ids and orders",
        type=int,
        default=Retention.days,
    ),
)
def consume_state_with_expiry(spark: SparkSession, options: Namespace) -> None:
    """Maintain order state in bounded memory, quarantining events that arrive too late."""
    job = ExpiringStateConsumer(spark, options.output, Retention(options.days))
    job.run(_read_message_stream(spark, options), create_stop_event(options))


@commands(*_SUBSCRIPTION_ARGS)
def consume_timelines(spark: SparkSession, options: Namespace) -> None:
    """Append each event to the live feed and to its order's timeline."""
    consumers.TimelineConsumer(spark, options.output).run(
        _read_message_stream(spark, options), create_stop_event(options)
    )


@commands(
    *_SUBSCRIPTION_ARGS,
    KEEP_STATUS,
    _START_FROM,
    _INTERVAL,
    argument(
        "--dashboard-interval",
        "seconds between snapshots",
        type=float,
        default=DASHBOARD_INTERVAL_SECONDS,
    ),
)
def live(spark: SparkSession, options: Namespace) -> None:
    """Run the state and timeline consumers, periodically refreshing analytics and dashboard snapshots."""
    system = LiveSystem(spark, options.output, options.keep_status, options.start_from)
    system.run(
        _read_message_stream(spark, options),
        create_stop_event(options),
        options.interval,
        options.dashboard_interval,
    )


@commands(*_SUBSCRIPTION_ARGS, _INTERVAL)
def continuous_analytics(spark: SparkSession, options: Namespace) -> None:
    """Continuously update the delivery reports directly from the event stream."""
    job = ContinuousAnalytics(spark, options.output)
    periodic_tasks = {job.analytics.refresh: options.interval}
    run_jobs(
        [consumers.FeedSubscriber(job)],
        _read_message_stream(spark, options),
        create_stop_event(options),
        periodic_tasks,
    )


@commands(*_SUBSCRIPTION_ARGS, _INTERVAL)
def serve_analytics(spark: SparkSession, options: Namespace) -> None:
    """Run the state consumer, periodically refreshing the daily, seller and region tables."""
    live_system.serve_analytics(
        _read_message_stream(spark, options),
        options.output,
        create_stop_event(options),
        options.interval,
    )


@commands(*_SUBSCRIPTION_ARGS, _START_FROM)
def serve_tracking(spark: SparkSession, options: Namespace) -> None:
    """Keep order state and timelines in sync for order lookups."""
    job = OrderTracker(spark, options.output, options.start_from)
    consumers.FeedSubscriber(job).run(
        _read_message_stream(spark, options), create_stop_event(options)
    )


@commands(
    *_SUBSCRIPTION_ARGS,
    argument(
        "--state", "table of order state with promises made before the queue began"
    ),
)
def alert_late_deliveries(spark: SparkSession, options: Namespace) -> None:
    """Emit one alert per order delivered after its original estimated delivery date."""
    stored_orders = open_order_state(spark, options.state) if options.state else None
    job = order_monitors.LateDeliveryAlerts(spark, options.output, stored_orders)
    consumers.FeedSubscriber(job).run(
        _read_message_stream(spark, options), create_stop_event(options)
    )


@commands(argument("monitor", "which monitor", choices=_MONITORS), *_SUBSCRIPTION_ARGS)
def monitor(spark: SparkSession, options: Namespace) -> None:
    """Keep the selected monitor's table up to date, and preview it once the queue is drained."""
    job = _MONITORS[options.monitor](spark, options.output)
    consumers.FeedSubscriber(job).run(
        _read_message_stream(spark, options), create_stop_event(options)
    )
    job.result().show()
