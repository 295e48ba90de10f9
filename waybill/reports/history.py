"""Order history reports, computed from the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.delivery import lifecycle_status, display_status
from waybill.functions.times import day_of, elapsed_hours
from waybill.operators.calendar import daily_running_totals
from waybill.operators.events import complete_events, deduplicate_events
from waybill.operators.ordering import OrderedGroups, lead, lag, row_number


def _status_events(feed: DataFrame) -> DataFrame:
    events = (
        complete_events(feed)
        .withColumn("status", lifecycle_status())
        .where("status IS NOT NULL")
    )
    return events.select(
        "order_id", "event_time", "event_type", "arrival_seq", "status"
    )


def order_journeys(feed: DataFrame) -> OrderedGroups:
    """Return deduplicated events, grouped by order and sorted by event time."""
    events = deduplicate_events(
        complete_events(feed), "order_id", "event_time", "event_type", "arrival_seq"
    )
    return OrderedGroups.of(
        events.drop("event_id"),
        ["order_id"],
        ["event_time", "event_type", "arrival_seq"],
    )


def status_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's lifecycle status. The current row has a null ``valid_to``."""
    by_order = OrderedGroups.of(
        _status_events(feed), ["order_id"], ["event_time", "event_type", "arrival_seq"]
    )
    periods = (
        by_order.with_columns(old_status=lag("status"))
        .where("NOT status <=> old_status")
        .with_columns(period_number=row_number(), valid_to=lead("event_time"))
    )
    return periods.rows().selectExpr(
        "order_id", "period_number", "status", "event_time AS valid_from", "valid_to"
    )


def daily_status_census(feed: DataFrame) -> DataFrame:
    """Count orders by end-of-day lifecycle status for every day the feed covers."""
    end_of_day_statuses = (
        _status_events(feed)
        .groupBy("order_id", day_of("event_time").alias("day"))
        .agg(F.expr("max_by(status, struct(event_time, event_type)) AS entered"))
        .withColumn(
            "exited",
            F.lag("entered").over(Window.partitionBy("order_id").orderBy("day")),
        )
    )
    deltas = end_of_day_statuses.selectExpr(
        "day", "stack(2, entered, 1, exited, -1) AS (status, order_count)"
    )
    start_date, end_date = (
        complete_events(feed)
        .agg(F.min(day_of("consumed_at")), F.max(day_of("consumed_at")))
        .first()
    )
    totals = daily_running_totals(
        deltas.where("status IS NOT NULL"),
        start_date,
        end_date,
        ["order_count"],
        keys=["status"],
    )
    return totals.where("order_count > 0").selectExpr(
        "day AS census_date", "status", "order_count"
    )


def event_transitions(feed: DataFrame) -> DataFrame:
    """Compute the frequency and mean elapsed hours of transitions between consecutive event types in an order."""
    journeys = order_journeys(feed).with_columns(
        to_type=lead("event_type"), to_time=lead("event_time")
    )
    transitions = (
        journeys.rows()
        .where("to_type IS NOT NULL")
        .withColumnRenamed("event_type", "from_type")
    )
    stats = transitions.groupBy("from_type", "to_type").agg(
        F.count("*").alias("transitions"),
        F.count_distinct("order_id").alias("order_count"),
        F.avg(elapsed_hours("event_time", "to_time")).alias("mean_hours"),
    )
    return stats.withColumn(
        "from_share",
        F.expr("transitions / sum(transitions) OVER (PARTITION BY from_type)"),
    )


def status_drift(feed: DataFrame) -> DataFrame:
    """Find orders whose status differs when resolved by arrival order, event time, or lifecycle events (no reviews)."""
    events = complete_events(feed).withColumns(
        {"moment": F.struct("event_time", "event_type"), "status": lifecycle_status()}
    )
    latest_event_types = events.groupBy("order_id").agg(
        F.expr("max_by(event_type, arrival_seq) AS arrival"),
        F.expr("max(moment).event_type AS time"),
        F.expr("max(if(status IS NULL, NULL, moment)).event_type AS kept"),
    )
    status_columns = (
        display_status(column).alias(f"{column}_status")
        for column in ("arrival", "time", "kept")
    )
    has_drift = "arrival_status != time_status OR time_status != kept_status"
    return latest_event_types.select("order_id", *status_columns).where(has_drift)
