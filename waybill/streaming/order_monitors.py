"""Streaming jobs that monitor order progress. Their source schema is :data:`waybill.schemas.EVENT_FEED`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill import vocabulary as v
from waybill.functions.delivery import ESTIMATE, display_status, event_time_if
from waybill.functions.payload import with_payload_values
from waybill.functions.times import calendar_days, elapsed_hours, time_literal
from waybill.operators.events import complete_events
from waybill.operators.joins import build_key_range_filter, skew_join
from waybill.operators.kpis import (
    SUMMARY_COUNTS,
    merge_totals,
    mean_elapsed_days,
    summary_from_totals,
    update_totals,
)
from waybill.operators.ordering import OrderedGroups, preceding_max, lag
from waybill.operators.state import DELIVERY_COLUMNS, fold_feed
from waybill.schemas import BIGINT, INTEGER, ORDER_STATE, STRING, TIMESTAMP
from waybill.sources.batch_tables import AppendTable, KeyedTable
from waybill.sources.tables import empty_table
from waybill.streaming.job import (
    StreamJob,
    continuing,
    get_first_arrivals,
    deduplicate_batch,
)


class LiveSummary(StreamJob):
    """Updates the summary KPIs incrementally by replacing each changed order's contribution to the totals."""

    name = "summary"

    _COLUMNS = ("status", *DELIVERY_COLUMNS)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        order_schema = {
            name: ORDER_STATE[name] for name in ("order_id", *self._COLUMNS)
        }
        duration_fields = {
            "delivery_seconds": "decimal(30,6)",
            "avg_delivery_days": "double",
        }
        self.orders = KeyedTable(
            spark, self.table_path("summary_orders"), order_schema, ["order_id"]
        )
        self.summaries = AppendTable(
            spark,
            self.table_path("summaries"),
            dict.fromkeys(SUMMARY_COUNTS, BIGINT) | duration_fields,
        )

    def branches(self, source: DataFrame) -> dict[str, DataFrame]:
        return {"orders": fold_feed(source, self._COLUMNS)}

    def apply(self, batch_id: int, orders: DataFrame) -> None:
        previous_orders = self.orders.lookup(orders.select("order_id"), before=batch_id)
        totals = update_totals(
            self._totals_after(batch_id - 1), previous_orders, orders
        )
        summary = totals.withColumn("avg_delivery_days", mean_elapsed_days())
        self.write_all(batch_id, {self.summaries: summary, self.orders: orders})

    def result(self) -> DataFrame:
        """Return the summary KPIs as a single row."""
        return summary_from_totals(
            merge_totals(self._totals_after(self.summaries.last_batch()))
        )

    def _totals_after(self, batch_id: int) -> DataFrame:
        return self.summaries.read(before=batch_id + 1, after=batch_id - 1)


class StatusChanges(StreamJob):
    """Appends a change record whenever an incoming event changes an order's display status."""

    name = "status-changes"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        change_schema = {
            "arrival_seq": BIGINT,
            "order_id": STRING,
            "event_time": TIMESTAMP,
            "old_status": STRING,
            "new_status": STRING,
        }
        status_schema = {"order_id": STRING, "status": STRING}
        self.changes = AppendTable(
            spark, self.table_path("status_changes"), change_schema
        )
        self.statuses = KeyedTable(
            spark, self.table_path("order_statuses"), status_schema, ["order_id"]
        )

    def branches(self, source: DataFrame) -> dict[str, DataFrame]:
        events = complete_events(source).withColumn("status", display_status())
        return {
            "events": events.select("arrival_seq", "order_id", "event_time", "status")
        }

    def apply(self, batch_id: int, events: DataFrame) -> None:
        latest_statuses = events.groupBy("order_id").agg(
            F.max_by("status", "arrival_seq").alias("status")
        )
        previous_statuses = self.statuses.lookup(
            latest_statuses.select("order_id"), before=batch_id
        )
        history = continuing(previous_statuses, events, "arrival_seq").with_columns(
            old_status=lag("status")
        )
        changes = history.rows().where(
            "arrival_seq IS NOT NULL AND NOT status <=> old_status"
        )
        self.write_all(
            batch_id,
            {
                self.changes: changes.withColumnRenamed("status", "new_status"),
                self.statuses: latest_statuses,
            },
        )

    def result(self) -> DataFrame:
        """Return all status change records."""
        return self.changes.read()


class LateDeliveryAlerts(StreamJob):
    """Emits one alert per order, for its first delivery event later than the estimate known when it arrived.

    The delivery estimate comes from ``stored_orders``, falling back to the first one in the order's events.
    """

    name = "late-alerts"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        stored_orders: DataFrame | None = None,
    ):
        super().__init__(spark, output_dir)
        timestamp_fields = {"delivered_at": TIMESTAMP, "promised_at": TIMESTAMP}
        alert_schema = {
            "order_id": STRING,
            "arrival_seq": BIGINT,
            **timestamp_fields,
            "days_late": INTEGER,
        }
        self.alerts = KeyedTable(
            spark, self.table_path("late_delivery_alerts"), alert_schema, ["order_id"]
        )
        self._stored_orders = (
            empty_table(spark, ORDER_STATE) if stored_orders is None else stored_orders
        )

    def branches(self, source: DataFrame) -> dict[str, DataFrame]:
        events = complete_events(source)
        estimates = with_payload_values(events, "estimated_delivery_date").selectExpr(
            "order_id",
            "estimated_delivery_date AS estimate",
            "if(estimated_delivery_date IS NULL, NULL, arrival_seq) AS known_from",
        )
        deliveries = events.where(f"event_type = '{v.DELIVERED_TO_CUSTOMER}'")
        return {
            "deliveries": deliveries.selectExpr(
                "order_id", "arrival_seq", "event_time AS delivered_at"
            ),
            "estimates": estimates.groupBy("order_id").agg(
                F.min_by("estimate", "known_from").alias("estimate"),
                F.min("known_from").alias("known_from"),
            ),
        }

    def apply(self, batch_id: int, deliveries: DataFrame, estimates: DataFrame) -> None:
        delivered_ids = deliveries.select("order_id").distinct()
        orders_in_range = self._stored_orders.where(
            build_key_range_filter(delivered_ids, "order_id")
        )
        stored_estimates = orders_in_range.select("order_id", ESTIMATE).join(
            delivered_ids, "order_id", "semi"
        )
        existing_alerts = self.alerts.lookup(delivered_ids, before=batch_id)
        candidate_estimates = estimates.join(existing_alerts, "order_id", "anti").join(
            stored_estimates, "order_id", "left"
        )
        promised_at = (
            f"coalesce({ESTIMATE}, if(known_from <= arrival_seq, estimate, NULL))"
        )
        alerts = (
            skew_join(deliveries, candidate_estimates, "order_id")
            .withColumn("promised_at", F.expr(promised_at))
            .where("delivered_at > promised_at")
            .groupBy("order_id")
            .agg(
                F.expr(
                    "min(struct(arrival_seq, delivered_at, promised_at)) AS first_late"
                )
            )
            .select("order_id", "first_late.*")
            .withColumn("days_late", calendar_days("promised_at", "delivered_at"))
        )
        self.alerts.write(alerts, batch_id)

    def result(self) -> DataFrame:
        """Return all late delivery alerts."""
        return self.alerts.read()


class MissedDeadlines(StreamJob):
    """Tracks orders that were not handed to the carrier by the seller's shipping deadline.

    A deadline can expire without any event, so at-risk orders stay in ``pending`` until the feed's
    latest ``consumed_at`` passes their deadline. A late-arriving event for an on-time shipment clears the order.
    The ``calendar`` table is sorted by deadline, so each batch looks up only the pending orders that became due.
    """

    name = "missed-deadlines"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        order_schema = {
            "order_id": STRING,
            "deadline_at": TIMESTAMP,
            "shipped_at": TIMESTAMP,
        }
        self.pending = KeyedTable(
            spark, self.table_path("pending_deadlines"), order_schema, ["order_id"]
        )
        self.calendar = AppendTable(
            spark, self.table_path("deadline_calendar"), order_schema, ["deadline_at"]
        )
        self.clocks = AppendTable(
            spark, self.table_path("deadline_clocks"), {"now": TIMESTAMP}
        )
        self.breaches = KeyedTable(
            spark,
            self.table_path("missed_deadlines"),
            {**order_schema, "breach": STRING},
            ["order_id"],
        )

    def branches(self, source: DataFrame) -> dict[str, DataFrame]:
        events = complete_events(source)
        milestones = {
            "created_at": v.ORDER_CREATED,
            "terminated_at": v.ORDER_TERMINATED,
            "deadline_at": v.SELLER_SHIPPING_DEADLINE_SET,
            "shipped_at": v.SHIPPED_TO_CARRIER,
        }
        orders = events.where(F.col("event_type").isin(*milestones.values())).groupBy(
            "order_id"
        )
        return {
            "orders": orders.agg(
                *(
                    F.min(event_time_if(event_type)).alias(name)
                    for name, event_type in milestones.items()
                )
            ),
            "clock": events.agg(F.max("consumed_at").alias("now")),
        }

    def apply(self, batch_id: int, orders: DataFrame, clock: DataFrame) -> None:
        is_cleared = "created_at IS NULL OR terminated_at IS NOT NULL OR coalesce(shipped_at <= deadline_at, false)"
        changed = orders.where("deadline_at IS NOT NULL").selectExpr(
            *self.pending.schema, f"{is_cleared} AS deleted"
        )
        is_due = F.col("deadline_at") < _get_clock_time(clock)
        was_due = F.col("deadline_at") < _get_clock_time(
            self.clocks.read(before=batch_id, after=batch_id - 2)
        )
        newly_due_ids = (
            self.calendar.read(before=batch_id)
            .where(is_due & ~was_due)
            .select("order_id")
            .distinct()
        )
        unchanged_pending = self.pending.lookup(newly_due_ids, before=batch_id).join(
            changed, "order_id", "anti"
        )
        candidates = changed.unionByName(
            unchanged_pending.selectExpr("*", "false AS deleted")
        )
        is_resolved = F.col("deleted") | is_due
        breach_type = F.expr("if(shipped_at IS NULL, 'not_shipped', 'shipped_late')")
        self.write_all(
            batch_id,
            {
                self.breaches: candidates.where(is_resolved).withColumn(
                    "breach", breach_type
                ),
                self.pending: candidates.withColumn("deleted", is_resolved),
                self.calendar: changed.where(~is_resolved),
                self.clocks: clock,
            },
        )

    def result(self) -> DataFrame:
        """Return the orders currently in breach of their shipping deadline."""
        return self.breaches.read()


def _get_clock_time(clock: DataFrame) -> Column:
    return time_literal(clock.agg(F.max("now")).first()[0])


class TransitTimes(StreamJob):
    """Matches each delivery to its order's latest shipment at or before it, regardless of arrival order."""

    name = "transit-times"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        shipment_schema = {"order_id": STRING, "shipped_at": TIMESTAMP}
        match_schema = {
            "event_id": STRING,
            **shipment_schema,
            "delivered_at": TIMESTAMP,
            "transit_hours": "double",
        }
        self.shipments = KeyedTable(
            spark, self.table_path("shipments"), shipment_schema, list(shipment_schema)
        )
        # delivered_at is immutable, and including it in the key lets lookups skip files of older deliveries.
        keys = ["order_id", "delivered_at", "event_id"]
        self.matches = KeyedTable(
            spark, self.table_path("transit_times"), match_schema, keys
        )

    def branches(self, source: DataFrame) -> dict[str, DataFrame]:
        events = complete_events(source)
        transit_events = events.where(
            F.col("event_type").isin(v.SHIPPED_TO_CARRIER, v.DELIVERED_TO_CUSTOMER)
        ).select(
            "arrival_seq",
            "event_id",
            "order_id",
            event_time_if(v.SHIPPED_TO_CARRIER).alias("shipped_at"),
            event_time_if(v.DELIVERED_TO_CUSTOMER).alias("delivered_at"),
        )
        return {
            "moves": transit_events,
            "firsts": get_first_arrivals(events, "arrival_seq", "event_id"),
        }

    def apply(self, batch_id: int, moves: DataFrame, firsts: DataFrame) -> None:
        new_events = deduplicate_batch(moves, firsts, "arrival_seq").drop("arrival_seq")
        new_shipments = (
            new_events.where("shipped_at IS NOT NULL")
            .select(*self.shipments.schema)
            .distinct()
        )
        candidates = new_events.unionByName(
            self._shipments_for(moves, batch_id), allowMissingColumns=True
        )
        candidates = candidates.unionByName(
            self._matches_open_to(moves, batch_id), allowMissingColumns=True
        )
        self.write_all(
            batch_id,
            {
                self.matches: _find_new_matches(candidates),
                self.shipments: new_shipments,
            },
        )

    def result(self) -> DataFrame:
        """Return every delivery with its matching shipment, if any."""
        return self.matches.read()

    def _shipments_for(self, moves: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored shipments that could match the batch's deliveries.

        Of the shipments at or before the earliest delivery, only the latest per order is kept.
        """
        order_ids, min_delivered_at = _get_orders_and_min_time(moves, "delivered_at")
        stored_shipments = self.shipments.lookup(order_ids, before=batch_id)
        candidates = stored_shipments.groupBy(
            "order_id", F.greatest("shipped_at", min_delivered_at)
        )
        return candidates.agg(F.max("shipped_at").alias("shipped_at")).select(
            *self.shipments.schema
        )

    def _matches_open_to(self, moves: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored matches that a shipment in this batch could supersede."""
        order_ids, min_shipped_at = _get_orders_and_min_time(moves, "shipped_at")
        return self.matches.lookup(order_ids, before=batch_id).where(
            F.col("delivered_at") >= min_shipped_at
        )


def _get_orders_and_min_time(
    moves: DataFrame, time_column: str
) -> tuple[DataFrame, Column]:
    """Return the distinct order ids with a non-null ``time_column``, and that column's minimum as a literal."""
    non_null_rows = moves.where(f"{time_column} IS NOT NULL")
    return non_null_rows.select("order_id").distinct(), time_literal(
        non_null_rows.agg(F.min(time_column)).first()[0]
    )


def _find_new_matches(moves: DataFrame) -> DataFrame:
    """As-of join deliveries to shipments by sorting them together, omitting unchanged matches."""
    sort_keys = [
        F.coalesce("delivered_at", "shipped_at"),
        F.asc_nulls_first("delivered_at"),
        "event_id",
    ]
    history = OrderedGroups.of(moves, ["order_id"], sort_keys).with_columns(
        latest=preceding_max("shipped_at")
    )
    return (
        history.rows()
        .where(
            "delivered_at IS NOT NULL AND (shipped_at IS NULL OR shipped_at < latest)"
        )
        .withColumn("shipped_at", F.col("latest"))
        .withColumn("transit_hours", elapsed_hours("shipped_at", "delivered_at"))
    )
