"""The live system: consumers of a single queue, plus the analytics and dashboard refreshed from their tables."""

from __future__ import annotations

from functools import reduce
from threading import Event
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from waybill.functions.json_text import json_object
from waybill.functions.times import time_literal, utc_now
from waybill.operators.kpis import (
    REFRESH_COLUMNS,
    summary_from_totals,
    summary_totals,
    update_totals,
)
from waybill.operators.state import LIVE_COLUMNS, fold_feed
from waybill.plans.analytics import (
    DAILY_TABLE,
    REFRESH_INTERVAL_SECONDS,
    read_analytics_table,
    refresh_analytics,
)
from waybill.reports.dashboard import newest_events, recent_orders
from waybill.schemas import BIGINT, EVENT, INTEGER, LIVE_ORDER, STRING, TIMESTAMP
from waybill.scratch import checkpointed
from waybill.sources.batch_tables import AppendTable, KeyedTable
from waybill.streaming.consumers import StateConsumer, TimelineConsumer
from waybill.streaming.job import StreamJob, run_jobs

DASHBOARD_INTERVAL_SECONDS = 5

_RECENT_ORDERS_LIMIT = 50


class AnalyticsRefresher:
    """Refreshes the delivery analytics from a state table maintained by a streaming job."""

    def __init__(self, state: KeyedTable, output_dir: str):
        self._state = state
        self._output_dir = output_dir
        self._refreshed_batch: int | None = None

    def refresh(self) -> None:
        """Rebuild all analytics outputs from the full state table, unless it is unchanged."""
        batch_id = self._state.last_batch()
        if batch_id != self._refreshed_batch:
            orders = self._state.read(before=batch_id + 1).select(
                *REFRESH_COLUMNS, "customer_state"
            )
            refresh_analytics(checkpointed(orders), self._output_dir)
            self._refreshed_batch = batch_id


class OrderPanels(NamedTuple):
    """Summary totals and the most recent orders as of a batch, updated incrementally for later batches.

    A late event can lower an order's last event time, so more orders are cached than displayed. The cache has
    every order ranked at or above the ``floor`` row, and a full state scan is needed only when too few remain.
    """

    batch_id: int
    totals: DataFrame
    recent: DataFrame
    floor: Row | None

    @classmethod
    def of(
        cls,
        state: KeyedTable,
        batch_id: int,
        cache_size: int = 20 * _RECENT_ORDERS_LIMIT,
    ) -> OrderPanels:
        """Compute the panels from the full state table."""
        orders = state.read(before=batch_id + 1)
        return cls._from(batch_id, summary_totals(orders), orders, None, cache_size)

    def advanced(
        self,
        state: KeyedTable,
        batch_id: int,
        cache_size: int = 20 * _RECENT_ORDERS_LIMIT,
    ) -> OrderPanels:
        """Return the panels as of ``batch_id``, updated incrementally from the changed orders."""
        changed = checkpointed(state.changed(before=batch_id + 1, after=self.batch_id))
        cached = self.recent.drop("recent_rank")
        # Broadcast the cached orders: that side stays small no matter how many orders have changed.
        stale_ids = changed.select("order_id").join(
            F.broadcast(cached), "order_id", "semi"
        )
        candidates = cached.join(
            F.broadcast(stale_ids), "order_id", "anti"
        ).unionByName(changed.select(*cached.columns))
        if self.floor:
            event_time = F.col("last_event_time")
            cutoff = time_literal(self.floor.last_event_time)
            candidates = candidates.where(
                (event_time > cutoff)
                | (event_time == cutoff) & (F.col("order_id") <= self.floor.order_id)
            )
            if candidates.count() < _RECENT_ORDERS_LIMIT:
                return self.of(state, batch_id, cache_size)
        previous_orders = state.lookup(
            changed.select("order_id"), before=self.batch_id + 1
        )
        return self._from(
            batch_id,
            update_totals(self.totals, previous_orders, changed),
            candidates,
            self.floor,
            cache_size,
        )

    @classmethod
    def _from(
        cls,
        batch_id: int,
        totals: DataFrame,
        orders: DataFrame,
        floor: Row | None,
        cache_size: int,
    ) -> OrderPanels:
        recent = checkpointed(recent_orders(orders, cache_size))
        return cls(
            batch_id,
            checkpointed(totals),
            recent,
            recent.where(F.col("recent_rank") == cache_size).first() or floor,
        )


class DashboardPublisher:
    """Appends snapshots of the dashboard panels, with one JSON document per displayed row."""

    def __init__(
        self, spark: SparkSession, state: KeyedTable, feed: AppendTable, output_dir: str
    ):
        schema = {
            "snapshot_id": BIGINT,
            "published_at": TIMESTAMP,
            "panel": STRING,
            "place": INTEGER,
            "document": STRING,
        }
        self.snapshots = AppendTable(spark, f"{output_dir}/dashboard_snapshots", schema)
        self._state = state
        self._feed = feed
        self._shown_batches: tuple[int, int] | None = None
        self._shown_events = feed.read(before=0)
        self._orders: OrderPanels | None = None

    def publish(self) -> None:
        """Append a snapshot of the consumers' committed batches, unless neither has a new batch."""
        state_batch, feed_batch = batches = (
            self._state.last_batch(),
            self._feed.last_batch(),
        )
        if batches == self._shown_batches:
            return
        # The latest events are either in the previous snapshot or were appended after it.
        new_events = self._feed.read(
            feed_batch + 1, after=self._shown_batches[1] if self._shown_batches else -1
        )
        events = checkpointed(newest_events(self._shown_events.unionByName(new_events)))
        if self._orders is None:
            self._orders = OrderPanels.of(self._state, state_batch)
        elif state_batch > self._orders.batch_id:
            self._orders = self._orders.advanced(self._state, state_batch)
        panels = [
            _build_panel(
                "summary",
                summary_from_totals(self._orders.totals).selectExpr("*", "1 AS place"),
                "place",
            ),
            _build_panel(
                "newest_events", events.select("feed_rank", *EVENT), "feed_rank"
            ),
            _build_panel(
                "recent_orders",
                self._orders.recent.where(F.col("recent_rank") <= _RECENT_ORDERS_LIMIT),
                "recent_rank",
            ),
        ]
        snapshot_id = self.snapshots.last_batch() + 1
        metadata_columns = {
            "snapshot_id": F.lit(snapshot_id),
            "published_at": utc_now(),
        }
        self.snapshots.write(
            reduce(DataFrame.union, panels).withColumns(metadata_columns), snapshot_id
        )
        self._shown_batches, self._shown_events = batches, events.drop("feed_rank")

    def latest(self) -> DataFrame:
        """Return the rows of the latest snapshot."""
        return self.snapshots.read(after=self.snapshots.last_batch() - 1)


def _build_panel(name: str, rows: DataFrame, rank_column: str) -> DataFrame:
    document = json_object(column for column in rows.columns if column != rank_column)
    return rows.select(
        F.lit(name).alias("panel"),
        F.col(rank_column).alias("place"),
        document.alias("document"),
    )


class LiveSystem:
    """Runs the state and timeline consumers on one message stream, each with its own checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        keep_status: bool = False,
        start_from: str | None = None,
    ):
        self.state_side = StateConsumer(spark, output_dir, keep_status, start_from)
        self.timeline_side = TimelineConsumer(spark, output_dir)
        self.analytics = AnalyticsRefresher(self.state_side.state, output_dir)
        self.dashboard = DashboardPublisher(
            spark, self.state_side.state, self.timeline_side.feed, output_dir
        )

    def run(
        self,
        messages: DataFrame,
        until: Event | None = None,
        analytics_interval: float | None = REFRESH_INTERVAL_SECONDS,
        dashboard_interval: float | None = DASHBOARD_INTERVAL_SECONDS,
        restarts: int = 2,
    ) -> None:
        """Run both consumers, stopping when ``until`` is set or, if omitted, when the source is drained.

        The analytics and dashboard refresh at their intervals, in seconds, and once more at the end; an
        interval of None disables that refresh. A failed consumer is restarted while the other keeps running.
        """
        intervals = {
            self.analytics.refresh: analytics_interval,
            self.dashboard.publish: dashboard_interval,
        }
        refresh_callbacks = {
            callback: interval
            for callback, interval in intervals.items()
            if interval is not None
        }
        run_jobs(
            [self.state_side, self.timeline_side],
            messages,
            until,
            refresh_callbacks,
            restarts,
        )

    def compare_sides(self) -> DataFrame:
        """Join the two consumers' outputs for reconciliation, with one row per order that has a timeline."""
        timelines = self.timeline_side.timelines.heads.read().selectExpr(
            "order_id",
            "entry_count AS timeline_entries",
            "last_event_type AS timeline_last_type",
        )
        event_counts = (
            self.state_side.event_log.read()
            .groupBy("order_id")
            .agg(F.count("*").alias("logged_events"))
        )
        statuses = self.state_side.state.read().select("order_id", "status")
        # Each side has one row per order and is already partitioned by it, so a broadcast would only add network I/O.
        comparison = timelines.join(event_counts.hint("merge"), "order_id", "left")
        comparison = comparison.join(statuses.hint("merge"), "order_id", "left")
        return comparison.fillna({"logged_events": 0})


def serve_analytics(
    messages: DataFrame,
    output_dir: str,
    until: Event | None = None,
    interval: float = REFRESH_INTERVAL_SECONDS,
) -> None:
    """Consume messages into order state, refreshing the daily, seller and region tables periodically and at the end."""
    consumer = StateConsumer(messages.sparkSession, output_dir)
    run_jobs(
        [consumer],
        messages,
        until,
        {AnalyticsRefresher(consumer.state, output_dir).refresh: interval},
    )


class ContinuousAnalytics(StreamJob):
    """Maintains order state from the event feed and periodically refreshes the delivery analytics from it."""

    name = "analytics"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.state = KeyedTable(
            spark, self.table_path("feed_order_state"), LIVE_ORDER, ["order_id"]
        )
        self.analytics = AnalyticsRefresher(self.state, output_dir)

    def branches(self, source: DataFrame) -> dict[str, DataFrame]:
        return {"orders": fold_feed(source, LIVE_COLUMNS)}

    def apply(self, batch_id: int, orders: DataFrame) -> None:
        self.state.write(orders.withColumn("updated_at", utc_now()), batch_id)

    def run(
        self,
        source: DataFrame,
        until: Event | None = None,
        interval: float = REFRESH_INTERVAL_SECONDS,
    ) -> None:
        """Consume the feed, refreshing the analytics every ``interval`` seconds and once more at the end."""
        run_jobs([self], source, until, {self.analytics.refresh: interval})

    def result(self) -> DataFrame:
        """Return the daily KPI table as of the last refresh."""
        return read_analytics_table(self.spark, DAILY_TABLE, self.output_dir)
