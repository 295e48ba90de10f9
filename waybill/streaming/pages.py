"""On-demand dashboard queries over the tables of a running or stopped live system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.kpis import kpi_summary, worst_seller_sort_order
from waybill.operators.ordering import validate_limit
from waybill.plans.analytics import (
    DAILY_TABLE,
    REGION_TABLE,
    SELLER_TABLE,
    read_analytics_table,
)
from waybill.reports import dashboard
from waybill.sources.files import HadoopFileSystem
from waybill.sources.stored import open_order_state, order_state_table
from waybill.streaming.consumers import TimelineConsumer


class LivePages:
    """Provides one method per dashboard page. Each reads the batches the consumers have committed at call time."""

    def __init__(self, spark: SparkSession, output_dir: str):
        HadoopFileSystem(spark).require([output_dir])
        self._spark = spark
        self._output_dir = output_dir
        self._timeline_side = TimelineConsumer(spark, output_dir)

    def summary(self) -> DataFrame:
        """Return the summary KPIs."""
        return kpi_summary(self._orders())

    def newest_events(self, limit: int = 50) -> DataFrame:
        """Return the latest events by event time. A limit of 0 returns the whole feed."""
        return dashboard.newest_events(self._timeline_side.feed.read(), limit)

    def recent_orders(self, limit: int = 50) -> DataFrame:
        """Return the most recently active orders."""
        return dashboard.recent_orders(self._orders(), limit)

    def latest_days(self, limit: int = 30) -> DataFrame:
        """Return the latest rows of the daily KPI table, as of the last analytics refresh."""
        validate_limit(limit)
        return self._analytics(DAILY_TABLE).orderBy(F.desc("event_date")).limit(limit)

    def late_sellers(self, limit: int = 20) -> DataFrame:
        """Return the sellers with the most late deliveries, as of the last analytics refresh."""
        validate_limit(limit)
        return (
            self._analytics(SELLER_TABLE)
            .orderBy(*worst_seller_sort_order())
            .limit(limit)
        )

    def late_regions(self, limit: int = 50) -> DataFrame:
        """Return the customer states with the most late deliveries, as of the last analytics refresh."""
        validate_limit(limit)
        return (
            self._analytics(REGION_TABLE)
            .orderBy(F.desc("late_deliveries"), "customer_state")
            .limit(limit)
        )

    def track(self, order_id: str) -> tuple[DataFrame, DataFrame]:
        """Return an order's state, with ``entry_count`` and ``last_event_type``, and its full sorted timeline.

        An unknown order has no state row. The consumers progress independently, so an order may
        have state but no timeline entries yet.
        """
        entries, head = (
            dashboard.find_order(rows, order_id)
            for rows in self._timeline_side.timelines.read()
        )
        order = dashboard.find_order(self._orders(), order_id).join(
            head.drop("last_event_time"), "order_id", "left"
        )
        return order.fillna({"entry_count": 0}), entries.drop("order_id").orderBy(
            "entry_number"
        )

    def _orders(self) -> DataFrame:
        state_table = order_state_table(self._spark, self._output_dir)
        return (
            state_table.read()
            if state_table.is_started()
            else open_order_state(self._spark, state_table.path)
        )

    def _analytics(self, table: str) -> DataFrame:
        return read_analytics_table(self._spark, table, self._output_dir)
