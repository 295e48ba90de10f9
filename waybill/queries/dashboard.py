"""Queries for the dashboard pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import kpis
from waybill.reports import dashboard
from waybill.sources.tables import read_feed, read_stored_orders, read_table


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary KPIs across all orders."""
    return kpis.kpi_summary(read_stored_orders(spark, data_dir))


def latest_daily_kpi(spark: SparkSession, data_dir: str, limit: int = 30) -> DataFrame:
    """Count orders, deliveries and late deliveries for the most recent days."""
    return dashboard.latest_days(read_stored_orders(spark, data_dir), limit)


def top_late_sellers(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the sellers with the most late deliveries."""
    return dashboard.top_late_sellers(read_stored_orders(spark, data_dir), limit)


def live_event_feed(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the latest events with their payloads."""
    return dashboard.newest_events(read_feed(spark, data_dir), limit)


def recent_orders(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the most recently active orders."""
    return dashboard.recent_orders(read_stored_orders(spark, data_dir), limit)


def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the order state for each tracking request, marking unmatched requests as not found."""
    requests = read_table(spark, data_dir, "tracking_requests")
    return dashboard.lookup_requested_orders(
        requests, read_stored_orders(spark, data_dir)
    )


def order_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and full timeline of each requested order, with display labels."""
    requests = read_table(spark, data_dir, "tracking_requests")
    return dashboard.tracking_pages(
        requests, read_stored_orders(spark, data_dir), read_feed(spark, data_dir)
    )


def status_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order status as of each tracking request, to identify which delays prompt requests."""
    requests = read_table(spark, data_dir, "tracking_requests")
    return dashboard.status_at_request(
        requests, read_stored_orders(spark, data_dir), read_feed(spark, data_dir)
    )
