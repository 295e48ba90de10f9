"""Queries over stored order state."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import kpis
from waybill.plans import analytics
from waybill.reports import fulfilment, sellers, sketches
from waybill.scratch import new_scratch_path
from waybill.sources.tables import read_stored_orders, table_path

# Snapshot timestamp of the stored order state.
STATE_TAKEN_AT = datetime(2025, 3, 1)


def refresh_delivery_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the daily, seller and per-order delivery reports and return their union."""
    orders = analytics.extract_orders(spark, table_path(data_dir, "stored_orders"))
    reports = analytics.refresh_analytics(orders, new_scratch_path(spark, "analytics"))
    daily = reports.daily.selectExpr(
        "'daily' AS report",
        "CAST(event_date AS string) AS row_key",
        "orders_created",
        "orders_delivered AS delivered_orders",
        "late_deliveries",
        "CAST(NULL AS double) AS delivery_days",
    )
    by_seller = reports.sellers.selectExpr(
        "'seller'",
        "seller_id",
        "NULL",
        "delivered_orders",
        "late_deliveries",
        "avg_delivery_days",
    )
    by_order = reports.orders.selectExpr(
        "'order'", "order_id", "NULL", "1", "is_late", "delivery_days"
    )
    return daily.union(by_seller).union(by_order)


def order_state_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five order state columns used by analytics, with purchase and delivery dates."""
    path = table_path(data_dir, "stored_orders")
    return kpis.delivery_times(
        analytics.extract_orders(spark, path, columns=kpis.ANALYTICS_COLUMNS)
    )


def order_delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery time and lateness for each delivered order."""
    return kpis.delivery_metrics(read_stored_orders(spark, data_dir))


def daily_kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table of orders, deliveries, late deliveries and mean delivery days per day."""
    daily_kpis = kpis.daily_kpi(read_stored_orders(spark, data_dir))
    return analytics.replace_analytics_table(
        daily_kpis, analytics.DAILY_TABLE, new_scratch_path(spark, "analytics")
    )


def seller_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table of the 500 sellers with the most late deliveries."""
    leaderboard = kpis.seller_leaderboard(
        kpis.seller_deliveries(read_stored_orders(spark, data_dir))
    )
    return analytics.replace_analytics_table(
        leaderboard, analytics.SELLER_TABLE, new_scratch_path(spark, "analytics")
    )


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipped, delivered and late orders per seller."""
    return kpis.seller_performance(read_stored_orders(spark, data_dir))


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly order funnel: approved, shipped, delivered, reviewed."""
    return fulfilment.order_funnel(read_stored_orders(spark, data_dir))


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly percentiles of approval, handling and transit durations."""
    return fulfilment.stage_durations(read_stored_orders(spark, data_dir))


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and value of orders awaiting delivery at the end of each day."""
    return fulfilment.daily_open_backlog(read_stored_orders(spark, data_dir))


def overdue_open_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = STATE_TAKEN_AT
) -> DataFrame:
    """List each seller's undelivered orders that are past their estimated delivery date."""
    return fulfilment.overdue_open_orders(read_stored_orders(spark, data_dir), as_of)


def milestone_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with missing or out-of-sequence milestones."""
    return fulfilment.milestone_anomalies(read_stored_orders(spark, data_dir))


def review_score_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery lateness."""
    return fulfilment.review_score_by_lateness(read_stored_orders(spark, data_dir))


def seller_deadline_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed shipping deadlines per seller and attribute late deliveries to the seller or carrier."""
    return sellers.deadline_compliance(read_stored_orders(spark, data_dir))


def seller_rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's trailing 30-day late-delivery rate alongside the marketplace rate."""
    return sellers.rolling_late_rate(read_stored_orders(spark, data_dir))


def monthly_worst_sellers(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the sellers with the most late deliveries in each month, with their previous month's rank."""
    return sellers.monthly_worst_sellers(read_stored_orders(spark, data_dir), limit)


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times per seller."""
    return sketches.delivery_percentiles(read_stored_orders(spark, data_dir))
