"""Reports on seller performance over time, computed from stored order state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.delivery import CARRIER, DEADLINE, DELIVERY, is_late
from waybill.functions.times import day_of, elapsed_hours, month_of
from waybill.operators.calendar import explode_trailing_periods
from waybill.operators.kpis import (
    filter_delivered,
    delivery_measures,
    worst_seller_sort_order,
)
from waybill.operators.ordering import OrderedGroups, row_number


def deadline_compliance(orders: DataFrame) -> DataFrame:
    """Count each seller's missed shipping deadlines, and late deliveries split by whether the deadline was met."""
    shipped = orders.dropna(subset=["seller_id", DEADLINE, CARRIER]).withColumns(
        {"hours_over": elapsed_hours(DEADLINE, CARRIER), "is_late": is_late()}
    )
    return shipped.groupBy("seller_id").agg(
        F.expr("count(*) AS shipped_orders"),
        F.expr("count_if(hours_over > 0) AS missed_deadlines"),
        F.expr("avg(if(hours_over > 0, hours_over, NULL)) AS mean_hours_over"),
        F.expr("count_if(is_late AND hours_over > 0) AS late_by_seller"),
        F.expr("count_if(is_late AND hours_over <= 0) AS late_by_carrier"),
    )


def rolling_late_rate(orders: DataFrame, days: int = 30) -> DataFrame:
    """Compute seller and marketplace late rates over the trailing ``days`` days, per seller and delivery date."""
    daily = (
        filter_delivered(orders)
        .groupBy("seller_id", day_of(DELIVERY).alias("delivery_date"))
        .agg(*delivery_measures())
    )
    market_daily = daily.groupBy("delivery_date").agg(
        F.sum("delivered_orders").alias("delivered"),
        F.sum("late_deliveries").alias("late"),
    )
    market_rates = (
        explode_trailing_periods(market_daily, "delivery_date", days)
        .groupBy(F.col("period_end").alias("delivery_date"))
        .agg(F.expr("sum(late) / sum(delivered) AS market_rate"))
    )
    window = (
        Window.partitionBy("seller_id")
        .orderBy(F.unix_date("delivery_date"))
        .rangeBetween(1 - days, 0)
    )
    seller_totals = daily.where("seller_id IS NOT NULL").withColumns(
        {
            "delivered": F.sum("delivered_orders").over(window),
            "late": F.sum("late_deliveries").over(window),
        }
    )
    # Safe to broadcast: the marketplace rates have one row per calendar day.
    return seller_totals.join(F.broadcast(market_rates), "delivery_date").selectExpr(
        "seller_id",
        "delivery_date",
        f"delivered AS delivered_{days}d",
        f"late AS late_{days}d",
        f"late / delivered AS late_rate_{days}d",
        f"market_rate AS market_late_rate_{days}d",
    )


def monthly_worst_sellers(orders: DataFrame, limit: int = 20) -> DataFrame:
    """Return each month's sellers with the most late deliveries, with their previous-month rank among all sellers."""
    monthly = (
        filter_delivered(orders)
        .where("seller_id IS NOT NULL")
        .groupBy(month_of(DELIVERY).alias("delivery_month"), "seller_id")
        .agg(*delivery_measures())
        .drop("avg_delivery_days")
    )
    by_month = OrderedGroups.of(monthly, ["delivery_month"], worst_seller_sort_order())
    seller_window = "OVER (PARTITION BY seller_id ORDER BY delivery_month)"
    is_consecutive_month = (
        f"lag(delivery_month) {seller_window} = add_months(delivery_month, -1)"
    )
    ranked = by_month.with_columns(seller_rank=row_number()).rows()
    return ranked.selectExpr(
        "delivery_month",
        "seller_id",
        "seller_rank",
        "delivered_orders",
        "late_deliveries",
        f"if({is_consecutive_month}, lag(seller_rank) {seller_window}, NULL) AS previous_rank",
    ).where(f"seller_rank <= {limit}")
