"""Delivery KPIs computed from order state.

Delivery time is intentionally measured in two ways. The KPI summary averages elapsed time and counts
orders by display status. The daily, seller and region tables average calendar days and count every
order with a delivery timestamp, regardless of status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.delivery import (
    CARRIER,
    DELIVERY,
    ESTIMATE,
    PURCHASE,
    delivery_days,
    is_late,
    seller_key,
)
from waybill.functions.times import (
    SECONDS_PER_DAY,
    day_of,
    elapsed_days,
    exact_seconds_between,
)
from waybill.operators.ordering import top

LEADERBOARD_SIZE = 500

# Order state columns required by the delivery reports and by a table refresh, respectively.
ANALYTICS_COLUMNS = ("order_id", "seller_id", PURCHASE, DELIVERY, ESTIMATE)
REFRESH_COLUMNS = (*ANALYTICS_COLUMNS, CARRIER)

DAILY_COUNTS = ("orders_created", "orders_delivered", "late_deliveries")

_COUNTED_STATUSES = {
    "delivered_orders": "DELIVERED",
    "shipped_orders": "SHIPPED",
    "approved_orders": "APPROVED",
    "created_orders": "CREATED",
}
SUMMARY_COUNTS = (
    "total_orders",
    *_COUNTED_STATUSES,
    "late_deliveries",
    "timed_deliveries",
)
SUMMARY_TOTALS = (*SUMMARY_COUNTS, "delivery_seconds")


def filter_delivered(orders: DataFrame) -> DataFrame:
    """Return orders with a delivery timestamp, regardless of status."""
    return orders.where(f"{DELIVERY} IS NOT NULL")


def _order_times() -> list[Column]:
    aliases = {
        PURCHASE: "created_ts",
        DELIVERY: "delivered_ts",
        ESTIMATE: "estimated_ts",
    }
    return [
        F.col("order_id"),
        seller_key(),
        *(F.col(column).alias(alias) for column, alias in aliases.items()),
    ]


def delivery_times(orders: DataFrame) -> DataFrame:
    """Return each order's seller, purchase and delivery timestamps and dates, and estimated delivery time."""
    dates = [
        day_of(PURCHASE).alias("created_date"),
        day_of(DELIVERY).alias("delivered_date"),
    ]
    return orders.select(*_order_times(), *dates)


def delivery_metrics(orders: DataFrame) -> DataFrame:
    """Return each delivered order's delivery duration, in calendar and elapsed days, and a late flag."""
    return filter_delivered(orders).select(
        *_order_times(),
        delivery_days().alias("delivery_days"),
        elapsed_days(PURCHASE, DELIVERY).alias("elapsed_days"),
        is_late().cast("int").alias("is_late"),
    )


def daily_kpi(orders: DataFrame, weight: str = "1") -> DataFrame:
    """Aggregate orders by purchase date, and deliveries, late deliveries and average days by delivery date.

    Each order is unpivoted into a row per date, so this needs one scan and no join. Dates with no activity
    are omitted. ``weight`` is each order's contribution to the counts; -1 retracts an outdated version.
    """
    purchase_values = f"CAST({PURCHASE} AS date), weight, 0, 0, CAST(NULL AS int)"
    delivery_values = (
        f"CAST({DELIVERY} AS date), 0, weight, if(is_late, weight, 0), days"
    )
    return (
        orders.withColumns(
            {"weight": F.expr(weight), "is_late": is_late(), "days": delivery_days()}
        )
        .selectExpr(
            f"stack(2, {purchase_values}, {delivery_values}) AS (event_date, {', '.join(DAILY_COUNTS)}, days)"
        )
        .where("event_date IS NOT NULL")
        .groupBy("event_date")
        .agg(
            *(F.sum(name).alias(name) for name in DAILY_COUNTS),
            F.avg("days").alias("avg_delivery_days"),
        )
    )


def delivery_measures() -> list[Column]:
    """Return aggregate expressions for delivered orders, late deliveries and average calendar days."""
    return [
        F.count(DELIVERY).alias("delivered_orders"),
        F.count_if(is_late()).alias("late_deliveries"),
        F.avg(delivery_days()).alias("avg_delivery_days"),
    ]


def seller_deliveries(orders: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute the delivery measures and any extra aggregates for each seller with a delivery."""
    return (
        filter_delivered(orders)
        .groupBy(seller_key())
        .agg(*delivery_measures(), *extra_aggregates)
    )


def seller_performance(orders: DataFrame) -> DataFrame:
    """Compute the shipped order count and delivery measures for each seller with a shipment or delivery."""
    fulfilled = orders.where(f"{CARRIER} IS NOT NULL OR {DELIVERY} IS NOT NULL")
    return fulfilled.groupBy(seller_key()).agg(
        F.count(CARRIER).alias("shipped_orders"), *delivery_measures()
    )


def region_deliveries(orders: DataFrame) -> DataFrame:
    """Compute the delivery measures for each ``customer_state`` with a delivery."""
    delivered_with_region = filter_delivered(orders).where("customer_state IS NOT NULL")
    return delivered_with_region.groupBy("customer_state").agg(*delivery_measures())


def worst_seller_sort_order() -> list[Column]:
    """Return the seller report sort order: most late deliveries, then most deliveries, then seller id."""
    return [F.desc("late_deliveries"), F.desc("delivered_orders"), F.asc("seller_id")]


def seller_leaderboard(sellers: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Rank the worst-performing sellers from :func:`seller_deliveries`, filling null averages with zero."""
    ranked = top(sellers, worst_seller_sort_order(), size, "seller_rank").fillna(
        {"avg_delivery_days": 0}
    )
    return ranked.select("seller_id", "seller_rank", *sellers.drop("seller_id").columns)


def summary_totals(orders: DataFrame) -> DataFrame:
    """Aggregate orders into one row of additive totals for the summary: counts and delivery seconds."""
    delivery_seconds = exact_seconds_between(PURCHASE, DELIVERY)
    return orders.agg(
        F.count("*").alias("total_orders"),
        *(
            F.expr(f"count_if(status = '{status}') AS {name}")
            for name, status in _COUNTED_STATUSES.items()
        ),
        F.count_if(is_late()).alias("late_deliveries"),
        F.count(delivery_seconds).alias("timed_deliveries"),
        F.sum(delivery_seconds).alias("delivery_seconds"),
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Sum any number of :func:`summary_totals` rows into one."""
    return totals.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in SUMMARY_TOTALS)
    )


def update_totals(
    totals: DataFrame, old_orders: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Incrementally update the summary totals by retracting old order versions and adding the new ones."""
    retractions = summary_totals(old_orders).selectExpr(
        *(f"-{name} AS {name}" for name in SUMMARY_TOTALS)
    )
    return merge_totals(
        totals.select(*SUMMARY_TOTALS)
        .unionByName(retractions)
        .unionByName(summary_totals(new_orders))
    )


def mean_elapsed_days() -> Column:
    """Return the average days from purchase to delivery, computed from a :func:`summary_totals` row."""
    return F.expr(
        f"try_divide(CAST(delivery_seconds AS double), timed_deliveries) / {SECONDS_PER_DAY}"
    )


def summary_from_totals(totals: DataFrame) -> DataFrame:
    """Build the KPI summary from a :func:`summary_totals` row."""
    avg_days = mean_elapsed_days().alias("avg_delivery_days")
    return totals.select(
        "total_orders", *_COUNTED_STATUSES, avg_days, "late_deliveries"
    )


def kpi_summary(orders: DataFrame) -> DataFrame:
    """Compute order counts by display status, average elapsed delivery days and late deliveries."""
    return summary_from_totals(summary_totals(orders))
