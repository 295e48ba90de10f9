"""Top-down forecast of each seller's weekly orders.

Most sellers have too few orders to estimate an individual trend, so the trend is fitted to the whole
marketplace and allocated to sellers by their recency-weighted share of orders.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.delivery import PURCHASE
from waybill.scratch import checkpointed

_TREND_HALF_LIFE_WEEKS = 13
_IRLS_ITERATIONS = 200
_SHARE_HALF_LIFE_WEEKS = 52


def forecast_seller_orders(orders: DataFrame, start: date, weeks: int = 4) -> DataFrame:
    """Forecast weekly orders per seller from ``start`` onwards using earlier purchases, and include the actuals."""
    start_sql = f"DATE '{start.isoformat()}'"
    weekly = checkpointed(
        orders.dropna(subset=["seller_id", PURCHASE])
        .groupBy(
            "seller_id",
            F.expr(
                f"int(floor(datediff(CAST({PURCHASE} AS date), {start_sql}) / 7)) AS week"
            ),
        )
        .agg(F.count("*").alias("orders"))
        .withColumn(
            "weight",
            F.expr(
                f"if(week < 0, orders * pow(2, week / {_SHARE_HALF_LIFE_WEEKS}), NULL)"
            ),
        )
    )
    # Safe to collect: there is one row per week, regardless of order volume.
    totals = (F.sum(name).alias(name) for name in ("orders", "weight"))
    history = weekly.where("week < 0").groupBy("week").agg(*totals).collect()
    market_forecast = forecast_market_trend(
        {row.week: row.orders for row in history}, weeks
    )
    total_weight = sum(row.weight for row in history) or 1.0

    actuals = ", ".join(f"sum(if(week = {week}, orders, 0))" for week in range(weeks))
    sellers = weekly.groupBy("seller_id").agg(
        F.sum("weight").alias("weight"), F.expr(f"array({actuals}) AS actuals")
    )
    seller_weeks = sellers.where("weight IS NOT NULL").selectExpr(
        "*", "posexplode(actuals) AS (week, actual_orders)"
    )
    return seller_weeks.select(
        "seller_id",
        F.expr(f"{start_sql} + 7 * week AS week_start"),
        (F.col("weight") / total_weight * F.get(F.lit(market_forecast), "week")).alias(
            "forecast_orders"
        ),
        "actual_orders",
    )


def forecast_market_trend(orders_by_week: dict[int, int], weeks: int) -> list[float]:
    """Extrapolate weekly totals, where -1 is the last observed week, to weeks 0, 1 and so on.

    Fits a linear trend by least absolute deviations, which is robust to outliers such as a sale week, with
    weights that decay with age. The oldest week may be incomplete, so it is used only if there is no other.
    """
    past_weeks = np.arange(min(min(orders_by_week, default=-1) + 1, -1), 0)
    order_counts = np.array(
        [orders_by_week.get(week, 0) for week in past_weeks.tolist()], float
    )
    if len(past_weeks) == 1:
        return order_counts.tolist() * weeks
    weights = recency_weights = np.exp2(past_weeks / _TREND_HALF_LIFE_WEEKS)
    for _ in range(_IRLS_ITERATIONS):
        coefficients = np.polyfit(past_weeks, order_counts, 1, w=np.sqrt(weights))
        weights = recency_weights / np.maximum(
            np.abs(order_counts - np.polyval(coefficients, past_weeks)), 1e-6
        )
    return np.maximum(np.polyval(coefficients, np.arange(weeks)), 0).tolist()
