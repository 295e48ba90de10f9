"""Separate seller effects from regional effects on delivery time.

Delivery days are modelled by ridge regression as the global mean plus a seller effect plus a state
effect. Orders are first aggregated to one *cell* per seller and state, which holds the sufficient
statistics for the normal equations. Seller effects can be derived from the state effects, so only the
state equations are solved, using conjugate gradients with one pass over the cells per iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.delivery import event_time_if
from waybill.functions.payload import with_payload_values
from waybill.functions.times import calendar_days
from waybill.operators.events import complete_events
from waybill.operators.joins import skew_join
from waybill.operators.linear_systems import conjugate_gradients
from waybill.operators.state import BY_ARRIVAL, to_patches, patch_aggregates
from waybill.scratch import scratch_table
from waybill.vocabulary import DELIVERED_TO_CUSTOMER, ORDER_CREATED

_FACTORS = ["seller_id", "customer_state"]


def adjusted_delivery_days(feed: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Return the order count, raw mean days and adjusted days (global mean plus effect) per seller and per state."""
    if not penalty > 0:
        raise ValueError(
            f"Only a positive penalty makes the effects unique, got {penalty}"
        )
    cells = scratch_table(_aggregate_by_seller_and_state(feed))
    global_mean = cells.selectExpr("sum(days) / sum(orders)").first()[0] or 0.0
    cells = cells.withColumn("excess", F.col("days") - global_mean * F.col("orders"))
    fitted = skew_join(
        cells,
        _solve_state_effects(cells, penalty).toDF("customer_state", "state_effect"),
        "customer_state",
    )

    def summarise_factor(kind: str, factor_col: str, effect_expr: str) -> DataFrame:
        return fitted.groupBy(
            F.lit(kind).alias("factor_kind"), F.col(factor_col).alias("factor_value")
        ).agg(
            F.expr("sum(orders) AS order_count"),
            F.expr("sum(days) / sum(orders) AS mean_days"),
            (F.expr(effect_expr) + global_mean).alias("adjusted_days"),
        )

    sellers = summarise_factor(
        "seller",
        "seller_id",
        f"sum(excess - orders * state_effect) / (sum(orders) + {penalty}D)",
    )
    return sellers.union(
        summarise_factor("state", "customer_state", "max(state_effect)")
    )


def _aggregate_by_seller_and_state(feed: DataFrame) -> DataFrame:
    events = to_patches(
        with_payload_values(complete_events(feed), *_FACTORS), BY_ARRIVAL, _FACTORS
    )
    orders = events.groupBy("order_id").agg(
        *patch_aggregates(_FACTORS),
        F.min(event_time_if(ORDER_CREATED)).alias("created_at"),
        F.max(event_time_if(DELIVERED_TO_CUSTOMER)).alias("delivered_at"),
    )
    grouped = orders.dropna().groupBy(*_FACTORS)
    return grouped.agg(
        F.count("*").alias("orders"),
        F.sum(calendar_days("created_at", "delivered_at")).alias("days"),
    )


def _solve_state_effects(cells: DataFrame, penalty: float) -> DataFrame:
    cells = cells.withColumnRenamed("customer_state", "unknown")

    def sum_residuals(amounts: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Fit seller effects to the cells' ``amount`` and sum the residuals per state as ``left``."""
        seller_effects = amounts.groupBy("seller_id").agg(
            F.expr(f"sum(amount) / (sum(orders) + {penalty}D) AS effect")
        )
        by_state = skew_join(amounts, seller_effects, "seller_id").groupBy("unknown")
        return by_state.agg(
            F.expr("sum(amount - orders * effect) AS left"), *extra_aggs
        )

    def matvec(effects: DataFrame) -> DataFrame:
        amounts = skew_join(cells, effects, "unknown").withColumn(
            "amount", F.expr("orders * value")
        )
        residuals = sum_residuals(amounts, F.max("value").alias("value"))
        return residuals.select("unknown", F.col("left") + penalty * F.col("value"))

    equations = sum_residuals(
        cells.withColumnRenamed("excess", "amount"),
        (F.sum("orders") + penalty).alias("scale"),
    )
    return conjugate_gradients(
        scratch_table(equations.withColumnRenamed("left", "target")), matvec
    )
