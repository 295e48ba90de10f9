"""Fulfilment reports on approval, shipment and delivery, computed from stored order state."""

from __future__ import annotations

from datetime import datetime
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.delivery import (
    APPROVAL,
    CARRIER,
    DELIVERY,
    ESTIMATE,
    PURCHASE,
    is_terminated,
    seller_key,
    valid_review_score,
)
from waybill.functions.times import calendar_days, month_of, time_literal
from waybill.operators.calendar import daily_running_totals
from waybill.operators.ordering import OrderedGroups, row_number, running_sum

_FUNNEL_STEPS = {
    "approved_orders": APPROVAL,
    "shipped_orders": CARRIER,
    "delivered_orders": DELIVERY,
    "reviewed_orders": "review_score",
}

# Stage -> (start milestone, end milestone, anomaly reported when the end precedes the start).
_STAGES = {
    "approval": (PURCHASE, APPROVAL, "approved_before_purchase"),
    "handling": (APPROVAL, CARRIER, "shipped_before_approval"),
    "transit": (CARRIER, DELIVERY, "delivered_before_shipment"),
    "total": (PURCHASE, DELIVERY, "delivered_before_purchase"),
}

_PERCENTILES = (50, 90, 99)


def _purchased_orders(orders: DataFrame) -> DataFrame:
    return orders.where(f"{PURCHASE} IS NOT NULL").withColumn(
        "purchase_month", month_of(PURCHASE)
    )


def order_funnel(orders: DataFrame) -> DataFrame:
    """Per purchase month, count orders that completed each step and all prior steps, and those that skipped one."""
    step_reached = [f"isnotnull({column})" for column in _FUNNEL_STEPS.values()]
    funnel_conditions = accumulate(step_reached, "{} AND {}".format)
    has_skipped_step = " OR ".join(
        f"({later} AND NOT {earlier})" for earlier, later in pairwise(step_reached)
    )
    by_month = _purchased_orders(orders).groupBy("purchase_month")
    return by_month.agg(
        F.count("*").alias("created_orders"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in zip(_FUNNEL_STEPS, funnel_conditions)
        ),
        F.expr(f"count_if({has_skipped_step}) AS skipped_step_orders"),
    )


def stage_durations(orders: DataFrame) -> DataFrame:
    """Compute the mean and exact nearest-rank percentile durations, in seconds, by purchase month and stage.

    Spark's exact ``percentile`` collects a group's values in one task. This builds a frequency table
    instead and takes the first duration whose cumulative count reaches the percentile's rank.
    """
    group_keys = ["purchase_month", "stage"]
    stack_args = ", ".join(
        f"'{stage}', {end} - {start}" for stage, (start, end, _) in _STAGES.items()
    )
    frequencies = (
        _purchased_orders(orders)
        .selectExpr(
            "purchase_month", f"stack({len(_STAGES)}, {stack_args}) AS (stage, span)"
        )
        .where("span >= INTERVAL 0 SECONDS")
        .groupBy(*group_keys, F.expr("CAST(span AS bigint) AS seconds"))
        .agg(F.count("*").alias("orders"))
    )
    durations = OrderedGroups.of(frequencies, group_keys, ["seconds"])
    totals = (
        durations.rows().groupBy(*group_keys).agg(F.sum("orders").alias("order_count"))
    )
    cumulative_counts = durations.with_columns(reached=running_sum("orders")).rows()
    # Safe to broadcast: the totals have at most four rows per calendar month.
    by_stage = cumulative_counts.join(F.broadcast(totals), group_keys).groupBy(
        *group_keys, "order_count"
    )
    return by_stage.agg(
        F.expr("sum(CAST(seconds AS double) * orders) / order_count AS mean_seconds"),
        *(
            F.expr(
                f"min(if(100 * reached >= {p} * order_count, seconds, NULL)) AS p{p}_seconds"
            )
            for p in _PERCENTILES
        ),
    )


def daily_open_backlog(orders: DataFrame) -> DataFrame:
    """Compute daily open orders, overdue orders and open order value from the first purchase date to the last.

    Each order emits three delta rows (opened, due, closed) instead of one row for every day it is open.
    """
    eligible_orders = _purchased_orders(orders).where(~is_terminated())
    intervals = eligible_orders.selectExpr(
        f"CAST({PURCHASE} AS date) AS opened",
        f"if({DELIVERY} IS NULL, NULL, CAST(greatest({DELIVERY}, {PURCHASE}) AS date)) AS closed",
        f"if({ESTIMATE} IS NULL, NULL, CAST(greatest({ESTIMATE}, {PURCHASE}) AS date)) AS due",
        "coalesce(total_price, 0) AS price",
    ).withColumn(
        "overdue", F.expr("int(due IS NOT NULL AND coalesce(due < closed, true))")
    )
    deltas = intervals.selectExpr(
        """stack(3, opened, 1, 0, price, due, 0, overdue, NULL, closed, -1, -overdue, -price)
           AS (day, open_orders, overdue_orders, open_value)"""
    )
    start_date, end_date = intervals.agg(F.min("opened"), F.max("opened")).first()
    totals = daily_running_totals(
        deltas,
        start_date,
        end_date,
        measures=["open_orders", "overdue_orders", "open_value"],
    )
    return totals.selectExpr(
        "day AS backlog_date",
        "open_orders",
        "overdue_orders",
        "CAST(open_value AS decimal(18,2)) AS open_value",
    )


def overdue_open_orders(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return open orders past their delivery estimate, with the pending step and a per-seller priority rank."""
    waiting_for = f"""
        CASE WHEN {CARRIER} IS NOT NULL THEN 'delivery'
             WHEN {APPROVAL} IS NOT NULL THEN 'shipment'
             ELSE 'payment'
        END AS waiting_for
    """
    overdue = (
        orders.withColumn("as_of", time_literal(as_of))
        .where(F.expr(f"{DELIVERY} IS NULL AND {ESTIMATE} < as_of") & ~is_terminated())
        .select(
            "order_id",
            seller_key(),
            F.expr(waiting_for),
            calendar_days(ESTIMATE, "as_of").alias("days_overdue"),
        )
    )
    by_seller = OrderedGroups.of(
        overdue, ["seller_id"], [F.desc("days_overdue"), "order_id"]
    )
    return by_seller.with_columns(seller_priority=row_number()).rows()


def milestone_anomalies(orders: DataFrame) -> DataFrame:
    """Return one row per order and anomaly for missing or out-of-sequence milestones."""
    checks = [
        f"'missing_purchase', {PURCHASE} IS NULL, NULL",
        f"'delivered_without_shipment', {DELIVERY} IS NOT NULL AND {CARRIER} IS NULL, NULL",
        *(
            f"'{anomaly}', {end} < {start}, CAST({start} - {end} AS bigint)"
            for start, end, anomaly in _STAGES.values()
        ),
    ]
    stack_expr = (
        f"stack({len(checks)}, {', '.join(checks)}) AS (anomaly, found, gap_seconds)"
    )
    return orders.selectExpr("order_id", stack_expr).where("found").drop("found")


def review_score_by_lateness(orders: DataFrame) -> DataFrame:
    """Aggregate review scores by delivery lateness band. Scores of 1 or 2 count as low."""
    band = f"""
        CASE WHEN {DELIVERY} IS NULL THEN 'undelivered'
             WHEN {ESTIMATE} IS NULL THEN 'no_estimate'
             WHEN {DELIVERY} <= {ESTIMATE} THEN 'on_time'
             WHEN days_late <= 2 THEN 'late_0_2'
             WHEN days_late <= 7 THEN 'late_3_7'
             ELSE 'late_8_plus'
        END AS lateness_band
    """
    scored = orders.withColumns(
        {"days_late": calendar_days(ESTIMATE, DELIVERY), "score": valid_review_score()}
    )
    return scored.groupBy(F.expr(band)).agg(
        F.count("*").alias("order_count"),
        F.count("score").alias("reviewed_orders"),
        F.avg("score").alias("avg_review_score"),
        F.expr("avg(int(score <= 2)) AS low_score_share"),
    )
