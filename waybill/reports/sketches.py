"""Approximate reports that shuffle fixed-size sketches instead of raw values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.delivery import DELIVERY, PURCHASE, seller_key
from waybill.functions.payload import with_payload_values
from waybill.functions.times import day_of, elapsed_days
from waybill.operators.calendar import explode_trailing_periods
from waybill.operators.events import complete_events
from waybill.operators.totals import cube_totals
from waybill.vocabulary import ORDER_CREATED

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# 2^14 registers take 8 KB and give a standard error of 0.8%.
_HLL_BITS = 14
# A frequent-items sketch of this size has a count error below 0.1% of its input rows.
_TRACKED_KEYS = 3000
# Partial sketches from the scan are pre-merged in this many groups, so no single task merges them all.
_MERGE_GROUPS = 256
# At most this many keys of one kind can each account for 0.5% of the rows.
_MAX_NOISY_KEYS = 200


def delivery_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of days from purchase to delivery for each seller."""
    durations = orders.withColumn("days", elapsed_days(PURCHASE, DELIVERY)).where(
        "days IS NOT NULL"
    )
    seller_stats = durations.groupBy(seller_key()).agg(
        F.count("*").alias("order_count"),
        F.percentile_approx("days", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY).alias(
            "days"
        ),
    )
    return seller_stats.selectExpr(
        "seller_id",
        "order_count",
        "days[0] AS p50_days",
        "days[1] AS p90_days",
        "days[2] AS p99_days",
    )


def distinct_buyers(feed: DataFrame) -> DataFrame:
    """Estimate distinct buyers by month and state. Totals union the sketches to avoid double counting."""
    created_events = complete_events(feed).where(f"event_type = '{ORDER_CREATED}'")
    buyer_sketches = (
        with_payload_values(created_events, "customer_unique_id", "customer_state")
        .where("customer_unique_id IS NOT NULL")
        .fillna({"customer_state": "unknown"})
        .groupBy(
            F.expr("left(CAST(event_time AS string), 7) AS order_month"),
            "customer_state",
        )
        .agg(
            F.count("*").alias("arrivals"),
            _distinct_sketch("customer_unique_id").alias("sketch"),
        )
    )
    return cube_totals(
        buyer_sketches,
        ["order_month", "customer_state"],
        F.expr("coalesce(sum(arrivals), 0) AS arrival_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS buyers"),
    )


def _distinct_sketch(column: str) -> Column:
    # Hash first: the sketch ignores empty strings, which must count as a value here.
    return F.hll_sketch_agg(F.xxhash64(column), _HLL_BITS)


def daily_order_sketches(feed: DataFrame) -> DataFrame:
    """Build a storable arrival count and HLL sketch per event date. The active-order reports need only these."""
    events_by_date = complete_events(feed).groupBy(
        day_of("event_time").alias("event_date")
    )
    return events_by_date.agg(
        F.count("*").alias("arrival_count"),
        _distinct_sketch("order_id").alias("sketch"),
    )


def active_orders(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct active orders for each event date and its trailing window of ``days`` days."""
    trailing = (
        explode_trailing_periods(sketches, "event_date", days)
        .groupBy(F.col("period_end").alias("event_date"))
        .agg(
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(sketch)) AS active_orders_{days}d"
            )
        )
    )
    daily = sketches.selectExpr(
        "event_date", "arrival_count", "hll_sketch_estimate(sketch) AS active_orders"
    )
    return daily.join(trailing, "event_date")


def active_orders_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated number of distinct active orders in an inclusive date range."""
    in_range = sketches.where(F.col("event_date").between(start_date, end_date))
    return in_range.selectExpr(
        "hll_sketch_estimate(hll_union_agg(sketch)) AS active_orders"
    )


def noisy_keys(feed: DataFrame) -> DataFrame:
    """Find the heavy hitters among the feed's order, seller and product keys in a single scan.

    The 0.75% threshold reports every key with at least 1% of the rows and none with under 0.5%.
    """
    keys = with_payload_values(feed, "seller_id", "product_id").selectExpr(
        "stack(3, 'order', order_id, 'seller', seller_id, 'product', product_id) AS (key_kind, key_value)"
    )
    return (
        keys.groupBy("key_kind", F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr("count(*) AS events"),
            F.expr(f"approx_top_k_accumulate(key_value, {_TRACKED_KEYS}) AS sketch"),
        )
        .groupBy("key_kind")
        .agg(
            F.expr("sum(events) AS events"),
            F.expr(f"approx_top_k_combine(sketch, {_TRACKED_KEYS}) AS sketch"),
        )
        .selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {_MAX_NOISY_KEYS})) AS (key_value, estimated_events)",
        )
        .where("key_value IS NOT NULL AND estimated_events >= 0.0075 * events")
        .select("key_kind", "key_value", "estimated_events")
    )
