"""Customer reports. The shop creates one customer record per order; ``customer_unique_id`` identifies the person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.delivery import DELIVERY, PURCHASE, is_late
from waybill.functions.text import is_not_blank
from waybill.functions.times import elapsed_days, month_of
from waybill.operators.components import connected_components
from waybill.operators.enrichment import consolidated_orders
from waybill.operators.joins import skew_join
from waybill.operators.ordering import OrderedGroups, preceding_min
from waybill.scratch import scratch_table
from waybill.sources.exports import Exports


def _select_non_blank(df: DataFrame, *columns: str) -> DataFrame:
    for column in columns:
        df = df.where(is_not_blank(column))
    return df.select(*columns)


def _customer_person_map(exports: Exports) -> DataFrame:
    return _select_non_blank(
        exports.customers, "customer_id", "customer_unique_id"
    ).toDF("customer_id", "person")


def _min_person_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.min("person").alias("person"))


def _orders_by_person(exports: Exports) -> DataFrame:
    joined = skew_join(
        exports.orders,
        _min_person_by_key(_customer_person_map(exports), "customer_id"),
        "customer_id",
        "left",
    )
    return consolidated_orders(joined, F.min("person").alias("person")).where(
        "person IS NOT NULL"
    )


def customer_cohorts(exports: Exports) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    active_months = (
        _orders_by_person(exports)
        .where(f"{PURCHASE} IS NOT NULL")
        .groupBy("person", month_of(PURCHASE).alias("month"))
        .agg(F.count("*").alias("orders"))
        .withColumn("cohort_month", F.expr("min(month) OVER (PARTITION BY person)"))
    )
    months_since = F.expr("int(months_between(month, cohort_month)) AS months_since")
    cohorts = active_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_people"), F.sum("orders").alias("order_count")
    )
    cohort_size = "first_value(active_people) OVER (PARTITION BY cohort_month ORDER BY months_since)"
    return cohorts.withColumn("retention", F.expr(f"active_people / {cohort_size}"))


def repurchase_after_delivery(exports: Exports, days: int = 90) -> DataFrame:
    """Count deliveries followed by a repeat purchase within ``days`` days, by delivery month and lateness.

    Each customer's purchases and deliveries are scanned together in descending time order, which finds
    the next purchase after each delivery without a self-join.
    """
    events = (
        _orders_by_person(exports)
        .withColumn("is_late", is_late().cast("int"))
        .selectExpr(
            "person",
            "order_id",
            "is_late",
            f"stack(2, true, {PURCHASE}, false, {DELIVERY}) AS (buys, time)",
        )
        .where("time IS NOT NULL")
    )
    # An order's delivery time can precede its own purchase time, so keep each purchase's successor as a fallback.
    events_desc = (
        OrderedGroups.of(
            events, ["person"], [F.desc("time"), "buys", F.desc("order_id")]
        )
        .with_columns(successor=preceding_min("if(buys, time, NULL)"))
        .with_columns(
            nearest=preceding_min("if(buys, struct(time, order_id, successor), NULL)")
        )
    )
    next_purchase = "if(nearest.order_id = order_id, nearest.successor, nearest.time)"
    deliveries = (
        events_desc.rows()
        .where("NOT buys")
        .withColumn("wait", elapsed_days("time", next_purchase))
    )
    return deliveries.groupBy(month_of("time").alias("delivery_month"), "is_late").agg(
        F.expr("count(*) AS delivered_orders"),
        F.expr(f"count_if(wait <= {days}) AS followed_orders"),
        F.expr(f"avg(if(wait <= {days}, wait, NULL)) AS mean_days_to_next"),
    )


def linked_customer_groups(exports: Exports) -> DataFrame:
    """Group customers into connected components, linked directly or transitively by shared review IDs."""
    components = connected_components(_review_links(exports))
    sizes = components.groupBy("root").agg(F.expr("count(*) + 1 AS group_size"))
    members = skew_join(components, sizes, "root").unionByName(
        sizes.selectExpr("*", "root AS node")
    )
    unique_customers = _select_non_blank(
        exports.customers, "customer_unique_id"
    ).distinct()
    return unique_customers.join(
        members, F.expr("customer_unique_id = node"), "left"
    ).selectExpr(
        "customer_unique_id",
        "coalesce(root, customer_unique_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _review_links(exports: Exports) -> DataFrame:
    """Build an edge list with the same connected components as linking all customers who share a review.

    Joins between customers, orders and reviews can be many-to-many. Each step links the person IDs for a key
    to their minimum and propagates only that ID to the next join, so the edge count stays linear.
    """
    reviews = _select_non_blank(exports.reviews, "order_id", "review_id").distinct()
    orders = _select_non_blank(exports.orders, "customer_id", "order_id").distinct()
    orders = _semi_join(orders, reviews, "order_id")
    by_customer = scratch_table(
        _semi_join(_customer_person_map(exports), orders, "customer_id")
    )
    by_order = scratch_table(
        skew_join(orders, _min_person_by_key(by_customer, "customer_id"), "customer_id")
    )
    by_review = skew_join(reviews, _min_person_by_key(by_order, "order_id"), "order_id")
    return (
        _link_to_min_person(by_customer, "customer_id")
        .union(_link_to_min_person(by_order, "order_id"))
        .union(_link_to_min_person(by_review, "review_id"))
    )


def _semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return skew_join(left, right.select(key).distinct(), key, "semi")


def _link_to_min_person(df: DataFrame, key: str) -> DataFrame:
    person_bounds = df.groupBy(key).agg(
        F.min("person").alias("least"), F.max("person").alias("greatest")
    )
    return skew_join(df, person_bounds.where("least != greatest"), key).select(
        "person", "least"
    )
