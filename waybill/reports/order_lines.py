"""Reports over all exported order lines. Order state only stores each order's first line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.delivery import DELIVERY, is_late, money_sum, valid_review_score
from waybill.functions.text import is_not_blank
from waybill.operators.enrichment import consolidated_orders, first_line
from waybill.operators.joins import skew_join
from waybill.operators.kpis import filter_delivered
from waybill.sources.exports import Exports


def multi_seller_attribution(exports: Exports) -> DataFrame:
    """Compare each seller's delivered and late order counts under any-line and first-line attribution."""
    lines = exports.items.where(is_not_blank("seller_id"))
    attribution = lines.groupBy("order_id").agg(
        first_line("seller_id")["seller_id"].alias("credited_to"),
        F.expr("min(seller_id) != max(seller_id) AS is_shared"),
    )
    orders = filter_delivered(consolidated_orders(exports.orders)).select(
        "order_id", is_late().alias("is_late")
    )
    order_sellers = lines.select("order_id", "seller_id").distinct()
    joined = skew_join(order_sellers, orders.join(attribution, "order_id"), "order_id")
    return joined.groupBy("seller_id").agg(
        F.expr("count(*) AS involved_orders"),
        F.expr("count_if(is_late) AS involved_late"),
        F.expr("count_if(seller_id = credited_to) AS credited_orders"),
        F.expr("count_if(seller_id = credited_to AND is_late) AS credited_late"),
        F.expr("count_if(is_shared) AS shared_orders"),
    )


def category_scorecard(exports: Exports) -> DataFrame:
    """Aggregate revenue, late deliveries and review scores by English category name.

    Each lookup table is reduced to one row per join key first, so duplicate keys can't fan out order lines.
    """
    translations = exports.translations.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("product_category")
    )
    categories = (
        skew_join(exports.products, translations, "product_category_name")
        .groupBy("product_id")
        .agg(F.min("product_category").alias("product_category"))
    )
    order_category_totals = (
        skew_join(exports.items, categories, "product_id", "left")
        .fillna({"product_category": "unknown"})
        .groupBy("order_id", "product_category")
        .agg(F.count("*").alias("lines"), F.sum("price").alias("price"))
    )
    scores = exports.reviews.groupBy("order_id").agg(
        F.avg(valid_review_score()).alias("score")
    )
    orders = consolidated_orders(exports.orders).join(scores, "order_id", "left")
    return (
        skew_join(order_category_totals, orders, "order_id")
        .groupBy("product_category")
        .agg(
            F.sum("lines").alias("line_count"),
            money_sum("price").alias("revenue"),
            F.count("*").alias("order_count"),
            F.count(DELIVERY).alias("delivered_orders"),
            F.count_if(is_late()).alias("late_orders"),
            F.avg("score").alias("avg_review_score"),
        )
    )
