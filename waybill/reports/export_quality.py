"""Data quality checks to run on the shop exports before building events from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.text import is_not_blank
from waybill.functions.times import parse_time
from waybill.operators.events import (
    ITEM_EVENT_TIMES,
    ORDER_EVENT_TIMES,
    REVIEW_EVENT_TIMES,
    unpivot_times,
)
from waybill.sources.exports import Exports

# (child table, key column, parent table); the key column has the same name in both tables.
FOREIGN_KEYS = (
    ("raw_items", "order_id", "raw_orders"),
    ("raw_payments", "order_id", "raw_orders"),
    ("raw_reviews", "order_id", "raw_orders"),
    ("raw_orders", "customer_id", "raw_customers"),
    ("raw_items", "seller_id", "raw_sellers"),
    ("raw_items", "product_id", "raw_products"),
    ("raw_products", "product_category_name", "raw_translations"),
)


def invalid_event_times(exports: Exports) -> DataFrame:
    """Return timestamps that are present but unparseable and therefore produce no event."""
    sources = (
        (exports.orders, ORDER_EVENT_TIMES),
        (exports.items, ITEM_EVENT_TIMES),
        (exports.reviews, REVIEW_EVENT_TIMES),
    )
    output_columns = (
        "order_id AS original_order_id",
        "event_type",
        "event_time AS raw_time",
    )
    raw_times = reduce(
        DataFrame.union,
        (unpivot_times(df, times).selectExpr(*output_columns) for df, times in sources),
    )
    return raw_times.where(parse_time("raw_time").isNull())


def foreign_key_audit(exports: Exports) -> DataFrame:
    """For each foreign key, count child rows with a blank key, no parent row, or multiple parent rows.

    Both tables are aggregated by key value instead of joined, so duplicate keys can't cause fan-out.
    """
    tables = exports.by_name()
    # A zero-count placeholder row keeps a foreign key in the report when both its tables are empty.
    placeholder = exports.orders.sparkSession.range(1, numPartitions=1)
    union_inputs = []
    for child, column, parent in FOREIGN_KEYS:
        key = (F.lit(child), F.lit(column))
        value = F.when(is_not_blank(column), F.col(column))
        union_inputs += [
            tables[child].select(*key, value, F.lit(1), F.lit(0)),
            tables[parent].select(*key, value, F.lit(0), F.lit(1)),
            placeholder.select(*key, F.lit(None), F.lit(0), F.lit(0)),
        ]
    is_orphan = "value IS NOT NULL AND parents = 0"
    return (
        reduce(DataFrame.union, union_inputs)
        .toDF("child_table", "child_column", "value", "children", "parents")
        .groupBy("child_table", "child_column", "value")
        .agg(F.sum("children").alias("children"), F.sum("parents").alias("parents"))
        .groupBy("child_table", "child_column")
        .agg(
            F.expr("sum(children) AS child_rows"),
            F.expr("sum(if(value IS NULL, children, 0)) AS blank_rows"),
            F.expr(f"sum(if({is_orphan}, children, 0)) AS orphan_rows"),
            F.expr(
                "sum(if(value IS NOT NULL AND parents > 1, children, 0)) AS ambiguous_rows"
            ),
            F.expr(f"count_if({is_orphan}) AS orphan_keys"),
        )
    )


def payment_reconciliation(exports: Exports) -> DataFrame:
    """Return orders whose payments don't match item price plus freight, or that are missing payments or items."""
    due = exports.items.selectExpr(
        "order_id", "coalesce(price, 0) + coalesce(freight_value, 0) AS due"
    )
    paid = exports.payments.selectExpr("order_id", "coalesce(payment_value, 0) AS paid")
    finding = """
        CASE WHEN amount_paid IS NULL THEN 'no_payment'
             WHEN amount_due IS NULL THEN 'no_items'
             WHEN difference > 0 THEN 'overpaid'
             WHEN difference < 0 THEN 'underpaid'
        END
    """
    return (
        due.unionByName(paid, allowMissingColumns=True)
        .where(is_not_blank("order_id"))
        .groupBy("order_id")
        .agg(
            F.expr("CAST(sum(due) AS decimal(18,2)) AS amount_due"),
            F.expr("CAST(sum(paid) AS decimal(18,2)) AS amount_paid"),
            F.expr(
                "CAST(coalesce(sum(paid), 0) - coalesce(sum(due), 0) AS decimal(18,2)) AS difference"
            ),
        )
        .withColumn("finding", F.expr(finding))
        .where("finding IS NOT NULL")
    )
