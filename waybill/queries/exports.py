"""Queries over the eight shop exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from waybill.operators import enrichment, kpis
from waybill.operators.ids import build_id_maps
from waybill.plans import backfill, event_log
from waybill.plans.id_maps import write_id_maps
from waybill.plans.typed_exports import load_exports
from waybill.reports import customers, export_quality, order_lines
from waybill.schemas import EVENT
from waybill.scratch import new_scratch_path
from waybill.sources.exports import (
    Exports,
    read_csv_exports,
    read_export_tables,
    write_csv_exports,
)
from waybill.sources.tables import read_table, replace_table

_SHOWN_PAYLOAD_KEYS = (
    "customer_id",
    "seller_id",
    "product_category",
    "total_price",
    "payment_value",
    "terminal_status",
    "review_id",
    "review_score",
)


def _round_trip_csv(spark: SparkSession, data_dir: str) -> Exports:
    csv_dir = new_scratch_path(spark, "csv-exports")
    write_csv_exports(read_export_tables(spark, data_dir), csv_dir)
    return read_csv_exports(spark, csv_dir)


def build_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the id maps and sorted event log from CSV exports, and return the log with selected payload fields."""
    log = event_log.build_event_log(
        _round_trip_csv(spark, data_dir),
        new_scratch_path(spark, "event-log"),
        gzip=True,
    )
    return log.rows.select(*EVENT, *_SHOWN_PAYLOAD_KEYS)


def load_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports into typed tables and return their column profile."""
    return load_exports(
        _round_trip_csv(spark, data_dir), new_scratch_path(spark, "typed-exports")
    )


def export_id_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six maps from source ids to readable ids and return their union."""
    id_maps = build_id_maps(read_export_tables(spark, data_dir))
    write_id_maps(spark, id_maps, new_scratch_path(spark, "id-maps"))
    combined = reduce(
        DataFrame.union,
        (id_map.selectExpr(f"'{name}'", "*") for name, id_map in id_maps.items()),
    )
    return combined.toDF("id_column", "original_id", "readable_id")


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its item and payment summaries, customer, seller, category and readable ids."""
    exports = read_export_tables(spark, data_dir)
    return enrichment.enrich_orders(
        exports, build_id_maps(exports, enrichment.ENRICHED_ID_COLUMNS)
    )


def exports_to_seller_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the exports to the seller late-delivery report."""
    exports = read_export_tables(spark, data_dir)
    return backfill.seller_report_from_exports(
        exports, new_scratch_path(spark, "seller-report"), gzip=True
    )


def exports_to_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill order state from the exports and return the summary KPIs of a full replay."""
    events = backfill.events_from_exports(read_export_tables(spark, data_dir))
    return kpis.kpi_summary(
        backfill.backfill_state(events, new_scratch_path(spark, "backfill"))
    )


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments to one row per order."""
    return enrichment.payment_summary(read_table(spark, data_dir, "raw_payments"))


def item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines to one row per order."""
    return enrichment.item_summary(read_table(spark, data_dir, "raw_items"))


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with their English category, falling back to the untranslated name."""
    return enrichment.product_categories(
        read_table(spark, data_dir, "raw_products"),
        read_table(spark, data_dir, "raw_translations"),
    )


def dropped_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine exported timestamps that produce no event because they cannot be parsed."""
    invalid_times = export_quality.invalid_event_times(
        read_export_tables(spark, data_dir)
    )
    return replace_table(
        invalid_times.hint("rebalance"), new_scratch_path(spark, "dropped-event-times")
    )


def export_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the exports for blank, orphaned and ambiguous foreign keys."""
    return export_quality.foreign_key_audit(read_export_tables(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payments don't match the total price and freight of their order lines."""
    return export_quality.payment_reconciliation(read_export_tables(spark, data_dir))


def multi_seller_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how attributing each order only to its first seller distorts seller metrics."""
    return order_lines.multi_seller_attribution(read_export_tables(spark, data_dir))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, lateness and review scores by product category."""
    return order_lines.category_scorecard(read_export_tables(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention: the number of customers who reorder in each month after their first order."""
    return customers.customer_cohorts(read_export_tables(spark, data_dir))


def repurchase_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repeat purchases within 90 days of late and on-time deliveries."""
    return customers.repurchase_after_delivery(read_export_tables(spark, data_dir))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers connected by shared reviews, which suggest duplicate accounts."""
    return customers.linked_customer_groups(read_export_tables(spark, data_dir))
