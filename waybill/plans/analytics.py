"""Delivery analytics job: compute daily KPIs, seller performance and order metrics from order state."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.delivery import PURCHASE
from waybill.functions.times import utc_now
from waybill.operators import kpis
from waybill.operators.state import DELIVERY_COLUMNS, compute_updated_orders
from waybill.schemas import BIGINT, DATE, ORDER_STATE
from waybill.scratch import checkpointed
from waybill.session import run_concurrently
from waybill.sources.batch_tables import KeyedTable, VersionedTable
from waybill.sources.csv_files import write_csv
from waybill.sources.database import Database
from waybill.sources.stored import open_order_state

REFRESH_INTERVAL_SECONDS = 120

DAILY_TABLE = "analytics_daily_kpi"
SELLER_TABLE = "analytics_seller_performance"
REGION_TABLE = "analytics_region_delay"

_OLD_COUNTS = dict(zip(kpis.DAILY_COUNTS, ("old_created", "old_delivered", "old_late")))


class AnalyticsReports(NamedTuple):
    """The daily, seller and order reports produced by a refresh."""

    daily: DataFrame
    sellers: DataFrame
    orders: DataFrame


def extract_orders(
    spark: SparkSession,
    source: str | Database,
    table: str = "orders",
    columns: Sequence[str] = kpis.REFRESH_COLUMNS,
) -> DataFrame:
    """Read only the order columns needed for analytics from a table path or a database.

    A database is read once, partitioned by ranges of purchase time, which is immutable after insert.
    """
    if isinstance(source, Database):
        schema = {name: ORDER_STATE[name] for name in columns}
        return checkpointed(source.read(spark, table, schema, split_by=PURCHASE))
    return open_order_state(spark, source, columns).select(*columns)


def read_analytics_table(spark: SparkSession, name: str, output_dir: str) -> DataFrame:
    """Read the latest committed version of a dashboard table."""
    return VersionedTable(spark, f"{output_dir}/{name}").read()


def replace_analytics_table(
    rows: DataFrame, name: str, output_dir: str, database: Database | None = None
) -> DataFrame:
    """Overwrite a dashboard table, adding ``updated_at``, and return the stored rows without that column."""
    stored = VersionedTable(rows.sparkSession, f"{output_dir}/{name}").replace(
        rows.withColumn("updated_at", utc_now())
    )
    if database:
        database.replace(stored, name)
    return stored.drop("updated_at")


def refresh_analytics(
    orders: DataFrame,
    output_dir: str,
    database: Database | None = None,
    drop_unknown_seller: bool = False,
) -> AnalyticsReports:
    """Run a full refresh of the three CSV reports and the dashboard tables. Empty input clears them.

    Overwrites the daily and seller tables, plus the region table if ``orders`` has ``customer_state``.
    If ``database`` is given, the tables are overwritten there too. Orders without a seller are grouped
    under an empty seller id, unless ``drop_unknown_seller`` excludes them from the seller outputs.
    """
    spark = orders.sparkSession
    seller_orders = orders.where("seller_id != ''") if drop_unknown_seller else orders
    daily, performance = run_concurrently(
        spark,
        lambda: checkpointed(kpis.daily_kpi(orders)),
        lambda: checkpointed(
            kpis.seller_performance(seller_orders).where("delivered_orders > 0")
        ),
    )
    sellers = performance.drop("shipped_orders")
    reports = AnalyticsReports(
        daily.drop("avg_delivery_days"),
        sellers,
        kpis.delivery_metrics(orders).drop("elapsed_days"),
    )
    tables = {
        DAILY_TABLE: daily,
        SELLER_TABLE: kpis.seller_leaderboard(performance).drop("seller_rank"),
    }
    if "customer_state" in orders.columns:
        tables[REGION_TABLE] = kpis.region_deliveries(orders)
    run_concurrently(
        spark,
        lambda: write_csv(
            reports.daily.orderBy(F.desc("event_date")), f"{output_dir}/daily_kpi.csv"
        ),
        lambda: write_csv(
            sellers.orderBy(*kpis.worst_seller_sort_order()),
            f"{output_dir}/seller_performance.csv",
        ),
        lambda: write_csv(reports.orders, f"{output_dir}/order_delivery_metrics.csv"),
        *(
            partial(replace_analytics_table, df, name, output_dir, database)
            for name, df in tables.items()
        ),
    )
    return reports


class DailyCounts:
    """An incrementally updated daily KPI table that rewrites only the dates affected by new events."""

    def __init__(self, spark: SparkSession, output_dir: str):
        schema = {"event_date": DATE, **dict.fromkeys(kpis.DAILY_COUNTS, BIGINT)}
        self.table = KeyedTable(
            spark, f"{output_dir}/daily_counts", schema, ["event_date"]
        )

    def start_from(self, orders: DataFrame) -> None:
        """Initialize the table from the given order state, writing a full snapshot as batch 0."""
        self.table.replace(kpis.daily_kpi(orders), 0)

    def apply(self, orders: DataFrame, feed: DataFrame, batch_id: int) -> DataFrame:
        """Update the counts from an event feed and the prior order state, and return the changed dates.

        Only affected orders are aggregated: the old version is retracted and the new one is added.
        Reapplying a batch id overwrites that batch, so retries are idempotent.
        """
        new_orders = checkpointed(
            compute_updated_orders(orders, feed, DELIVERY_COLUMNS)
        )
        old_orders = orders.join(new_orders, "order_id", "semi").select(
            *new_orders.columns
        )
        signed_orders = new_orders.selectExpr("*", "1 AS sign").union(
            old_orders.selectExpr("*", "-1 AS sign")
        )
        deltas = kpis.daily_kpi(signed_orders, weight="sign").where(
            f"NOT ({_all_zero(kpis.DAILY_COUNTS)})"
        )

        old_counts = self.table.read(before=batch_id).withColumnsRenamed(_OLD_COUNTS)
        counts = deltas.join(old_counts, "event_date", "left").fillna(
            0, list(_OLD_COUNTS.values())
        )
        counts = counts.withColumns(
            {
                name: F.expr(f"{old_name} + {name}")
                for name, old_name in _OLD_COUNTS.items()
            }
        )
        change_kind = f"""
            CASE WHEN {_all_zero(_OLD_COUNTS.values())} THEN 'insert'
                 WHEN {_all_zero(kpis.DAILY_COUNTS)} THEN 'delete'
                 ELSE 'update'
            END AS change_kind
        """
        changes = checkpointed(
            counts.selectExpr(
                "event_date", change_kind, *_OLD_COUNTS.values(), *kpis.DAILY_COUNTS
            )
        )
        self.table.write(
            changes.selectExpr("*", "change_kind = 'delete' AS deleted"), batch_id
        )
        return changes


def _all_zero(columns: Iterable[str]) -> str:
    return " AND ".join(f"{name} = 0" for name in columns)
