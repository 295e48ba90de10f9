"""Order timeline storage and order lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.times import utc_now
from waybill.operators.joins import build_key_range_filter, skew_join
from waybill.operators.ordering import running_sum
from waybill.operators.state import fold_feed
from waybill.operators.timelines import timeline_heads
from waybill.reports.dashboard import requested_orders
from waybill.schemas import BIGINT, EVENT, STRING, TIMESTAMP
from waybill.scratch import scratch_table
from waybill.sources.batch_tables import AppendTable, KeyedTable
from waybill.sources.stored import order_state_table, stream_order_state
from waybill.streaming.job import StreamJob, continuing


class Timelines:
    """Stores one row per timeline entry, plus one head row per order with its entry count and last event.

    Both tables are sorted by order ID, so a point lookup reads only a few pages from a few directories.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        entry_schema = {"entry_number": BIGINT, **EVENT, "consumed_at": TIMESTAMP}
        head_schema = {
            "order_id": STRING,
            "entry_count": BIGINT,
            "last_event_time": TIMESTAMP,
            "last_event_type": STRING,
        }
        self.entries = AppendTable(
            spark,
            f"{output_dir}/timeline_entries",
            entry_schema,
            ["order_id", "entry_number"],
        )
        self.heads = KeyedTable(
            spark, f"{output_dir}/timeline_heads", head_schema, ["order_id"]
        )

    def additions(
        self, events: DataFrame, heads: DataFrame
    ) -> dict[AppendTable | KeyedTable, DataFrame]:
        """Return the rows to write to each table for a micro-batch.

        The counts in ``heads`` already include ``events``. Entry numbers continue from the pre-batch count.
        """
        counts = heads.select("order_id", "entry_count").union(
            events.selectExpr("order_id", "-1L")
        )
        prior_counts = (
            counts.groupBy("order_id")
            .agg(F.sum("entry_count").alias("entries"))
            .where("entries > 0")
        )
        timelines = continuing(
            prior_counts, events.selectExpr("*", "1L AS entries"), "arrival_seq"
        )
        entries = (
            timelines.with_columns(entry_number=running_sum("entries"))
            .rows()
            .where("arrival_seq IS NOT NULL")
        )
        return {self.entries: entries, self.heads: heads}

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Return the entries and heads as of the latest batch committed to both tables."""
        before_batch_id = min(self.entries.last_batch(), self.heads.last_batch()) + 1
        return self.entries.read(before_batch_id), self.heads.read(before_batch_id)


class OrderTracker(StreamJob):
    """Maintains order state and timelines from the event feed, and serves lookups from them.

    Every row with an order ID is appended to that order's timeline, including duplicates and incomplete rows.
    State is updated only from complete events, on top of ``start_from``, a directory of prior order state.
    """

    name = "tracking"

    def __init__(
        self, spark: SparkSession, output_dir: str, start_from: str | None = None
    ):
        super().__init__(spark, output_dir)
        self._stored = stream_order_state(spark, start_from) if start_from else None
        self.state = order_state_table(spark, output_dir)
        self.timelines = Timelines(spark, output_dir)

    def branches(self, source: DataFrame) -> dict[str, DataFrame]:
        events = source.where("order_id IS NOT NULL")
        return {
            "events": events,
            "heads": timeline_heads(events, "arrival_seq"),
            "orders": fold_feed(source, stored=self._stored),
        }

    def apply(
        self, batch_id: int, events: DataFrame, heads: DataFrame, orders: DataFrame
    ) -> None:
        state_updates = {self.state: orders.withColumn("updated_at", utc_now())}
        self.write_all(
            batch_id, state_updates | self.timelines.additions(events, heads)
        )

    def result(self) -> DataFrame:
        """Return the current order state."""
        return self.state.read()

    def look_up(self, requests: DataFrame) -> DataFrame:
        """Return the status and full timeline of each requested order.

        Unknown orders and orders with no entries get a placeholder row with ``entry_number`` 0.
        """
        requested_ids = scratch_table(requested_orders(requests))
        key_range_filter = build_key_range_filter(requested_ids, "order_id")
        entries, heads = (
            table.where(key_range_filter) for table in self.timelines.read()
        )
        known_orders = (
            self.state.read()
            .where(key_range_filter)
            .selectExpr("order_id", "true AS found", "status")
        )
        orders = requested_ids.join(
            known_orders.join(heads.drop("last_event_time"), "order_id", "left"),
            "order_id",
            "left",
        )
        orders = scratch_table(orders.fillna({"found": False, "entry_count": 0}))
        placeholder_rows = orders.where("entry_count = 0").selectExpr(
            "*", "0L AS entry_number"
        )
        results = skew_join(entries, orders, "order_id").unionByName(
            placeholder_rows, allowMissingColumns=True
        )
        entry_columns = (
            "event_id",
            "event_time",
            "event_type",
            "payload_json",
            "consumed_at",
        )
        output_columns = (
            "order_id",
            "entry_number",
            "found",
            "status",
            "entry_count",
            "last_event_type",
            *entry_columns,
        )
        return results.where("found OR entry_number = 0").select(*output_columns)
