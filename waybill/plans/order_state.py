"""Batch maintenance of the order state table: incremental merges and full rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.times import utc_now
from waybill.operators.events import incomplete_events
from waybill.operators.state import BY_EVENT_TIME, fold_feed, compute_updated_orders
from waybill.schemas import EVENT_FEED
from waybill.session import run_concurrently
from waybill.sources.batch_tables import RejectTable
from waybill.sources.files import HadoopFileSystem
from waybill.sources.stored import order_state_table, replace_order_state


class OrderStateTable:
    """An order state table into which batches of newly arrived events are upserted."""

    def __init__(self, spark: SparkSession, output_dir: str):
        if HadoopFileSystem(spark).exists(f"{output_dir}/_checkpoints"):
            raise ValueError(
                f"{output_dir} belongs to a stream, whose next batch would undo a merge"
            )
        self._spark = spark
        self.state = order_state_table(spark, output_dir)
        self.skipped = RejectTable(spark, f"{output_dir}/skipped_events", EVENT_FEED)

    def start_from(self, orders: DataFrame) -> None:
        """Initialize the table with a copy of existing order state as batch 0."""
        self.state.replace(orders, 0)

    def merge(self, feed: DataFrame, batch_id: int | None = None) -> None:
        """Apply the events in arrival order, writing only the affected orders.

        ``batch_id`` defaults to the next id. The state update is idempotent;
        reusing the batch id on a retry also avoids duplicate rows in ``skipped_events``.
        """
        if batch_id is None:
            batch_id = self.state.last_batch() + 1
        updates = compute_updated_orders(
            self.state.read(before=batch_id), feed
        ).withColumn("updated_at", utc_now())
        run_concurrently(
            self._spark,
            lambda: self.skipped.write(incomplete_events(feed), batch_id),
            lambda: self.state.write(updates, batch_id),
        )


def rebuild_state(
    feed: DataFrame, output_dir: str, keep_status: bool = False
) -> DataFrame:
    """Overwrite ``order_state`` by replaying the feed in event-time order, and return the new state."""
    return replace_order_state(
        fold_feed(feed, position=BY_EVENT_TIME, keep_status=keep_status), output_dir
    )
