"""An order state consumer whose state store is bounded by a retention period, not by the total order count."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.times import SECONDS_PER_DAY, epoch_seconds, utc_now
from waybill.operators.joins import skew_join
from waybill.operators.messages import as_feed, decode_messages, is_applicable
from waybill.operators.state import (
    PATCH_FLAGS,
    to_patches,
    patch_aggregates,
    payload_keys,
)
from waybill.schemas import BIGINT, EVENT_FEED, MESSAGE, ORDER_STATE, TIMESTAMP
from waybill.sources.batch_tables import AppendTable, AggregateTable, RejectTable
from waybill.streaming.job import StreamJob, shuffle_for_reuse

TOO_LATE = "too_late"


@dataclass(frozen=True)
class Retention:
    """State retention settings, in days, measured against the queue's ``received_at`` timestamp.

    ``days`` is both the minimum time an event id stays in the state store and the maximum age on receipt
    at which an event is still applied. ``grace_days`` is the watermark delay for out-of-order receipt times.
    """

    days: int = 30
    grace_days: int = 1


class ExpiringStateConsumer(StreamJob):
    """Maintains the event log and order state, keeping only recent event ids in the state store.

    Orders use no memory between batches: each batch writes one patch per order, and the table merges
    them. Whether a message is applied depends only on that message, so neither batch boundaries nor a
    bad timestamp on another message affect the order state.

    The watermark that expires ids never exceeds the current time. Messages too far behind it are
    deduplicated against the stored log, which is slower but avoids data loss.
    """

    name = "expiring-state"

    def __init__(
        self, spark: SparkSession, output_dir: str, retention: Retention | None = None
    ):
        super().__init__(spark, output_dir)
        self._retention = retention or Retention()
        patch_schema = {
            **ORDER_STATE,
            **dict.fromkeys(PATCH_FLAGS, "boolean"),
            "position": BIGINT,
            "last_received_at": TIMESTAMP,
        }
        agg_exprs = [
            *patch_aggregates(),
            *(F.bool_or(flag).alias(flag) for flag in PATCH_FLAGS),
            F.max_by("last_received_at", "position").alias("last_received_at"),
            F.max("position").alias("position"),
        ]
        self.event_log = AppendTable(
            spark, self.table_path("expiring_event_log"), EVENT_FEED
        )
        self.patches = AggregateTable(
            spark,
            self.table_path("order_patches"),
            patch_schema,
            ["order_id"],
            agg_exprs,
        )
        self.set_aside = RejectTable(
            spark, self.table_path("set_aside_messages"), MESSAGE
        )

    def branches(self, source: DataFrame) -> dict[str, DataFrame]:
        days = self._retention.days
        is_too_old = f"event_time < received_at - INTERVAL {days} DAYS"
        decoded = decode_messages(source, *payload_keys()).withColumns(
            {
                "reject_reason": F.expr(
                    f"coalesce(reject_reason, if({is_too_old}, '{TOO_LATE}', NULL))"
                ),
                "clock": F.least(
                    F.timestamp_seconds(epoch_seconds("received_at")),
                    F.current_timestamp(),
                ),
            }
        )
        messages = shuffle_for_reuse(decoded.drop("payload_form"), "message_seq")
        events = messages.where(is_applicable()).withWatermark(
            "clock", f"{self._retention.grace_days} days"
        )
        # Each message falls in two sliding windows: its period plus the previous one, and its period plus the next.
        firsts = events.groupBy(
            "event_id", F.window("clock", f"{2 * days} days", f"{days} days")
        )
        firsts = firsts.agg(F.min("message_seq").alias("message_seq"))
        earlier_window_start = (
            F.unix_seconds(F.window("clock", f"{days} days").start)
            - days * SECONDS_PER_DAY
        )
        return {
            "messages": messages.withColumn("window_start", earlier_window_start).drop(
                "clock"
            ),
            "firsts": firsts.select(
                "message_seq", F.unix_seconds("window.start").alias("window_start")
            ),
        }

    def apply(self, batch_id: int, messages: DataFrame, firsts: DataFrame) -> None:
        events = messages.where(is_applicable())
        new_events = events.join(
            self._first_arrivals(events, firsts, batch_id), "message_seq", "semi"
        )
        self.write_all(
            batch_id,
            {
                self.event_log: as_feed(new_events, utc_now()),
                self.patches: to_patches(events, "message_seq").withColumnRenamed(
                    "received_at", "last_received_at"
                ),
                self.set_aside: messages.where(~is_applicable()),
            },
        )

    def result(self) -> DataFrame:
        """Return order state. ``is_retired`` flags orders whose retention had expired as of the last message."""
        state = self.patches.read()
        idle_days = self._retention.days + self._retention.grace_days
        retention_cutoff = state.selectExpr(
            f"max_by(last_received_at, position) - INTERVAL {idle_days} DAYS"
        ).scalar()
        is_retired = (F.col("last_received_at") < retention_cutoff).alias("is_retired")
        return state.select(*ORDER_STATE, "last_received_at", is_retired)

    def _first_arrivals(
        self, events: DataFrame, firsts: DataFrame, batch_id: int
    ) -> DataFrame:
        first_in_both_windows = (
            firsts.groupBy("message_seq")
            .count()
            .where("count = 2")
            .select("message_seq")
        )
        # Spark silently drops rows from the aggregation once the watermark has closed their window.
        late_events = skew_join(
            events, firsts.select("window_start").distinct(), "window_start", "anti"
        )
        if late_events.isEmpty():
            return first_in_both_windows
        first_in_batch = events.groupBy("event_id").agg(
            F.min("message_seq").alias("message_seq")
        )
        logged_ids = self.event_log.read(before=batch_id).select("event_id")
        new_late_events = first_in_batch.join(late_events, "message_seq", "semi").join(
            logged_ids, "event_id", "anti"
        )
        return first_in_both_windows.union(new_late_events.select("message_seq"))
