"""Incrementally load exports into an append-only event log, preserving existing ids, events and messages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.times import time_literal
from waybill.operators.enrichment import enrich_orders
from waybill.operators.events import (
    LOG_SORT_COLUMNS,
    to_event_log,
    derive_events,
    with_payload_json,
)
from waybill.operators.joins import skew_join
from waybill.operators.messages import MISSING_FIELD
from waybill.operators.ordering import OrderedGroups, row_number, with_tie_breaker
from waybill.plans.event_log import publish_events
from waybill.plans.id_maps import extend_id_maps
from waybill.schemas import EVENT, INTEGER, MESSAGE, STRING
from waybill.scratch import scratch_table
from waybill.session import SHUFFLE_CLEANUP_SETTINGS, run_concurrently, session_settings
from waybill.sources.batch_tables import AppendTable, RejectTable
from waybill.sources.exports import Exports
from waybill.sources.queues import FileQueue

# Events that match on these columns are treated as the same event or its duplicates.
_EVENT_MATCH_KEYS = (*LOG_SORT_COLUMNS, "review_id")


class IncrementalEventLog:
    """Maintains the id maps, event log, deferred events and message queue in one directory.

    This job must be the queue's only producer. Each step appends only missing rows,
    so loads are idempotent and can be retried after a failure.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._output_dir = output_dir
        self.queue_path = f"{output_dir}/queue"
        log_schema = {**EVENT, "review_id": STRING, "load_number": INTEGER}
        self.events = AppendTable(spark, f"{output_dir}/logged_events", log_schema)
        deferred_schema = {
            name: log_schema[name] for name in (*_EVENT_MATCH_KEYS, "payload_json")
        }
        self.held_back = RejectTable(
            spark, f"{output_dir}/held_back_events", deferred_schema
        )

    def load(self, exports: Exports, before: date | None = None) -> int:
        """Append and publish the export's new events, and return their count.

        If ``before`` is set, only events with an earlier event time are loaded. Events for an unknown
        order are deferred to ``held_back`` and logged by the first load that can resolve the order.
        """
        with session_settings(self._spark, SHUFFLE_CLEANUP_SETTINGS):
            self._publish_last_load()
            id_maps = extend_id_maps(exports, self._output_dir)
            events = derive_events(
                scratch_table(enrich_orders(exports, id_maps)), exports.reviews, id_maps
            )
            if before:
                events = events.where(F.col("event_time") < time_literal(before))
            return self._append(
                _find_missing_events(events, self.events.read(), self.held_back.read())
            )

    def _append(self, events: DataFrame) -> int:
        deferred = with_payload_json(events.where("order_id IS NULL")).withColumn(
            "reject_reason", F.lit(MISSING_FIELD)
        )
        log_rows, event_count = to_event_log(
            events.where("order_id IS NOT NULL"), earlier_ties="earlier_ties"
        )
        load_number = max(self.events.last_batch(), 0) + 1
        run_concurrently(
            self._spark,
            lambda: self.held_back.write(deferred, self.held_back.last_batch() + 1),
            lambda: self.events.write(
                log_rows.withColumn("load_number", F.lit(load_number)), load_number
            ),
        )
        if event_count:
            publish_events(log_rows, self.queue_path, in_order=True)
        return event_count

    def _publish_last_load(self) -> None:
        """Publish the last load if the queue lags the log. Publishing is atomic, so only that load can be missing."""
        if (
            FileQueue(self._spark, self.queue_path, MESSAGE).last_sequence()
            < self.events.read().count()
        ):
            publish_events(
                self.events.read(after=self.events.last_batch() - 1), self.queue_path
            )


def _find_missing_events(
    events: DataFrame, logged: DataFrame, deferred: DataFrame
) -> DataFrame:
    """Return the events in excess of each match key's stored count.

    The ``earlier_ties`` column counts logged events with the same sort key. Counts use only
    the key columns; payloads are compared only for partially stored groups.
    """
    stored = logged.unionByName(deferred, allowMissingColumns=True)
    if stored.isEmpty():
        return events.withColumn("earlier_ties", F.lit(0))
    combined = events.selectExpr(
        *_EVENT_MATCH_KEYS, "1 AS offered", "0 AS alike"
    ).union(stored.selectExpr(*_EVENT_MATCH_KEYS, "0", "1"))
    counts = combined.groupBy(*_EVENT_MATCH_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("offered", "alike"))
    )
    incomplete_groups = _with_match_count(
        counts.where("offered > alike"), logged, LOG_SORT_COLUMNS, "earlier_ties"
    )
    join_key = F.struct(*_EVENT_MATCH_KEYS).alias("key")
    candidates = skew_join(
        events.select("*", join_key),
        incomplete_groups.select(join_key, "alike", "earlier_ties"),
        "key",
    )
    candidates = scratch_table(candidates.drop("key"))
    new_events = candidates.where("alike = 0")
    partially_stored = candidates.where("alike > 0")
    if not partially_stored.isEmpty():
        new_events = new_events.union(_select_surplus_events(partially_stored, stored))
    return new_events.drop("alike")


def _select_surplus_events(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each group's events in excess of its stored count (``alike``), preferring payloads not yet stored."""
    hash_column = {"content": F.xxhash64("payload_json")}
    hashed = with_payload_json(events).withColumns(hash_column).drop("payload_json")
    counted = _with_match_count(
        hashed,
        stored.withColumns(hash_column),
        (*_EVENT_MATCH_KEYS, "content"),
        "identical",
    )
    groups = OrderedGroups.of(
        with_tie_breaker(counted, "copy"),
        _EVENT_MATCH_KEYS,
        [F.desc("identical"), "content", "copy"],
    )
    return (
        groups.with_columns(number=row_number())
        .rows()
        .where("number > alike")
        .select(*events.columns)
    )


def _with_match_count(
    rows: DataFrame, stored: DataFrame, keys: tuple[str, ...], name: str
) -> DataFrame:
    """Add a column counting the stored rows that match each row on ``keys``, using null-safe equality."""
    join_key = F.struct(*keys).alias("key")
    counts = stored.groupBy(join_key).agg(F.count("*").alias(name))
    return (
        skew_join(rows.select("*", join_key), counts, "key", "left")
        .drop("key")
        .fillna({name: 0})
    )
