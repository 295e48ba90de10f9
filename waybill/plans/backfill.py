"""Backfill order state and reports directly from the shop exports, matching the result of a full replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import parse_time
from waybill.operators.enrichment import enrich_orders
from waybill.operators.events import (
    LOG_SORT_COLUMNS,
    TIE_BREAKER_COLUMNS,
    derive_events,
    with_payload_json,
)
from waybill.operators.ids import build_id_maps
from waybill.operators.kpis import seller_deliveries, worst_seller_sort_order
from waybill.operators.messages import BAD_VALUE, MISSING_FIELD
from waybill.operators.state import fold_events
from waybill.plans.event_log import write_event_log
from waybill.scratch import scratch_table
from waybill.session import run_concurrently
from waybill.sources.csv_files import write_csv
from waybill.sources.exports import Exports
from waybill.sources.stored import replace_order_state
from waybill.sources.tables import replace_table

_REPLAY_POSITION = f"struct(event_time, event_type, {', '.join(TIE_BREAKER_COLUMNS)})"


def events_from_exports(exports: Exports) -> DataFrame:
    """Derive all events from the exports. Enriched orders are materialized because several outputs read them."""
    id_maps = build_id_maps(exports)
    return derive_events(
        scratch_table(enrich_orders(exports, id_maps)), exports.reviews, id_maps
    )


def backfill_state(
    events: DataFrame, output_dir: str, keep_status: bool = False
) -> DataFrame:
    """Overwrite ``order_state`` and ``rejected_events`` with the result of replaying derived events."""
    parsed_estimate = parse_time("estimated_delivery_date")
    reject_reason = F.when(F.expr("order_id IS NULL"), MISSING_FIELD).when(
        F.expr("estimated_delivery_date IS NOT NULL") & parsed_estimate.isNull(),
        BAD_VALUE,
    )
    validated = events.withColumn("reject_reason", reject_reason)
    rejected = with_payload_json(validated.where("reject_reason IS NOT NULL"))
    rejected = rejected.select(*LOG_SORT_COLUMNS, "payload_json", "reject_reason").hint(
        "rebalance"
    )
    accepted = validated.where("reject_reason IS NULL").withColumn(
        "estimated_delivery_date", parsed_estimate
    )
    state = fold_events(accepted, _REPLAY_POSITION, keep_status=keep_status)
    stored_state, _ = run_concurrently(
        events.sparkSession,
        lambda: replace_order_state(state, output_dir),
        lambda: replace_table(rejected, f"{output_dir}/rejected_events"),
    )
    return stored_state


def seller_report_from_exports(
    exports: Exports, output_dir: str, gzip: bool = False
) -> DataFrame:
    """Run every stage: write the event log, order state, rejects and ``seller_report.csv``."""
    events = events_from_exports(exports)
    state, _ = run_concurrently(
        events.sparkSession,
        lambda: backfill_state(events, output_dir),
        lambda: write_event_log(events, output_dir, gzip),
    )
    report = seller_deliveries(state)
    write_csv(
        report.orderBy(*worst_seller_sort_order()), f"{output_dir}/seller_report.csv"
    )
    return report
