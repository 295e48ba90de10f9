"""Tests for incrementally loading exports into the event log."""

import json
from datetime import date
from unittest.mock import MagicMock

import pytest

from tests.support.tables import write_tables
from waybill.operators import ordering
from waybill.plans import growing_log
from waybill.plans.growing_log import IncrementalEventLog
from waybill.sources.exports import read_export_tables


def day(day_of_month):
    return day_of_month and f"2024-01-{day_of_month:02} 00:00:00"


def order(order_id, purchase_day, approval_day=None, status="created"):
    return order_id, "c", status, day(purchase_day), day(approval_day)


def test_incremental_load_appends_only_new_events_even_when_retried(
    spark, tmp_path, out, monkeypatch
):
    reviews = [("r1", "a", 5, None, day(3)), ("r2", "nowhere", 1, None, day(3))]
    orders = [order("b", 1, 9), order("a", 2), order("b", 1, status="approved")]
    initial = read_export_tables(
        spark,
        write_tables(tmp_path / "earlier", raw_orders=orders[:1], raw_reviews=reviews),
    )
    updated = read_export_tables(
        spark, write_tables(tmp_path / "newer", raw_orders=orders, raw_reviews=reviews)
    )
    log = IncrementalEventLog(spark, out)

    assert log.load(initial, before=date(2024, 1, 5)) == 1
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(
            growing_log,
            "publish_events",
            MagicMock(side_effect=OSError("made-up stop")),
        )
        log.load(updated)
    assert log.load(updated) == 0

    events = sorted(
        log.events.read().collect(), key=lambda row: (row.load_number, row.event_time)
    )
    assert [
        (row.load_number, row.event_time.day, row.event_type, row.order_id)
        for row in events
    ] == [
        (1, 1, "ORDER_CREATED", "ORD-000001"),
        (2, 1, "ORDER_CREATED", "ORD-000001"),
        (2, 2, "ORDER_CREATED", "ORD-000002"),
        (2, 3, "REVIEW_CREATED", "ORD-000002"),
        (2, 9, "PAYMENT_APPROVED", "ORD-000001"),
    ]
    assert [
        json.loads(row.payload_json)["original_order_status"] for row in events[:2]
    ] == ["created", "approved"]
    assert len({row.event_id for row in events}) == len(events)
    messages = sorted(spark.read.parquet(f"{log.queue_path}/segment-*").collect())
    assert [json.loads(row.body)["event_id"] for row in messages] == [
        row.event_id for row in events
    ]
    assert sorted(row.review_id for row in log.held_back.read().collect()) == [
        "REV-000001",
        "REV-000002",
    ]


def test_load_does_not_materialize_payloads_in_intermediate_results(
    spark, tmp_path, out, monkeypatch
):
    exports = read_export_tables(
        spark,
        write_tables(tmp_path / "all", raw_orders=[order("b", 1, 9), order("a", 2, 7)]),
    )
    spies = []
    for module, name in (
        (growing_log, "scratch_table"),
        (ordering, "checkpointed"),
        (ordering, "_sliced"),
    ):
        spies.append(MagicMock(wraps=getattr(module, name)))
        monkeypatch.setattr(module, name, spies[-1])
    log = IncrementalEventLog(spark, out)

    assert (log.load(exports, before=date(2024, 1, 5)), log.load(exports)) == (2, 2)

    materialized_columns = {
        column
        for spy in spies
        for call in spy.call_args_list
        for column in call.args[0].columns
    }
    assert "event_type" in materialized_columns
    assert "payload_json" not in materialized_columns
    messages = sorted(spark.read.parquet(f"{log.queue_path}/segment-*").collect())
    event_times = [
        (row.message_seq, json.loads(row.body)["event_time"]) for row in messages
    ]
    assert event_times == [(1, day(1)), (2, day(2)), (3, day(7)), (4, day(9))]
