"""Tests that tasks, broadcasts and collected rows per micro-batch do not grow with the source size."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from tests.support.plans import get_plan_text, count_broadcast_rows
from tests.support.tables import make_event, march_timestamp
from waybill.operators.joins import build_key_range_filter
from waybill.schemas import BIGINT, EVENT_FEED, LIVE_ORDER, STRING
from waybill.streaming import job, live, tracking


@pytest.mark.parametrize("most_broadcast", [2, 100])
def test_duplicates_are_broadcast_only_within_threshold(
    frame, monkeypatch, most_broadcast
):
    monkeypatch.setattr(job, "_MOST_BROADCAST_REPEATS", most_broadcast)
    batch_df = frame({"seq": BIGINT}, [(1,), (1,), (2,), (3,), (4,), (5,), (None,)])

    deduplicated_df = job.deduplicate_batch(
        batch_df, frame({"seq": BIGINT}, [(1,), (4,), (9,), (None,)]), "seq"
    )

    assert ("BroadcastExchange" in get_plan_text(deduplicated_df)) == (
        most_broadcast == 100
    )
    assert sorted(row.seq for row in deduplicated_df.collect()) == [1, 1, 4]


def test_timeline_numbering_continues_without_broadcasting_orders(
    spark, frame, out, monkeypatch
):
    timelines = tracking.Timelines(spark, out)
    spy = MagicMock(wraps=job.continuing)
    monkeypatch.setattr(tracking, "continuing", spy)
    feed = frame(
        EVENT_FEED,
        [
            make_event(seq, "ORDER_CREATED", march_timestamp(1), order_id)
            for seq, order_id in enumerate("aba")
        ],
    )

    new_entries = timelines.additions(
        feed, frame(timelines.heads.schema, [("a", 7), ("b", 1)])
    )[timelines.entries]

    assert sorted(
        (row.arrival_seq, row.entry_number) for row in new_entries.collect()
    ) == [(0, 6), (1, 1), (2, 7)]
    assert "BroadcastExchange" not in get_plan_text(spy.call_args.args[0])


def test_key_range_filter_collects_only_candidate_ranges(frame, monkeypatch):
    orders = frame({"order_id": STRING}, [(f"ORD-{i:06}",) for i in range(9000)])
    original_collect = type(orders).collect
    collected = []
    with monkeypatch.context() as patch:
        patch.setattr(
            type(orders),
            "collect",
            lambda df: collected.append(original_collect(df)) or collected[-1],
        )
        range_filter = build_key_range_filter(
            orders.where("order_id >= 'ORD-006000'"), "order_id"
        )

    assert orders.where(range_filter).count() == 3000
    assert str(collected).count("ORD-") < 200


def test_live_system_reconciles_timelines_and_state_without_broadcast(
    spark, frame, out
):
    system = live.LiveSystem(spark, out)
    heads = system.timeline_side.timelines.heads
    heads.write(
        frame(
            heads.schema,
            [
                ("ORD-1", 2, march_timestamp(1), "ORDER_CREATED"),
                ("ORD-2", 1, march_timestamp(1), "OTHER"),
            ],
        ),
        0,
    )
    system.state_side.event_log.write(
        frame(EVENT_FEED, [make_event(1, "ORDER_CREATED", march_timestamp(1))]), 0
    )
    system.state_side.state.write(
        frame(LIVE_ORDER, [{"order_id": "ORD-1", "status": "CREATED"}]), 0
    )

    comparison_df = system.compare_sides()

    assert count_broadcast_rows(comparison_df) == 0
    assert sorted(comparison_df.collect()) == [
        ("ORD-1", 2, "ORDER_CREATED", 1, "CREATED"),
        ("ORD-2", 1, "OTHER", 0, None),
    ]
