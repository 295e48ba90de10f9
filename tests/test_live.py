"""Tests for the live system's independent consumers and their downstream analytics and snapshots."""

import json
from threading import Event, Timer
from tests.support.compare import assert_same_rows
from tests.support.plans import count_scanned_rows
from tests.support.tables import make_event, march_timestamp, make_message
from waybill.queries.catalog import load_reference_sql
from waybill.queries.streams import live_dashboard_snapshots
from waybill.reports.dashboard import recent_orders
from waybill.schemas import EVENT_FEED, MESSAGE, STORED_ORDER
from waybill.sources.queues import FileQueue
from waybill.streaming.job import run_jobs
from waybill.streaming.live import AnalyticsRefresher, ContinuousAnalytics, LiveSystem
from waybill.streaming.pages import LivePages
from waybill.streaming.tracking import OrderTracker


def test_lagging_or_failed_consumer_catches_up_independently(
    spark, frame, out, monkeypatch
):
    queue = FileQueue(spark, f"{out}/queue", MESSAGE)
    system = LiveSystem(spark, out)
    queue.append(
        frame(
            MESSAGE,
            [
                make_message(
                    make_event(
                        1, "ORDER_CREATED", march_timestamp(1), customer_state="XY"
                    )
                )
            ],
        )
    )
    system.state_side.run(queue.stream())
    system.dashboard.publish()
    order_df, entries_df = LivePages(spark, out).track("ORD-1")
    assert (
        order_df.first().status,
        order_df.first().entry_count,
        entries_df.collect(),
    ) == ("CREATED", 0, [])

    pending_errors = [RuntimeError("made-up crash")]
    original_apply = system.timeline_side.apply

    def fail_once(batch_id, **branches):
        if pending_errors:
            raise pending_errors.pop()
        original_apply(batch_id, **branches)

    monkeypatch.setattr(system.timeline_side, "apply", fail_once)
    queue.append(
        frame(
            MESSAGE,
            [make_message(make_event(2, "DELIVERED_TO_CUSTOMER", march_timestamp(4)))],
        )
    )
    system.run(queue.stream(), dashboard_interval=600)

    assert not pending_errors
    assert not spark.streams.active
    assert_same_rows(
        system.compare_sides(), [("ORD-1", 2, "DELIVERED_TO_CUSTOMER", 2, "DELIVERED")]
    )
    assert LivePages(spark, out).latest_days().count() == 2
    assert_same_rows(
        LivePages(spark, out).late_regions().drop("updated_at"), [("XY", 1, 0, 3.0)]
    )
    snapshot_counts_df = (
        system.dashboard.snapshots.read().groupBy("snapshot_id").count()
    )
    assert dict(snapshot_counts_df.collect()) == {0: 2, 1: 4}


def test_analytics_refresh_periodically_until_stream_is_stopped(spark, frame, out):
    queue = FileQueue(spark, f"{out}/queue", EVENT_FEED)
    job = ContinuousAnalytics(spark, out)
    refresher = AnalyticsRefresher(job.state, out)
    deliveries = [
        make_event(1, "DELIVERED_TO_CUSTOMER", march_timestamp(4)),
        make_event(2, "DELIVERED_TO_CUSTOMER", march_timestamp(6)),
    ]
    days_per_refresh = []
    pending_errors = [RuntimeError("made-up failure of a refresh")]
    stop_event = Event()
    timeout_timer = Timer(300, stop_event.set)

    def refresh_and_send_correction():
        if pending_errors:
            raise pending_errors.pop()
        if job.state.last_batch() == len(days_per_refresh):
            refresher.refresh()
            days_per_refresh.append(
                [row.event_date.day for row in job.result().collect()]
            )
            if len(days_per_refresh) == len(deliveries):
                stop_event.set()
            else:
                queue.append(frame(EVENT_FEED, deliveries[1:]))

    queue.append(frame(EVENT_FEED, deliveries[:1]))
    timeout_timer.start()
    try:
        run_jobs([job], queue.stream(), stop_event, {refresh_and_send_correction: 0.2})
    finally:
        timeout_timer.cancel()

    assert days_per_refresh == [[4], [6]]
    assert not spark.streams.active


def test_lookup_returns_complete_long_timeline_without_full_scan(spark, frame, out):
    events = [
        make_event(
            seq, "A", march_timestamp(1), "long" if seq % 100 == 0 else f"o{seq // 50}"
        )
        for seq in range(25_000)
    ]
    queue = FileQueue(spark, f"{out}/queue", EVENT_FEED)
    queue.append(frame(EVENT_FEED, events))
    OrderTracker(spark, out).run(queue.stream())

    order_df, entries_df = LivePages(spark, out).track(" long\n")

    assert (order_df.first().entry_count, order_df.first().last_event_type) == (
        250,
        "A",
    )
    assert [row[:2] for row in entries_df.collect()] == [
        (n + 1, f"e{n * 100}") for n in range(250)
    ]
    assert count_scanned_rows(entries_df.limit(250)) < len(events) / 5
