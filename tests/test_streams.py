"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, restarts or retries."""

import json
from collections import Counter
from datetime import timedelta
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import by_hand
from tests.support.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.support.plans import count_scanned_rows
from tests.support.tables import make_event, march_timestamp, make_message, read_rows
from waybill.plans.backfill import backfill_state, events_from_exports
from waybill.queries import exports as export_queries
from waybill.queries import feed as feed_queries
from waybill.queries import streams
from waybill.queries.catalog import load_reference_sql, with_shared_views
from waybill.schemas import EVENT_FEED, MESSAGE, ORDER_STATE, TABLES
from waybill.sources.batch_tables import BatchFolders, KeyedTable
from waybill.sources.exports import read_export_tables
from waybill.sources.queues import FileQueue
from waybill.sources.tables import read_table
from waybill.streaming import order_monitors, seller_monitors
from waybill.streaming.expiry import ExpiringStateConsumer, Retention


@pytest.fixture
def run_roughly(spark, frame, awkward_dir, out, monkeypatch):
    """Stream a table in uneven batches, inject a failure after one batch is written, then restart the job."""
    monkeypatch.setattr(BatchFolders, "folders_per_merge", 2)

    def run(job_class, table, **options):
        class FailingJob(job_class):
            def apply(self, batch_id, **branches):
                super().apply(batch_id, **branches)
                if batch_id == 1:
                    raise RuntimeError("made-up crash")

        queue = FileQueue(spark, f"{out}/queue", TABLES[table])
        rows = sorted(
            read_rows(awkward_dir, table), key=lambda row: row[queue.sequence]
        )
        for batch in (rows[:60], rows[60:250]):
            queue.append(frame(TABLES[table], batch[::-1]))
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            FailingJob(spark, out, **options).run(queue.stream(bytes_per_batch=1))

        queue.append(frame(TABLES[table], rows[250:]))
        job = job_class(spark, out, **options)
        job.run(queue.stream(bytes_per_batch=1))
        return job

    return run


def assert_result(job, query_name, data_dir):
    expected = fetch_sql_rows(load_reference_sql()[query_name], data_dir)
    assert_same_rows(
        job.result().select(*expected[0]), [row.values() for row in expected]
    )


def test_export_replay_applies_events_in_order_and_matches_backfill(
    spark, mixed_dir, out
):
    def is_valid(row):
        estimated_date = json.loads(row["payload_json"]).get("estimated_delivery_date")
        return row["order_id"] is not None and (
            estimated_date is None or by_hand.parse_timestamp(estimated_date)
        )

    valid_events = filter(
        is_valid, export_queries.build_event_log(spark, mixed_dir).collect()
    )
    sorted_events = sorted(
        valid_events, key=itemgetter("event_time", "event_type", "order_id", "event_id")
    )
    replayed = streams.replay_exports_into_state(spark, mixed_dir).collect()

    assert_same_rows(replayed, by_hand.apply_events(sorted_events))
    backfilled = backfill_state(
        events_from_exports(read_export_tables(spark, mixed_dir)), out
    )
    assert_same_rows(replayed, backfilled.drop("updated_at"))


def reference_timelines(data_dir):
    events = by_hand.parse_valid_events(read_rows(data_dir, "order_messages"))
    last_event_by_order = {
        row["order_id"]: (row["event_time"], row["event_type"]) for row in events
    }
    entry_counts, entries = Counter(), {}
    for row in events:
        order_id = row["order_id"]
        entry_counts[order_id] += 1
        event_fields = (
            row["event_id"],
            row["event_time"],
            row["event_type"],
            row["payload"],
        )
        entries[order_id, entry_counts[order_id]] = (
            *event_fields,
            *last_event_by_order[order_id],
        )
    return entries


def test_timelines_contain_all_valid_messages_in_queue_order(spark, mixed_dir):
    rows = streams.consume_order_timelines(spark, mixed_dir).collect()

    expected = reference_timelines(mixed_dir)
    assert len(rows) == len(expected)
    assert {
        row[:2]: (*row[2:5], by_hand.parse_json_object(row.payload), *row[6:])
        for row in rows
    } == expected


def test_timeline_documents_are_paginated_without_dropping_events(spark, awkward_dir):
    documents = sorted(
        feed_queries.order_timeline_documents(spark, awkward_dir, page_size=7).collect()
    )

    expected = {}
    entry_counts = Counter()
    order_events = (
        row
        for row in read_rows(awkward_dir, "order_events")
        if row["order_id"] is not None
    )
    for row in sorted(order_events, key=itemgetter("arrival_seq")):
        page = expected.setdefault(
            (row["order_id"], entry_counts[row["order_id"]] // 7 + 1), []
        )
        entry_counts[row["order_id"]] += 1
        event_fields = {
            name: row[name] for name in ("event_id", "event_type", "payload_json")
        }
        event_time = row["event_time"] and f"{row['event_time']:%F %T}"
        page.append(
            {
                **event_fields,
                "entry_number": entry_counts[row["order_id"]],
                "event_time": event_time,
            }
        )
    assert {row[:2]: json.loads(row.events) for row in documents} == expected


def iter_batch_results(spark, frame, out, job, batches):
    queue = FileQueue(spark, f"{out}/queue", EVENT_FEED)
    for rows in batches:
        queue.append(frame(EVENT_FEED, rows))
        yield sorted(job.drain(queue.stream()).collect())


def test_unshipped_order_breaches_deadline_until_late_event_clears_it(
    spark, frame, out
):
    deadline = make_event(2, "SELLER_SHIPPING_DEADLINE_SET", march_timestamp(5)) | {
        "consumed_at": march_timestamp(1)
    }
    batches = [
        [make_event(1, "ORDER_CREATED", march_timestamp(1)), deadline],
        [make_event(3, "REVIEW_CREATED", march_timestamp(6), "another")],
        [make_event(4, "SHIPPED_TO_CARRIER", march_timestamp(5))],
    ]
    results = iter_batch_results(
        spark, frame, out, order_monitors.MissedDeadlines(spark, out), batches
    )

    assert [[row.breach for row in rows] for rows in results] == [
        [],
        ["not_shipped"],
        [],
    ]


def test_late_shipment_event_merges_adjacent_sessions(spark, frame, out):
    def make_shipment(seq, hour, order_id):
        return make_event(
            seq, "SHIPPED_TO_CARRIER", march_timestamp(1, hour), order_id, seller_id="s"
        )

    batches = [
        [
            make_shipment(1, 1, "a"),
            make_shipment(2, 13, "a"),
            make_shipment(3, 20, "b"),
        ],
        [make_shipment(4, 7, "c")],
    ]
    before, after = iter_batch_results(
        spark, frame, out, seller_monitors.DispatchSessions(spark, out), batches
    )

    assert len(before) == 3
    assert after == [
        ("s", march_timestamp(1, 1), march_timestamp(1, 13), 3, 2),
        ("s", march_timestamp(1, 20), march_timestamp(1, 20), 1, 1),
    ]


def test_session_update_scan_stays_bounded_with_ten_times_the_history(
    spark, out, monkeypatch
):
    def make_daily_shipments(start_day, end_day):
        return spark.range(100 * start_day, 100 * end_day, numPartitions=1).selectExpr(
            "format_string('SEL-%06d', pmod(id, 100)) AS seller_id",
            "format_string('ORD-%06d', 500000 + id) AS order_id",
            "TIMESTAMP_NTZ '2025-03-01' + make_dt_interval(int(floor(id / 100))) AS event_time",
        )

    def measure_scanned_rows(days):
        job = seller_monitors.DispatchSessions(spark, f"{out}/{days}")
        scan_counts = []
        original_lookup = KeyedTable.lookup
        job.apply(0, make_daily_shipments(-days, 0))

        def lookup_spy(table, keys, before):
            scan_counts.append(count_scanned_rows(original_lookup(table, keys, before)))
            return original_lookup(table, keys, before)

        with monkeypatch.context() as patch:
            patch.setattr(KeyedTable, "lookup", lookup_spy)
            job.apply(1, make_daily_shipments(-1, 1))
        assert job.result().count() == 100 * (days + 1)
        return sum(scan_counts)

    # Parquet pages are read whole, and a file's last page can range from nearly empty to full.
    assert 0 < measure_scanned_rows(2000) <= 2 * measure_scanned_rows(200) < 40_000


def test_expiry_evicts_state_without_data_loss_and_reports_late_events(
    spark, frame, out
):
    after_expiry = march_timestamp(1) + timedelta(days=200)
    initial_messages = [
        make_message(
            make_event(
                seq, "ORDER_CREATED", march_timestamp(1), f"o{seq}", seller_id="s"
            )
        )
        for seq in range(1, 21)
    ]
    batches = [
        [
            *initial_messages,
            make_message(
                make_event(
                    21, "ORDER_CREATED", march_timestamp(1), "o1", event_id="e1"
                ),
                received_at=march_timestamp(9),
            ),
        ],
        [
            make_message(
                make_event(
                    22, "ORDER_CREATED", after_expiry + timedelta(days=700), "new"
                ),
                received_at=after_expiry,
            )
        ],
        [
            make_message(
                make_event(23, "SHIPPED_TO_CARRIER", march_timestamp(2), "o3"),
                received_at=after_expiry,
            ),
            make_message(
                make_event(24, "SHIPPED_TO_CARRIER", march_timestamp(2), "o4")
            ),
            make_message(
                make_event(25, "ORDER_CREATED", march_timestamp(1), "o5", event_id="e5")
            ),
            make_message(make_event(26, "DELIVERED_TO_CUSTOMER", after_expiry, "o2")),
        ],
    ]
    queue = FileQueue(spark, f"{out}/queue", MESSAGE)
    job = ExpiringStateConsumer(spark, out, Retention(days=10))
    state_row_counts = []
    for rows in batches:
        queue.append(frame(MESSAGE, rows))
        query = job.start(queue.stream())
        query.awaitTermination()
        state_row_counts.append(
            sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        )

    # Each ID is stored in two windows. The duplicate on 9 March closes the earlier of the two 1 March windows.
    assert state_row_counts == [20 + 1, 2, 4]
    assert sorted(row.arrival_seq for row in job.event_log.read().collect()) == [
        *range(1, 21),
        22,
        24,
        26,
    ]
    assert_same_rows(
        job.set_aside.read().select("message_seq", "reject_reason"), [(23, "too_late")]
    )
    orders = {row.order_id: row for row in job.result().collect()}
    assert {order_id for order_id, row in orders.items() if not row.is_retired} == {
        "new",
        "o2",
    }
    reactivated = orders["o2"]
    assert (
        reactivated.status,
        reactivated.seller_id,
        reactivated.order_purchase_timestamp,
    ) == ("DELIVERED", "s", march_timestamp(1))


def test_expiry_with_far_future_timestamps_does_not_depend_on_batching(
    spark, frame, out
):
    base_time = march_timestamp(1) - timedelta(days=3000)
    times = [
        base_time,
        base_time + timedelta(days=730),
        base_time + timedelta(days=90_000),
        base_time,
        base_time,
    ]
    events = [
        make_event(seq, "ORDER_CREATED", time, f"o{seq % 4}")
        for seq, time in enumerate(times)
    ]
    queue = FileQueue(spark, f"{out}/queue", MESSAGE)
    for batch in (events[:2], events[2:3], events[3:]):
        queue.append(frame(MESSAGE, [make_message(row) for row in batch]))

    for bytes_per_batch in (None, 1):
        job = ExpiringStateConsumer(spark, f"{out}/{bytes_per_batch}")
        assert_same_rows(
            job.drain(queue.stream(bytes_per_batch)).select(*ORDER_STATE),
            by_hand.apply_events(events),
        )
        assert job.event_log.read().count() == len(events)


def test_changing_retention_preserves_order_state(spark, frame, out):
    queue = FileQueue(spark, f"{out}/queue", MESSAGE)
    for days, row in (
        (5, make_event(1, "ORDER_CREATED", march_timestamp(3))),
        (10, make_event(2, "SHIPPED_TO_CARRIER", march_timestamp(4))),
    ):
        queue.append(frame(MESSAGE, [make_message(row)]))
        state = ExpiringStateConsumer(spark, out, Retention(days)).drain(queue.stream())

    assert_same_rows(
        state.select("status", "order_purchase_timestamp"),
        [("SHIPPED", march_timestamp(3))],
    )


def test_expiring_state_matches_unbounded_state_for_on_time_events(spark, small_dir):
    reference_sql = """-- uses: folded_orders
        SELECT * EXCLUDE (replay, extra), extra.last_received_at,
               extra.last_received_at < max(extra.last_received_at) OVER () - INTERVAL 31 DAYS AS is_retired
        FROM folded_orders WHERE replay = 'queue within 30 days'
    """
    assert_matches_sql(
        streams.stream_state_expiry(spark, small_dir),
        with_shared_views(reference_sql),
        small_dir,
    )
