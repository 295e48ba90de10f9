"""Tests for the analytics refresh, the incremental daily table and the event archive."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.tables import make_event, march_timestamp, read_csv_folder
from waybill.operators import kpis
from waybill.operators.state import compute_updated_orders
from waybill.plans.analytics import (
    DAILY_TABLE,
    SELLER_TABLE,
    DailyCounts,
    read_analytics_table,
    refresh_analytics,
)
from waybill.plans.archive import EventArchive
from waybill.queries.catalog import load_reference_sql
from waybill.reports.dashboard import newest_events, top_late_sellers
from waybill.schemas import EVENT_FEED, ORDER_STATE
from waybill.sources.tables import read_feed, read_stored_orders


def order(order_id, seller_id, purchase=None, delivery=None, estimated_delivery=None):
    return {
        "order_id": order_id,
        "seller_id": seller_id,
        "order_purchase_timestamp": purchase,
        "order_delivered_customer_date": delivery,
        "order_estimated_delivery_date": estimated_delivery,
    }


def test_refresh_overwrites_all_outputs_and_empty_state_clears_them(spark, frame, out):
    tied_orders = [
        order(f"o{number}", f"s{number:03}", delivery=march_timestamp(5))
        for number in range(501)
    ]
    late_order = order(
        "late", None, march_timestamp(1), march_timestamp(4, 12), march_timestamp(4)
    )
    refresh_analytics(frame(ORDER_STATE, [*tied_orders, late_order]), out)

    seller_ids = [
        row["seller_id"] for row in read_csv_folder(f"{out}/seller_performance.csv")
    ]
    assert seller_ids == ["", *(f"s{number:03}" for number in range(501))]
    stored_averages = dict(
        read_analytics_table(spark, SELLER_TABLE, out)
        .select("seller_id", "avg_delivery_days")
        .collect()
    )
    assert stored_averages == dict.fromkeys(seller_ids[:500], 0.0) | {"": 3.0}
    assert [list(row.values()) for row in read_csv_folder(f"{out}/daily_kpi.csv")] == [
        ["2025-03-05", "0", "501", "0"],
        ["2025-03-04", "0", "1", "1"],
        ["2025-03-01", "1", "0", "0"],
    ]
    assert read_csv_folder(f"{out}/order_delivery_metrics.csv")[-1] == {
        "order_id": "late",
        "seller_id": "",
        "created_ts": "2025-03-01 00:00:00",
        "delivered_ts": "2025-03-04 12:00:00",
        "estimated_ts": "2025-03-04 00:00:00",
        "delivery_days": "3",
        "is_late": "1",
    }

    refresh_analytics(frame(ORDER_STATE, []), out)
    assert all(
        read_analytics_table(spark, table, out).isEmpty()
        for table in (DAILY_TABLE, SELLER_TABLE)
    )
    assert not any(read_csv_folder(str(folder)) for folder in Path(out).glob("*.csv"))


def test_drop_unknown_seller_filters_seller_report_but_not_daily_counts(frame, out):
    orders_df = frame(
        ORDER_STATE,
        [
            order("a", None, delivery=march_timestamp(2)),
            order("b", "s", delivery=march_timestamp(2)),
        ],
    )
    reports = refresh_analytics(orders_df, out, drop_unknown_seller=True)

    assert [row.seller_id for row in reports.sellers.collect()] == ["s"]
    assert reports.daily.first().orders_delivered == 2


def test_displayed_averages_round_half_away_from_zero(frame):
    delivery_days_by_seller = {"up": [2] * 3 + [1] * 17, "down": [-2] * 3 + [-1] * 17}
    rows = [
        order(
            f"{seller}{number}", seller, march_timestamp(10), march_timestamp(10 + days)
        )
        for seller, delivery_days in delivery_days_by_seller.items()
        for number, days in enumerate(delivery_days)
    ]

    report_df = top_late_sellers(frame(ORDER_STATE, rows)).select(
        "seller_id", "avg_delivery_days"
    )
    assert dict(report_df.collect()) == {"up": Decimal("1.2"), "down": Decimal("-1.2")}


def test_zero_feed_limit_ranks_all_events(frame):
    feed_df = frame(
        EVENT_FEED,
        [
            make_event(1, "A", None),
            make_event(2, "A", march_timestamp(1)),
            make_event(3, "A", march_timestamp(2)),
        ],
    )
    assert dict(
        newest_events(feed_df, limit=0).select("arrival_seq", "feed_rank").collect()
    ) == {3: 1, 2: 2, 1: 3}


def test_incremental_daily_counts_are_idempotent_and_match_full_refresh(
    spark, awkward_dir, frame, out
):
    original_delivery_date = datetime(2020, 1, 1)
    orders_df = read_stored_orders(spark, awkward_dir).drop("updated_at")
    orders_df = orders_df.union(
        frame(ORDER_STATE, [order("moved", "s", delivery=original_delivery_date)])
    )
    correction_df = frame(
        EVENT_FEED,
        [make_event(0, "DELIVERED_TO_CUSTOMER", datetime(2020, 1, 2), "moved")],
    )
    feed_df = read_feed(spark, awkward_dir).union(correction_df)

    counts = DailyCounts(spark, out)
    counts.start_from(orders_df)
    counts.apply(orders_df, feed_df, batch_id=1)
    changes_df = counts.apply(orders_df, feed_df, batch_id=1)

    updated_df = compute_updated_orders(orders_df, feed_df)
    merged_df = orders_df.join(updated_df, "order_id", "anti").unionByName(updated_df)
    assert_same_rows(
        counts.table.read(), kpis.daily_kpi(merged_df).drop("avg_delivery_days")
    )
    assert [row.change_kind for row in sorted(changes_df.collect())[:2]] == [
        "delete",
        "insert",
    ]


def test_archive_load_writes_only_changed_month_partitions(spark, frame, out):
    def load_and_get_mtimes(*rows):
        archive.load(frame(EVENT_FEED, list(rows)))
        return {
            path: path.stat().st_mtime_ns
            for path in Path(archive.path).glob("*/part-*")
        }

    archive = EventArchive(spark, out)
    mtimes_before = load_and_get_mtimes(
        make_event(5, "A", march_timestamp(1)),
        make_event(6, "A", datetime(2025, 4, 1), event_id="moves"),
    )
    earlier_duplicate = make_event(2, "A", datetime(2025, 5, 1), event_id="moves")
    mtimes_after = load_and_get_mtimes(
        earlier_duplicate, make_event(9, "A", march_timestamp(2), event_id="e5")
    )

    assert {
        path.parent.name for path, _ in mtimes_before.items() & mtimes_after.items()
    } == {"event_month=2025-03-01"}
    assert {
        row.event_month.month: row.event_count for row in archive.manifest().collect()
    } == {3: 1, 5: 1}
    assert load_and_get_mtimes(earlier_duplicate) == mtimes_after


def test_load_without_replacements_scans_archive_once(spark, frame, out, monkeypatch):
    archive = EventArchive(spark, out)
    archive.load(
        frame(
            EVENT_FEED, [make_event(seq, "A", march_timestamp(1)) for seq in range(10)]
        )
    )
    scanned_rows = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row():
        scanned_rows.add(1)
        return True

    instrumented_df = archive.read().where(count_row.asNondeterministic()())
    monkeypatch.setattr(archive, "read", lambda: instrumented_df)
    archive.load(
        frame(
            EVENT_FEED,
            [make_event(seq, "A", march_timestamp(1)) for seq in range(5, 15)],
        )
    )

    assert scanned_rows.value == 10


def test_replacing_archived_event_preserves_others_with_same_arrival_seq(
    spark, frame, out
):
    archive = EventArchive(spark, out)
    archive.load(
        frame(
            EVENT_FEED,
            [
                make_event(7, "A", march_timestamp(1), event_id=event_id)
                for event_id in "ab"
            ],
        )
    )
    archive.load(
        frame(EVENT_FEED, [make_event(3, "A", march_timestamp(1), event_id="a")])
    )

    assert_same_rows(
        archive.read().select("event_id", "arrival_seq"), [("a", 3), ("b", 7)]
    )
