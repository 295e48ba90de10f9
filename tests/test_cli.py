"""End-to-end tests for the CLI, with commands run in typical user workflows."""

import json
import shlex
import signal
from pathlib import Path
from threading import Timer

import pytest

from tests.support import six_orders
from tests.support.tables import read_csv_folder
from waybill.cli import main


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Load six orders from CSV exports through the queue into the live system and return the working directory."""
    path = tmp_path_factory.mktemp("shop")
    six_orders.write_csv_files(path / "exports")
    main(["build-log", f"{path}/exports", f"{path}/built"], spark)
    main(
        [
            "publish",
            f"{path}/built/event_log.csv",
            f"{path}/queue",
            "--batch-size",
            "10",
        ],
        spark,
    )
    main(
        ["live", f"{path}/queue", f"{path}/live", "--dashboard-interval", "600"], spark
    )
    return path


@pytest.fixture
def waybill(spark, folder, capsys):
    """Provide a CLI runner that expands ``@`` to the working directory and returns the captured stdout."""

    def run(command):
        capsys.readouterr()
        main([arg.replace("@", str(folder)) for arg in shlex.split(command)], spark)
        return capsys.readouterr().out

    return run


def documents(output):
    return [json.loads(line) for line in output.splitlines()]


def test_live_pages_match_expected_values(waybill):
    assert documents(waybill("summary @/live")) == [six_orders.EXPECTED_SUMMARY]
    assert (
        len(documents(waybill("top events @/live --limit 0")))
        == six_orders.EXPECTED_EVENT_COUNT
    )
    assert [
        row["order_id"] for row in documents(waybill("top orders @/live --limit 1"))
    ] == ["ORD-000002"]
    assert [
        row["event_date"] for row in documents(waybill("top days @/live --limit 1"))
    ] == ["2018-01-10"]
    assert [
        row["avg_delivery_days"] for row in documents(waybill("top sellers @/live"))
    ] == [6.5, 0.0, 4.0]


def test_track_trims_order_id_and_reports_unknown_orders(waybill):
    order, *entries = documents(waybill("track ' ORD-000005 ' @/live"))

    assert (order["status"], order["entry_count"]) == ("TERMINATED", 2)
    assert [entry["event_type"] for entry in entries] == [
        "ORDER_CREATED",
        "ORDER_TERMINATED",
    ]
    with pytest.raises(SystemExit, match="Order not found"):
        waybill("track ord-000005 @/live")


def test_batch_jobs_read_live_system_tables(waybill, folder):
    waybill("merge-events @/live/live_feed @/merged")
    waybill("refresh-analytics @/merged/order_state @/reports")

    assert [
        row["seller_id"]
        for row in read_csv_folder(f"{folder}/reports/seller_performance.csv")
    ] == [seller for seller, *_ in six_orders.EXPECTED_SELLERS]
    assert f" {six_orders.EXPECTED_EVENT_COUNT}|" in waybill(
        "archive-events @/live/event_log @/archive"
    )


@pytest.mark.parametrize(
    ("line", "output"),
    [
        ("load-exports @/exports", "raw_reviews"),
        ("export-id-maps @/exports", "id_maps/customer_unique_id_map.csv"),
        ("extend-id-map --id-column seller_id @/exports", "seller_id_map"),
        ("backfill-state --keep-status @/exports", "order_state"),
        ("seller-report @/exports", "seller_report.csv"),
        ("rebuild-state @/live/live_feed", "order_state"),
        (
            "update-daily-kpi --batch-id 1 @/live/order_state @/live/live_feed",
            "daily_counts",
        ),
        ("sample-log --share 0.5 @/live/live_feed", "event_log.csv"),
        ("validate-messages @/queue", "accepted_messages"),
        ("decode-feed @/queue", "typed_feed"),
        ("consume-state @/queue", "order_state"),
        ("consume-state-with-expiry --days 9999 @/queue", "order_patches"),
        ("consume-timelines @/queue", "timeline_entries"),
        ("continuous-analytics @/queue", "daily_kpi.csv"),
        ("serve-analytics @/queue", "analytics_region_delay"),
        ("serve-tracking @/queue", "timeline_heads"),
        ("extend-log @/exports", "logged_events"),
        ("build-log --maps @/maps @/exports", "event_log.csv"),
        ("alert-late-deliveries @/queue", "late_delivery_alerts"),
    ],
)
def test_command_writes_output(waybill, out, line, output):
    waybill(f"{line} {out}")
    assert any(Path(out, output).rglob("_SUCCESS"))


def test_trained_model_scores_recent_orders(spark, waybill, out):
    waybill(f"train late-delivery {out}/models @/live/order_state --before 2018-02-01")
    waybill(
        f"score late-delivery {out}/models @/live/order_state {out} --since 2018-01-03"
    )

    assert spark.read.parquet(f"{out}/late-delivery-scores").count() == 2


def test_monitor_subscribes_to_shared_queue(waybill):
    assert "ORD-000002" in waybill("monitor missed-deadlines @/queue @/monitors")


def test_query_runs_by_name_with_parameters(spark, waybill, folder, small_dir):
    waybill(f"query top_late_sellers {small_dir} --output @/results --set limit=7")
    waybill(
        f"query overdue_open_orders {small_dir} --output @/results --set as_of=2000-01-01"
    )

    assert spark.read.parquet(f"{folder}/results/top_late_sellers.parquet").count() == 7
    assert spark.read.parquet(f"{folder}/results/overdue_open_orders.parquet").isEmpty()
    with pytest.raises(SystemExit, match="takes limit, not size"):
        waybill(f"query top_late_sellers {small_dir} --set size=7")


@pytest.mark.parametrize(
    ("line", "missing"),
    [
        ("build-log @/nowhere @/never", "raw_orders"),
        ("publish @/nowhere @/never", "nowhere"),
        ("rebuild-state @/nowhere @/never", "nowhere"),
        ("live @/nowhere @/never", "nowhere"),
        ("top days @/built", "analytics_daily_kpi"),
    ],
)
def test_missing_input_exits_before_writing_output(waybill, folder, line, missing):
    with pytest.raises(SystemExit, match=missing):
        waybill(line)
    assert not (folder / "never").exists()


def test_merge_rejects_streaming_output_directory(waybill):
    with pytest.raises(SystemExit, match="belongs to a stream"):
        waybill("merge-events @/live/live_feed @/live")


def test_looping_consumer_shuts_down_gracefully_on_sigint(
    spark, waybill, out, monkeypatch
):
    def schedule_interrupt(signum, handler):
        if signum == signal.SIGINT:
            Timer(2, handler, [signum, None]).start()

    monkeypatch.setattr(signal, "signal", schedule_interrupt)
    waybill(f"validate-messages @/queue {out} --loop")

    assert not spark.streams.active
