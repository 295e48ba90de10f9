"""Tests for CSV, queue and database sources and the shared scratch directory."""

import csv
import json
from datetime import datetime
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.support.compare import assert_same_rows
from tests.support.six_orders import write_csv_files
from tests.support.tables import march_timestamp
from waybill.operators.kpis import REFRESH_COLUMNS
from waybill.plans.analytics import extract_orders, replace_analytics_table
from waybill.schemas import BIGINT, INTEGER, STRING, TIMESTAMP
from waybill.scratch import new_scratch_path
from waybill.session import shuffle_settings
from waybill.sources import queues
from waybill.sources.database import Database, time_range_predicates
from waybill.sources.exports import read_csv_exports
from waybill.sources.files import HadoopFileSystem
from waybill.sources.queues import FileQueue, from_kafka_records
from waybill.sources.tables import read_stored_orders

KEY_VALUE_SCHEMA = {"key": STRING, "value": BIGINT}


def test_missing_export_is_reported_unless_filename_is_overridden(spark, tmp_path):
    exports_dir = write_csv_files(tmp_path / "exports")
    Path(exports_dir, "raw_sellers.csv").rename(Path(exports_dir, "vendors.csv"))

    with pytest.raises(FileNotFoundError, match=r"raw_sellers\.csv"):
        read_csv_exports(spark, exports_dir)
    assert (
        read_csv_exports(
            spark, exports_dir, {"raw_sellers": "vendors.csv"}
        ).sellers.count()
        == 2
    )


def collect_micro_batches(stream, checkpoint):
    batches = []
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.append(sorted(row[0] for row in batch_df.collect()))
    )
    writer.start().awaitTermination()
    return batches


def test_queue_replays_rows_in_sequence_order(spark, out, monkeypatch):
    monkeypatch.setattr(queues, "_ROWS_PER_FILE", 4)
    queue = FileQueue(spark, f"{out}/queue", {"id": BIGINT})
    assert queue.last_sequence() == 0
    for start, end in ((1, 61), (61, 61), (61, 101), (101, 101)):
        queue.append(spark.range(start, end).repartitionByRange(3, "id"))

    batches = collect_micro_batches(queue.replay(min_batches=5), f"{out}/checkpoint")

    assert [seq for batch in batches for seq in batch] == list(range(1, 101))
    assert len(batches) >= 5
    assert queue.last_sequence() == 100


def test_interrupted_append_publishes_no_rows(spark, out, monkeypatch):
    monkeypatch.setattr(
        HadoopFileSystem, "set_modified", MagicMock(side_effect=[True, False])
    )
    queue = FileQueue(spark, out, {"id": BIGINT})

    with pytest.raises(OSError, match="in order"):
        queue.append(spark.range(1, 9, numPartitions=2))
    assert queue.last_sequence() == 0


def test_kafka_records_keep_their_order_within_a_partition(spark):
    records = spark.sql(
        "SELECT *, timestamp_seconds(0) AS timestamp, CAST('é' AS binary) AS value "
        "FROM VALUES (0, 5L), (0, 6L), (1, 5L) AS records(partition, offset)"
    )
    first, second, other = from_kafka_records(records).collect()

    assert first.message_seq < other.message_seq < second.message_seq
    assert (first.received_at, first.body) == (datetime(1970, 1, 1), "é")


def test_partitioned_jdbc_read_does_not_drop_or_duplicate_rows(
    spark, awkward_dir, monkeypatch
):
    orders = read_stored_orders(spark, awkward_dir)
    orders.createOrReplaceTempView("orders")
    jdbc_calls = []

    def fake_jdbc_read(_reader, _url, table, predicates=("true",), properties=None):
        jdbc_calls.append(
            (len(predicates), properties["user"], properties["preferTimestampNTZ"])
        )
        return spark.sql(
            " UNION ALL ".join(
                f"SELECT * FROM {table} WHERE {predicate}" for predicate in predicates
            )
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    # The JDBC URL and user are placeholders; no connection is opened.
    extracted = extract_orders(
        spark, Database("jdbc:example:shop", {"user": "analyst"}, connections=5)
    )

    assert_same_rows(extracted, orders.select(*REFRESH_COLUMNS))
    assert jdbc_calls[-1] == (5, "analyst", "true")


@pytest.mark.parametrize(
    "bounds", [(None, None), (march_timestamp(1), march_timestamp(1))]
)
def test_null_or_equal_time_bounds_produce_single_predicate(bounds):
    assert time_range_predicates("purchased", *bounds, count=8) == ["1 = 1"]


def test_jdbc_table_is_truncated_and_reloaded(frame, out, monkeypatch):
    mock_write = MagicMock()
    monkeypatch.setattr(DataFrameWriter, "jdbc", mock_write)
    replace_analytics_table(
        frame(KEY_VALUE_SCHEMA, [("a", 1)]),
        "totals",
        out,
        Database("jdbc:example:shop"),
    )

    assert mock_write.call_args.args == ("jdbc:example:shop", "totals")
    assert mock_write.call_args.kwargs["mode"] == "overwrite"
    assert mock_write.call_args.kwargs["properties"]["truncate"] == "true"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[3,2,1024]"])
def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_clusters(spark, master):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )

    mock_spark = MagicMock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        new_scratch_path(mock_spark, "x")


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    mock_spark = MagicMock(
        **{"conf.get.return_value": None, "sparkContext.defaultParallelism": 16}
    )
    counts = [
        shuffle_settings(mock_spark, size)["spark.sql.shuffle.partitions"]
        for size in (10**6, 2**40, 10**14)
    ]

    assert counts == ["16", "16384", "100000"]
    assert shuffle_settings(spark, 2**40) == {}
