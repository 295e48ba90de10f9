"""Tests for batch tables: contents, failure recovery and per-batch I/O cost."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows
from tests.support.plans import count_scanned_rows
from waybill.schemas import BIGINT, STRING
from waybill.sources import batch_tables
from waybill.sources.batch_tables import (
    AppendTable,
    BatchFolders,
    KeyedTable,
    TotalsTable,
    VersionedTable,
)

KEY_VALUE_SCHEMA = {"key": STRING, "value": BIGINT}


@pytest.fixture(autouse=True)
def frequent_merges(monkeypatch):
    monkeypatch.setattr(BatchFolders, "folders_per_merge", 2)


def simulate_interrupted_write(monkeypatch, write_fn):
    def fail_before_success_marker(df, path, **_):
        writer = df.limit(0).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.mode("overwrite").parquet(path)
        raise OSError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(batch_tables, "write_with_marker", fail_before_success_marker)
        write_fn()


def test_append_table_contains_each_committed_batch_exactly_once(
    spark, frame, out, monkeypatch
):
    table = AppendTable(spark, out, KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    for batch_id, value in ((0, 1), (1, 2), (1, 3)):
        table.write(frame(KEY_VALUE_SCHEMA, [("a", value)]), batch_id)
    simulate_interrupted_write(
        monkeypatch, lambda: table.write(frame(KEY_VALUE_SCHEMA, [("a", 4)]), 2)
    )

    assert_same_rows(table.read(), [("a", 1), ("a", 3)])
    assert_same_rows(table.read(after=0), [("a", 3)])
    assert table.last_batch() == 1


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, frame, out):
    table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"])
    batches = [
        {"a": 1, "b": 1},
        {"a": None, "c": 2},
        {"d": 3},
        {"a": 4, "b": None},
        {"c": 5},
        {"d": None},
        {"b": 7},
    ]
    expected_states = [{}]
    for batch_id, changes in enumerate(batches):
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.write(frame({**KEY_VALUE_SCHEMA, "deleted": "boolean"}, rows), batch_id)
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | changes).items()
                if value is not None
            }
        )

    assert [
        dict(table.read(before=batch_id).collect())
        for batch_id in range(len(expected_states))
    ] == expected_states
    assert dict(
        table.lookup(
            frame({"key": STRING}, [("b",), ("c",), ("d",), ("it's",)])
        ).collect()
    ) == {"b": 7, "c": 5}
    assert dict(table.changed(before=6, after=2).collect()) == {"a": 4, "c": 5}
    input_folders = {
        "/".join(Path(file).parts[-3:-1]) for file in table.read().inputFiles()
    }
    assert input_folders == {
        "merged-2/batch_id=3",
        "merged-1/batch_id=5",
        "changes/batch_id=6",
    }
    assert table.superseded_folders() == [
        *(f"{out}/changes/batch_id={batch_id}" for batch_id in range(4)),
        *(f"{out}/merged-1/batch_id={batch_id}" for batch_id in (1, 3)),
    ]


def test_copy_excluding_superseded_folders_and_latest_compaction_has_all_rows(
    spark, frame, out, tmp_path
):
    table = AppendTable(spark, out, KEY_VALUE_SCHEMA)
    for batch_id in range(6):
        table.write(frame(KEY_VALUE_SCHEMA, [("a", batch_id)]), batch_id)

    for folder in {*map(str, Path(out).glob("*/*"))} - {
        *table.superseded_folders(),
        f"{out}/merged-1/batch_id=5",
    }:
        shutil.copytree(folder, tmp_path / "copy" / Path(folder).relative_to(out))

    assert sorted(path.name for path in (tmp_path / "copy").iterdir()) == [
        "changes",
        "merged-2",
    ]
    assert_same_rows(
        AppendTable(spark, str(tmp_path / "copy"), KEY_VALUE_SCHEMA).read(),
        table.read(),
    )


def test_recovers_from_interrupted_retry_of_compacted_batch(
    spark, frame, out, monkeypatch
):
    table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"])
    table.write(frame(KEY_VALUE_SCHEMA, [("a", 0), ("b", 0)]), 0)
    table.write(frame(KEY_VALUE_SCHEMA, [("a", 1)]), 1)
    simulate_interrupted_write(
        monkeypatch, lambda: table.write(frame(KEY_VALUE_SCHEMA, [("a", 1)]), 1)
    )
    assert dict(table.read().collect()) == {"a": 1, "b": 0}

    table.write(frame(KEY_VALUE_SCHEMA, [("a", 1)]), 1)
    table.write(frame(KEY_VALUE_SCHEMA, [("c", 2)]), 2)

    assert dict(table.read().collect()) == {"a": 1, "b": 0, "c": 2}


def test_batch_io_does_not_grow_with_state_size(spark, tmp_path):
    def make_orders(start, end):
        ids_df = spark.range(start, end, numPartitions=1)
        return ids_df.selectExpr("format_string('ORD-%06d', id) AS key", "id AS value")

    def measure_io(state_size):
        table = KeyedTable(
            spark, str(tmp_path / str(state_size)), KEY_VALUE_SCHEMA, ["key"]
        )
        rows_read = 0
        table.replace(make_orders(0, state_size), 0)
        for batch_id in range(1, 5):
            upserts_df = make_orders(
                state_size + 100 * batch_id - 300, state_size + 100 * batch_id
            ).union(make_orders(1, 2))
            rows_read += count_scanned_rows(
                table.lookup(upserts_df.select("key"), before=batch_id)
            )
            table.write(upserts_df, batch_id)
        return (
            rows_read,
            sum(
                pq.read_metadata(file).num_rows
                for file in Path(table.path).rglob("part-*")
            )
            - state_size,
        )

    assert measure_io(200_000) == pytest.approx(measure_io(20_000), rel=0.1)


def test_rejects_batches_at_or_before_latest_snapshot(spark, frame, out):
    table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"])
    df = frame(KEY_VALUE_SCHEMA, [("a", 1)])
    table.replace(df, 3)

    with pytest.raises(ValueError, match="whole copy"):
        table.write(df, 3)
    with pytest.raises(ValueError, match="is past batch 2"):
        table.write(df, 2)


def test_totals_table_counts_replayed_batch_once(spark, frame, out):
    table = TotalsTable(spark, out, KEY_VALUE_SCHEMA, {"value": "sum"})
    for batch_id in (0, 0, 1, 1, 2):
        table.write(frame(KEY_VALUE_SCHEMA, [("a", 10**batch_id)]), batch_id)

    assert_same_rows(table.read(), [("a", 111)])


def test_versioned_table_stays_readable_across_failed_and_successful_replacements(
    spark, frame, out, monkeypatch
):
    table = VersionedTable(spark, out)
    table.replace(frame(KEY_VALUE_SCHEMA, [("a", 1)]))
    previous_version_df = table.read()

    simulate_interrupted_write(
        monkeypatch, lambda: table.replace(frame(KEY_VALUE_SCHEMA, [("a", 2)]))
    )
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(frame(KEY_VALUE_SCHEMA, [("a", 3)]))

    assert_same_rows(table.read(), [("a", 3)])
    assert_same_rows(previous_version_df, [("a", 1)])
