"""Tests that row numbering and window functions match Spark's built-ins when groups span partitions."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from waybill.operators import ordering
from waybill.operators.ordering import OrderedGroups, number_rows, top, with_tie_breaker
from waybill.schemas import BIGINT, STRING

SCHEMA = {"key": STRING, "seq": BIGINT, "value": BIGINT}


@pytest.fixture
def rows(frame):
    rng = Random(3)
    keys = ["hot"] * 300 + [None] * 100 + [f"k{rng.randrange(40)}" for _ in range(200)]
    rng.shuffle(keys)
    return frame(
        SCHEMA,
        [
            (key, seq, rng.choice([None, rng.randrange(1000)]))
            for seq, key in enumerate(keys)
        ],
    )


def partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_window_functions_match_spark_builtins(rows, many_partitions):
    groups = OrderedGroups.of(rows, ["key"], [F.desc("seq")]).with_columns(
        number=ordering.row_number(),
        total=ordering.running_sum("seq"),
        highest=ordering.preceding_max("value"),
        lowest=ordering.preceding_min("value"),
        before=ordering.lag("value"),
        after=ordering.lead("value"),
    )

    window = "PARTITION BY key ORDER BY seq DESC"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    expected = rows.selectExpr(
        "*",
        f"row_number() OVER ({window})",
        f"sum(seq) OVER ({window})",
        f"max(value) OVER ({preceding_window})",
        f"min(value) OVER ({preceding_window})",
        f"lag(value) OVER ({window})",
        f"lead(value) OVER ({window})",
    )
    assert_same_rows(groups.rows(), expected)


def test_windows_span_partitions_emptied_by_filter(rows, many_partitions):
    predicate = "seq < 40 OR seq > 560"
    groups = OrderedGroups.of(rows, ["key"], ["seq"]).where(predicate)
    actual = groups.with_columns(
        number=ordering.row_number(), after=ordering.lead("seq")
    ).rows()

    window = "OVER (PARTITION BY key ORDER BY seq)"
    assert_same_rows(
        actual,
        rows.where(predicate).selectExpr(
            "*", f"row_number() {window}", f"lead(seq) {window}"
        ),
    )


def test_large_group_is_split_across_partitions(rows, many_partitions):
    hot_key_df = OrderedGroups.of(rows, ["key"], ["seq"]).rows().where("key = 'hot'")

    assert max(partition_sizes(hot_key_df)) <= 2 * 600 / many_partitions


def test_row_numbers_are_consecutive_in_sort_order(rows, many_partitions):
    actual = number_rows(rows, [F.asc_nulls_last("value"), F.desc("seq")], "place")

    assert actual.total == 600
    assert_same_rows(
        actual.rows,
        rows.selectExpr("*", "row_number() OVER (ORDER BY value NULLS LAST, seq DESC)"),
    )


def test_duplicate_rows_are_split_across_partitions_and_uniquely_numbered(
    frame, many_partitions
):
    duplicates_df = with_tie_breaker(frame({"key": STRING}, [("same",)] * 600), "copy")
    actual = number_rows(duplicates_df, ["key", "copy"], "place").rows

    assert sorted(row.place for row in actual.collect()) == list(range(1, 601))
    assert max(partition_sizes(actual)) <= 2 * 600 / many_partitions


@pytest.mark.parametrize("small_group_rows", [50, 1000])
def test_small_and_large_groups_sort_and_number_consistently(
    rows, many_partitions, monkeypatch, small_group_rows
):
    monkeypatch.setattr(ordering, "_SMALL_GROUP_ROWS", small_group_rows)
    rows = rows.drop("seq")

    actual = ordering.number_rows_in_groups(rows, ["key"], ["value"], "number")

    expected = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value) AS number"
    )
    assert actual.collect() == expected.orderBy("key", "number").collect()
    assert max(partition_sizes(actual)) <= max(
        small_group_rows, 2 * 600 / many_partitions
    )


def test_top_ranks_rows_and_validates_limit(rows):
    assert [
        (row.seq, row.place) for row in top(rows, [F.desc("seq")], 2, "place").collect()
    ] == [(599, 1), (598, 2)]
    assert top(rows, ["seq"], 0, "place").isEmpty()
    with pytest.raises(ValueError, match="negative"):
        top(rows, ["seq"], -1, "place")
