"""Tests that skew joins match regular join results and split hot keys that a regular join leaves in one partition."""

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from waybill.operators.joins import (
    join_with_duplicate_keys,
    skew_join,
    with_placeholders,
)
from waybill.schemas import BIGINT, STRING
from waybill.session import session_settings

# Disable broadcast joins and lower the AQE thresholds so a few thousand rows trigger skew handling.
LARGE_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_regular_join(frame, how):
    left_df = frame(
        {"key": STRING, "left": BIGINT}, [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    lookup_df = frame(
        {"key": STRING, "right": BIGINT}, [("a", 5), ("a", 6), ("c", 7), (None, 8)]
    )

    assert_same_rows(
        skew_join(left_df, lookup_df, "key", how), left_df.join(lookup_df, "key", how)
    )


def test_join_with_placeholders_matches_left_join(frame):
    left_df = frame(
        {"key": STRING, "left": BIGINT},
        [("a", 1), ("b", 2), ("b", 3), (None, 4), (None, 5)],
    )
    lookup_df = frame(
        {"key": STRING, "right": BIGINT}, [("a", 6), ("a", 6), ("c", 7), (None, 8)]
    )

    joined_df = join_with_duplicate_keys(
        left_df, with_placeholders(lookup_df, "key", left_df), "key"
    )
    assert_same_rows(joined_df, left_df.join(lookup_df, "key", "left"))


def max_partition_size(df):
    return max(
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count("filler"))
        .collect()
    )


@pytest.fixture
def busy(spark):
    """Return a skewed DataFrame in which a third of the rows share one join key."""
    df = spark.range(0, 30000, numPartitions=8)
    return df.selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "nullif(md5(string(id)), '') AS filler"
    )


def test_splits_hot_key_when_lookup_is_aggregated_by_join_key(spark, busy):
    counts_df = busy.groupBy("key").count()
    with session_settings(spark, LARGE_JOIN_CONF):
        assert max_partition_size(busy.join(counts_df, "key")) >= 10000
        assert max_partition_size(skew_join(busy, counts_df, "key")) < 3000


def test_splits_hot_key_on_lookup_side(spark, busy):
    df = spark.range(30000).selectExpr("string(id) AS key")
    with session_settings(spark, LARGE_JOIN_CONF):
        assert max_partition_size(df.join(busy, "key", "left")) >= 10000
        assert (
            max_partition_size(
                join_with_duplicate_keys(df, with_placeholders(busy, "key", df), "key")
            )
            < 3000
        )
