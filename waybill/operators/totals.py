"""Subtotals and grand totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL = "*"


def cube_totals(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate over every subset of the keys, labelling rolled-up keys with ``*``.

    Keys must be non-null strings. Pre-aggregate the input by these keys, since each row is replicated
    once per grouping set. Unlike Spark's ``cube``, this guarantees a grand total even for empty input:
    it adds an all-null row and then drops the extra groups that row creates.
    """
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    cubed = df.unionByName(null_row, allowMissingColumns=True).cube(*keys)
    key_labels = (
        F.expr(f"if(grouping({key}) = 1, '{ALL}', {key}) AS _shown_{key}")
        for key in keys
    )
    totals = cubed.agg(*key_labels, *aggregates).drop(*keys)
    return totals.withColumnsRenamed({f"_shown_{key}": key for key in keys}).dropna(
        subset=list(keys)
    )
