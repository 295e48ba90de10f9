"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_RANGES = 64
_PREFIX_LENGTHS = range(1, 21)


def skew_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that spreads hot keys in ``df`` across tasks.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise splits
    skewed shuffle partitions. It only splits them if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An upstream aggregation or join on the same key, or a
    downstream aggregation on it, silently sends the entire hot key to one task. Joining on derived
    copies of the keys, which Spark treats as different columns, prevents this.
    """
    return _salted_join(
        df, lookup, [on] if isinstance(on, str) else on, "greatest({0}, {0})", how
    )


def build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a range predicate covering all given string or integer keys, for page skipping in sorted Parquet.

    Keys are grouped by the longest prefix that yields at most ``_MAX_RANGES`` groups, and each group
    becomes one range. When ids are sequential and lookups mostly target recent ones, this prunes most
    of a table's historical data.
    """
    keys_by_length = keys_df.select(
        key, F.explode(F.lit([0, *_PREFIX_LENGTHS])).alias("length")
    )
    prefix = F.left(F.col(key).cast("string"), "length")
    ranges = keys_by_length.groupBy("length", prefix).agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    )
    # The group count never decreases with prefix length, so usable lengths sort first and aren't truncated.
    candidate_ranges = ranges.orderBy("length").limit(
        (len(_PREFIX_LENGTHS) + 1) * (_MAX_RANGES + 1)
    )
    ranges_within_limit = F.when(
        F.count("*") <= _MAX_RANGES, F.collect_list(F.struct("low", "high"))
    )
    ranges_by_length = sorted(
        candidate_ranges.groupBy("length").agg(ranges_within_limit).collect()
    )
    *_, finest_ranges = [], *takewhile(bool, (groups for _, groups in ranges_by_length))
    predicates = (
        f"{key} BETWEEN {_sql_literal(row.low)} AND {_sql_literal(row.high)}"
        for row in finest_ranges
        if row.low is not None
    )
    return F.expr(" OR ".join(predicates) or "false")


def _sql_literal(value: str | int) -> str:
    return (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else str(value)
    )


def with_placeholders(
    lookup: DataFrame, key: str, referencing_df: DataFrame
) -> DataFrame:
    """Add placeholder rows to ``lookup`` for the null key and for each unmatched key in ``referencing_df``."""
    existing = lookup.where(f"{key} IS NOT NULL")
    null_key = lookup.sparkSession.range(1, numPartitions=1).selectExpr("NULL", "false")
    keys = (
        existing.selectExpr(key, "true AS is_known")
        .union(referencing_df.selectExpr(key, "false"))
        .union(null_key)
    )
    missing_keys = (
        keys.groupBy(key)
        .agg(F.bool_or("is_known").alias("is_known"))
        .where("NOT is_known")
        .select(key)
    )
    return existing.unionByName(missing_keys, allowMissingColumns=True)


def join_with_duplicate_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join to a lookup built by :func:`with_placeholders` that may contain any number of duplicate keys.

    The result matches a left join, but Spark can't split skewed partitions on a left join's right side.
    The placeholders allow an inner join, which handles skew on both sides. Keys must be non-empty strings.
    """
    return _salted_join(df, lookup, [key], "coalesce({0}, '')", "inner")


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], key_template: str, how: str
) -> DataFrame:
    join_keys = [f"_copy_of_{key}" for key in keys]
    key_exprs = [
        f"{key_template.format(key)} AS {alias}" for key, alias in zip(keys, join_keys)
    ]
    joined = df.selectExpr("*", *key_exprs).join(
        lookup.selectExpr("*", *key_exprs).drop(*keys), join_keys, how
    )
    return joined.drop(*join_keys)
