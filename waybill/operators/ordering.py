"""Skew-resistant row numbering and window functions that split large tables and groups across tasks.

Spark evaluates each window partition in a single task, which fails when one order or seller accounts
for a third of the rows. This module range-partitions rows into *slices* of roughly equal size, so a
large group spans many tasks. Each slice is evaluated independently, then adjusted with a carry value
from the group's other slices. There are at most two carries per slice, regardless of skew.

Rows with equal sort keys land in the same slice, so a sort order should end with a unique key.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.scratch import checkpointed

SortKey = Column | str
Materializer = Callable[[DataFrame], DataFrame]

# The lower 33 bits of monotonically_increasing_id hold the row index within its partition.
_IDS_PER_PARTITION = 2**33

# Groups up to this size are small enough to process in a single task.
_SMALL_GROUP_ROWS = 10_000

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _sliced(
    rows: DataFrame, order: Sequence[SortKey], materialize: Materializer
) -> DataFrame:
    """Sort the rows and add ``_slice`` (partition id) and ``_place`` (0-based index within the slice).

    Range boundaries are sampled, so the result is materialized to keep them the same for later passes.
    """
    return materialize(_with_row_positions(rows.orderBy(*order)))


def _with_row_positions(rows: DataFrame) -> DataFrame:
    positions = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id() % _IDS_PER_PARTITION,
    }
    return rows.withColumns(positions)


def row_hash(rows: DataFrame) -> Column:
    """Return a 64-bit hash of all columns. Spark's hashes skip nulls, so null flags are hashed too."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in rows.columns)})"
    )


def with_tie_breaker(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique tie-breaker column so that duplicate rows can span slices.

    Each partition is sorted first so that a retried task assigns the same values.
    """
    return rows.sortWithinPartitions(row_hash(rows)).withColumn(
        name, F.monotonically_increasing_id()
    )


class NumberedRows(NamedTuple):
    """A numbered DataFrame and its row count."""

    rows: DataFrame
    total: int


def number_rows(
    rows: DataFrame,
    order: Sequence[SortKey],
    name: str,
    materialize: Materializer = checkpointed,
) -> NumberedRows:
    """Assign global 1-based row numbers in the given order, using a single shuffle.

    ``materialize`` persists the sorted rows; the default also preserves range partitioning and sort order.
    """
    return _number_across_slices(_sliced(rows, order, materialize), name)


def number_rows_as_stored(rows: DataFrame, name: str) -> NumberedRows:
    """Assign 1-based row numbers to a checkpointed DataFrame in its stored order, without a shuffle."""
    return _number_across_slices(_with_row_positions(rows), name)


def _number_across_slices(sliced: DataFrame, name: str) -> NumberedRows:
    sizes = dict(sliced.groupBy("_slice").count().collect())
    slice_offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
        )
    )
    # Pass the offsets as JSON so they reach the JVM in one call, regardless of the number of slices.
    offset = F.get(
        F.from_json(F.lit(json.dumps(slice_offsets)), "array<bigint>"), "_slice"
    )
    numbered = sliced.withColumn(name, offset + F.col("_place")).drop(
        "_slice", "_place"
    )
    return NumberedRows(numbered, sum(sizes.values()))


def validate_limit(limit: int) -> None:
    """Raise ``ValueError`` if the row limit is negative."""
    if limit < 0:
        raise ValueError(f"A limit can't be negative, got {limit}")


def top(
    rows: DataFrame, order: Sequence[SortKey], limit: int, rank_column: str
) -> DataFrame:
    """Return the top ``limit`` rows with their rank, using a per-partition top-N instead of a global sort."""
    validate_limit(limit)
    top_rows = rows.orderBy(*order).limit(limit)
    return top_rows.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))


@dataclass(frozen=True)
class WindowFunction:
    """A window function split into three SQL templates for per-slice evaluation.

    ``summary`` is the partial aggregate for one slice of a group. ``carry`` combines the ``{summary}``
    values over the ``{slices}`` window into the value a slice needs from the others. ``result`` combines
    ``{carry}`` with the slice-local ``{rows}`` window. The carry is null for a group in a single slice.
    """

    summary: str
    carry: str
    result: str


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group."""
    return WindowFunction(
        "count(*)",
        f"sum({{summary}}) OVER ({{slices}} {_PRECEDING_FRAME})",
        "coalesce({carry}, 0) + row_number() OVER ({rows})",
    )


def running_sum(value: str) -> WindowFunction:
    """Return the cumulative sum of ``value`` within the group, including the current row."""
    return WindowFunction(
        f"sum({value})",
        f"sum({{summary}}) OVER ({{slices}} {_PRECEDING_FRAME})",
        f"coalesce({{carry}}, 0) + sum({value}) OVER ({{rows}} ROWS UNBOUNDED PRECEDING)",
    )


def preceding_max(value: str) -> WindowFunction:
    """Return the maximum non-null ``value`` over the group's preceding rows."""
    return _preceding_extreme(value, "max", "greatest")


def preceding_min(value: str) -> WindowFunction:
    """Return the minimum non-null ``value`` over the group's preceding rows."""
    return _preceding_extreme(value, "min", "least")


def _preceding_extreme(value: str, agg_func: str, combine_func: str) -> WindowFunction:
    return WindowFunction(
        f"{agg_func}({value})",
        f"{agg_func}({{summary}}) OVER ({{slices}} {_PRECEDING_FRAME})",
        f"{combine_func}({{carry}}, {agg_func}({value}) OVER ({{rows}} {_PRECEDING_FRAME}))",
    )


def lag(value: str) -> WindowFunction:
    """Return ``value`` from the previous row in the group, or null for the first row."""
    return _offset_function(value, "max_by", "lag")


def lead(value: str) -> WindowFunction:
    """Return ``value`` from the next row in the group, or null for the last row."""
    return _offset_function(value, "min_by", "lead")


def _offset_function(
    value: str, boundary_func: str, offset_func: str
) -> WindowFunction:
    return WindowFunction(
        f"{boundary_func}({value}, _place)",
        f"{offset_func}({{summary}}) OVER ({{slices}})",
        f"if({offset_func}(_place) OVER ({{rows}}) IS NULL, {{carry}}, {offset_func}({value}) OVER ({{rows}}))",
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows sorted within groups, supporting window functions over groups of any size.

    >>> groups = OrderedGroups.of(events, keys=["order_id"], order=["event_time"])
    >>> groups.with_columns(step=row_number(), next_type=lead("event_type")).rows()
    """

    _rows: DataFrame
    _keys: list[str]
    _cut_groups: DataFrame
    _is_windowed: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[SortKey]
    ) -> OrderedGroups:
        """Sort the rows by ``keys`` and ``order``, and checkpoint them."""
        sliced = _sliced(rows, [*keys, *order], checkpointed)
        # Any group that spans slices is the first group in some slice, so one row per slice covers them all.
        return cls(sliced, list(keys), sliced.where("_place = 0").select(*keys))

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter the rows. Subsequent window functions only see rows that match."""
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **functions: WindowFunction) -> OrderedGroups:
        """Add one column per window function. Carries are checkpointed so later calls don't recompute them."""
        keys_sql = ", ".join(self._keys)
        window_specs = {
            "slices": f"PARTITION BY {keys_sql} ORDER BY _slice",
            "rows": f"PARTITION BY _slice, {keys_sql} ORDER BY _place",
        }
        summary_exprs = []
        carry_exprs = []
        result_exprs = []
        for name, function in functions.items():
            template_args = {
                **window_specs,
                "summary": f"_summary_{name}",
                "carry": f"_carry_{name}",
            }
            summary_exprs.append(F.expr(f"{function.summary} AS _summary_{name}"))
            carry_exprs.append(
                f"{function.carry.format(**template_args)} AS _carry_{name}"
            )
            result_exprs.append(f"{function.result.format(**template_args)} AS {name}")

        slice_keys = ["_slice", *self._keys]
        carries = checkpointed(
            _broadcast_join(self._rows, self._cut_groups, self._keys, "semi")
            .groupBy(*slice_keys)
            .agg(*summary_exprs)
            .selectExpr(*slice_keys, *carry_exprs)
        )
        rows = self._rows
        if not self._is_windowed:
            rows = rows.repartitionById(max(rows.rdd.getNumPartitions(), 1), "_slice")
        windowed = _broadcast_join(rows, carries, slice_keys, "left").selectExpr(
            *rows.columns, *result_exprs
        )
        return replace(self, _rows=windowed, _is_windowed=True)

    def rows(self) -> DataFrame:
        """Return the DataFrame with all added columns, still sorted across partitions."""
        return self._rows.drop("_slice", "_place")


def number_rows_in_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[SortKey], name: str
) -> DataFrame:
    """Assign 1-based row numbers within each group, then sort and checkpoint the result.

    Optimized for mostly small groups, which are never split and are shuffled only once. Large groups are
    detected in an initial pass over the keys, numbered separately, then range-partitioned by row number.
    """
    hashed = rows.withColumn("_group", row_hash(rows.select(*keys)))
    hot_keys = checkpointed(
        hashed.groupBy("_group")
        .count()
        .where(F.col("count") > _SMALL_GROUP_ROWS)
        .select("_group")
    )
    split_keys = [] if hot_keys.isEmpty() else ["_number"]
    if split_keys:
        unskewed, skewed = (
            hashed.join(F.broadcast(hot_keys), "_group", how).drop("_group")
            for how in ("anti", "semi")
        )
        groups = OrderedGroups.of(
            with_tie_breaker(skewed, "_copy"), keys, [*order, "_copy"]
        )
        skewed = groups.with_columns(_number=row_number()).rows().drop("_copy")
        rows = unskewed.unionByName(skewed, allowMissingColumns=True)
    row_num = F.coalesce(
        *split_keys,
        F.row_number().over(Window.partitionBy(*keys, *split_keys).orderBy(*order)),
    )
    numbered = rows.repartitionByRange(*keys, *split_keys).withColumn(
        name, row_num.cast("long")
    )
    return checkpointed(
        numbered.sortWithinPartitions(*keys, *split_keys, *order).drop("_number")
    )


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join a lookup of at most two rows per slice, using null-safe key equality."""
    renamed = lookup.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    condition = F.expr(" AND ".join(f"{key} <=> _other_{key}" for key in keys))
    return rows.join(F.broadcast(renamed), condition, how)
