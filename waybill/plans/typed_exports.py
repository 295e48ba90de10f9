"""Load the shop exports into typed tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import parse_time
from waybill.session import run_concurrently
from waybill.sources.exports import Exports
from waybill.sources.tables import replace_table

_TIME_SUFFIXES = ("_timestamp", "_at", "_date")


def load_exports(exports: Exports, output_dir: str) -> DataFrame:
    """Overwrite the eight typed tables and return their column profile. Invalid timestamps become null."""
    tables = exports.transform(_with_parsed_times).by_name()
    writers = (
        partial(replace_table, rows, f"{output_dir}/{name}")
        for name, rows in tables.items()
    )
    return profile_columns(
        dict(zip(tables, run_concurrently(exports.orders.sparkSession, *writers)))
    )


def _with_parsed_times(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: parse_time(name)
            for name in rows.columns
            if name.endswith(_TIME_SUFFIXES)
        }
    )


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per table and column, plus total length for string columns."""
    unpivoted = reduce(
        DataFrame.union, (_unpivot_cells(name, rows) for name, rows in tables.items())
    )
    group_keys = ("table_name", "column_name", "is_text")
    return (
        unpivoted.groupBy(*group_keys, "value")
        .agg(F.sum("cells").alias("cells"))
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(cells) AS row_count"),
            F.expr("sum(if(value IS NULL, cells, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr(
                "if(is_text, coalesce(sum(cells * length(value)), 0), NULL) AS total_chars"
            ),
        )
        .drop("is_text")
    )


def _unpivot_cells(table_name: str, rows: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, adding a zero-weight placeholder per column so empty tables are still profiled."""

    def unpivot(source: DataFrame, value_template: str, weight: int) -> DataFrame:
        stack_args = (
            f"'{name}', {dtype == 'string'}, CAST({value_template.format(name)} AS string)"
            for name, dtype in rows.dtypes
        )
        stack_expr = f"stack({len(rows.columns)}, {', '.join(stack_args)}) AS (column_name, is_text, value)"
        return source.selectExpr(
            f"'{table_name}' AS table_name", stack_expr, f"{weight} AS cells"
        )

    return unpivot(rows, "{}", 1).union(
        unpivot(rows.sparkSession.range(1, numPartitions=1), "NULL", 0)
    )
