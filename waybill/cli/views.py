"""CLI commands for viewing results."""

from __future__ import annotations

from argparse import Namespace
from datetime import date, datetime
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from waybill.cli.command import CommandGroup, argument, input_argument
from waybill.functions.json_text import json_object
from waybill.queries.catalog import Query, all_queries
from waybill.sources.batch_tables import BatchFolders
from waybill.sources.tables import replace_table, table_path
from waybill.streaming.pages import LivePages

commands = CommandGroup()

_LISTS = {
    "events": LivePages.newest_events,
    "orders": LivePages.recent_orders,
    "days": LivePages.latest_days,
    "sellers": LivePages.late_sellers,
    "regions": LivePages.late_regions,
}

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

_LIVE_FOLDER = argument("folder", "output folder of the live system")


def _print_json_lines(df: DataFrame) -> None:
    for (json_line,) in df.select(json_object(df.columns)).toLocalIterator():
        print(json_line)


@commands(_LIVE_FOLDER)
def summary(spark: SparkSession, options: Namespace) -> None:
    """Print the live system's summary metrics as JSON."""
    _print_json_lines(LivePages(spark, options.folder).summary())


@commands(
    argument("page", "which list", choices=_LISTS),
    _LIVE_FOLDER,
    argument("--limit", "how many rows", type=int),
)
def top(spark: SparkSession, options: Namespace) -> None:
    """Print the latest events, orders or days, or the worst-performing sellers or regions, as JSON lines."""
    limit_kwargs = {} if options.limit is None else {"limit": options.limit}
    _print_json_lines(
        _LISTS[options.page](LivePages(spark, options.folder), **limit_kwargs)
    )


@commands(argument("order_id", "the order to look up"), _LIVE_FOLDER)
def track(spark: SparkSession, options: Namespace) -> None:
    """Print an order's state followed by its full timeline as JSON lines."""
    order_df, timeline_df = LivePages(spark, options.folder).track(options.order_id)
    if order_df.isEmpty():
        raise ValueError(f"Order not found: {options.order_id}")
    _print_json_lines(order_df)
    _print_json_lines(timeline_df)


@commands(argument("table", "a table that a merge or a stream keeps current"))
def list_superseded(spark: SparkSession, options: Namespace) -> None:
    """List a table's superseded batch folders without deleting them."""
    for folder in BatchFolders(spark, options.table).superseded_folders():
        print(folder)


def _parse_query_kwargs(query_fn: Query, settings: list[str]) -> dict[str, object]:
    """Parse ``name=value`` pairs into keyword arguments, converting values using the query's type hints."""
    hints = get_type_hints(query_fn)
    param_types = {
        name: hints[name]
        for name in hints
        if name not in ("spark", "data_dir", "return")
    }
    kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in param_types:
            raise ValueError(
                f"{query_fn.__name__} takes {', '.join(param_types) or 'no settings'}, not {name}"
            )
        param_type, *_ = get_args(param_types[name]) or [param_types[name]]
        kwargs[name] = _PARSERS.get(param_type, param_type)(raw_value)
    return kwargs


@commands(
    argument(
        "name",
        f"one of {', '.join(sorted(all_queries()))}",
        choices=all_queries(),
        metavar="name",
    ),
    input_argument("data", "folder of Parquet tables"),
    argument(
        "--output",
        "folder in which to keep the result as a table, in place of showing its first rows",
    ),
    argument(
        "--set",
        "a limit, date or other keyword of the query",
        action="append",
        default=[],
        metavar="NAME=VALUE",
    ),
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run any job or report by name over a folder of tables."""
    query_fn = all_queries()[options.name]
    result_df = query_fn(
        spark, options.data, **_parse_query_kwargs(query_fn, options.set)
    )
    if options.output:
        replace_table(result_df, table_path(options.output, options.name))
    else:
        result_df.show()
