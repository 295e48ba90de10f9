"""Order timelines: each order's events, sorted by arrival.

Timelines are unbounded, so they are stored as one row per entry rather than as an array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.ordering import OrderedGroups, row_number

PAGE_SIZE = 100


def timeline_entries(events: DataFrame, sequence_column: str) -> DataFrame:
    """Add a 1-based ``entry_number`` to each order's events, including duplicates."""
    timelines = OrderedGroups.of(events, ["order_id"], [sequence_column])
    return timelines.with_columns(entry_number=row_number()).rows()


def timeline_heads(events: DataFrame, sequence_column: str) -> DataFrame:
    """Return each order's entry count and latest entry from batch or streaming events."""
    return events.groupBy("order_id").agg(
        F.count("*").alias("entry_count"),
        F.max_by("event_time", sequence_column).alias("last_event_time"),
        F.max_by("event_type", sequence_column).alias("last_event_type"),
    )


def timeline_pages(entries: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate numbered entries into documents of at most ``page_size`` events, for a document store or API."""
    if page_size < 1:
        raise ValueError(f"A page holds at least one event, got {page_size}")
    entry_struct = (
        "struct(entry_number, event_id, event_time, event_type, payload_json)"
    )
    pages = entries.groupBy(
        "order_id", F.expr(f"(entry_number - 1) DIV {page_size} + 1 AS page_number")
    )
    return pages.agg(F.expr(f"sort_array(collect_list({entry_struct})) AS events"))
