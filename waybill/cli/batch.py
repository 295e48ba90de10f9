"""CLI commands for batch jobs."""

from __future__ import annotations

import json
from argparse import Namespace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from waybill.cli.command import (
    KEEP_STATUS,
    OUTPUT,
    CommandGroup,
    InputPath,
    argument,
    input_argument,
    create_stop_event,
    flag,
)
from waybill.models.order_risks import (
    DeliveryDaysModel,
    LateDeliveryRiskModel,
    LowReviewRiskModel,
)
from waybill.operators.ids import ID_DOMAINS, build_id_maps
from waybill.operators.kpis import kpi_summary, worst_seller_sort_order
from waybill.plans import (
    analytics,
    backfill,
    event_log,
    id_maps,
    order_state,
    typed_exports,
)
from waybill.plans.archive import EventArchive
from waybill.plans.growing_log import IncrementalEventLog
from waybill.sources.database import Database
from waybill.sources.exports import Exports, read_csv_exports
from waybill.sources.stored import open_feed, open_order_state
from waybill.sources.tables import replace_table

commands = CommandGroup()

_MODELS = {
    model.name: model
    for model in (DeliveryDaysModel, LateDeliveryRiskModel, LowReviewRiskModel)
}

_GZIP = flag("--gzip", "compress the files of the CSV event log")
_SINGLE_LINE = argument(
    "--single-line",
    "no value holds a line break, so don't check",
    dest="multiline",
    action="store_const",
    const=False,
)
_EXPORTS = (
    input_argument(
        "input", "folder with raw_orders.csv, raw_items.csv and the six other exports"
    ),
    argument(
        "--file",
        "another name for an export's file",
        nargs=2,
        action="append",
        metavar=("TABLE", "NAME"),
    ),
    _SINGLE_LINE,
)
_FEED = input_argument("feed", "table of consumed events")
_STATE = input_argument("state", "table of order state")
_MODEL_ARGS = (
    argument("model", "which model", choices=_MODELS),
    argument("models", "folder of saved models"),
)


def _parse_path_or_jdbc_url(text: str) -> str:
    return text if text.startswith("jdbc:") else InputPath(text)


def _read_exports(spark: SparkSession, options: Namespace) -> Exports:
    return read_csv_exports(
        spark, options.input, dict(options.file or []), options.multiline
    )


@commands(*_EXPORTS, OUTPUT)
def load_exports(spark: SparkSession, options: Namespace) -> None:
    """Load the CSV exports into typed tables and show a profile of each column."""
    profile = typed_exports.load_exports(_read_exports(spark, options), options.output)
    profile.orderBy("table_name", "column_name").show(100, truncate=False)


@commands(*_EXPORTS, OUTPUT)
def export_id_maps(spark: SparkSession, options: Namespace) -> None:
    """Write the six maps from source IDs to readable IDs."""
    id_maps.write_id_maps(
        spark, build_id_maps(_read_exports(spark, options)), options.output
    )


@commands(
    *_EXPORTS,
    OUTPUT,
    argument("--id-column", "which kind of id", choices=ID_DOMAINS, default="order_id"),
)
def extend_id_map(spark: SparkSession, options: Namespace) -> None:
    """Assign readable IDs to new source IDs without renumbering those already published."""
    table_name, _ = ID_DOMAINS[options.id_column]
    id_map = id_maps.extend_id_map(
        _read_exports(spark, options).table(table_name),
        options.id_column,
        options.output,
    )
    print(f"New ids: {id_map.where('is_new').count()}")


@commands(
    *_EXPORTS,
    OUTPUT,
    flag("--category-fallback", "use a category's local name if it has no English one"),
    argument(
        "--maps",
        "folder of published id maps to extend and use, in place of numbering all ids anew",
    ),
    _GZIP,
)
def build_log(spark: SparkSession, options: Namespace) -> None:
    """Build ID maps and a time-sorted event log from the CSV exports."""
    exports = _read_exports(spark, options)
    maps = id_maps.extend_id_maps(exports, options.maps) if options.maps else None
    log = event_log.build_event_log(
        exports, options.output, options.category_fallback, maps, options.gzip
    )
    print(f"Events: {log.total}")


@commands(
    *_EXPORTS,
    OUTPUT,
    argument("--before", "take only events before this date", type=date.fromisoformat),
)
def extend_log(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load a newer export into the ID maps and event log, and publish only the new events."""
    print(
        f"New events: {IncrementalEventLog(spark, options.output).load(_read_exports(spark, options), options.before)}"
    )


@commands(*_EXPORTS, OUTPUT, KEEP_STATUS)
def backfill_state(spark: SparkSession, options: Namespace) -> None:
    """Backfill order state to match a replay of the exports, and show its KPI summary."""
    events = backfill.events_from_exports(_read_exports(spark, options))
    kpi_summary(
        backfill.backfill_state(events, options.output, options.keep_status)
    ).show()


@commands(*_EXPORTS, OUTPUT, _GZIP)
def seller_report(spark: SparkSession, options: Namespace) -> None:
    """Run the full pipeline from the CSV exports to the late-seller report."""
    report = backfill.seller_report_from_exports(
        _read_exports(spark, options), options.output, options.gzip
    )
    report.orderBy(*worst_seller_sort_order()).show()


@commands(
    input_argument("log", "CSV event log"),
    argument("queue", "folder that the consumers read, or a topic if --kafka is given"),
    argument("--kafka", "bootstrap servers to send the messages to", metavar="SERVERS"),
    argument(
        "--batch-size",
        "messages that always reach a folder's consumer together",
        type=int,
        default=1,
    ),
    argument(
        "--limit",
        "publish only this many of the earliest events; 0 means all",
        type=int,
        default=0,
    ),
    _SINGLE_LINE,
)
def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish an event log, in time order, as one JSON message per event."""
    events = event_log.read_event_log(spark, options.log, options.multiline)
    if options.kafka:
        event_log.publish_to_kafka(events, options.kafka, options.queue, options.limit)
    else:
        event_log.publish_events(
            events, options.queue, options.batch_size, options.limit
        )


@commands(
    argument(
        "state",
        "table of order state, or the jdbc: address of a database with one",
        type=_parse_path_or_jdbc_url,
    ),
    OUTPUT,
    argument("--jdbc-table", "the database's table of order state", default="orders"),
    argument(
        "--jdbc-properties",
        "JSON file of connection properties, such as user and password",
        type=Path,
    ),
    flag(
        "--drop-unknown-seller",
        "leave orders without a seller out of the seller outputs",
    ),
    flag("--loop", "refresh again and again until interrupted"),
    argument(
        "--interval",
        "seconds between refreshes",
        type=float,
        default=analytics.REFRESH_INTERVAL_SECONDS,
    ),
)
def refresh_analytics(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the daily, seller and per-order delivery reports, plus two database tables for a JDBC source."""
    database = None
    if not isinstance(options.state, InputPath):
        properties = (
            json.loads(options.jdbc_properties.read_text())
            if options.jdbc_properties
            else {}
        )
        database = Database(options.state, properties)
    stop_event = create_stop_event(options)
    while True:
        orders = analytics.extract_orders(
            spark, database or options.state, options.jdbc_table
        )
        analytics.refresh_analytics(
            orders, options.output, database, options.drop_unknown_seller
        )
        if stop_event is None or stop_event.wait(options.interval):
            return


@commands(
    _STATE,
    _FEED,
    OUTPUT,
    argument("--batch-id", "number of this feed, from 1", type=int, required=True),
)
def update_daily_kpi(spark: SparkSession, options: Namespace) -> None:
    """Update the daily counts for a feed that isn't merged into the state yet, and show the changed days."""
    orders = open_order_state(spark, options.state)
    counts = analytics.DailyCounts(spark, options.output)
    if counts.table.last_batch() < 0:
        counts.start_from(orders)
    counts.apply(orders, open_feed(spark, options.feed), options.batch_id).orderBy(
        "event_date"
    ).show()


@commands(
    _FEED,
    OUTPUT,
    input_argument(
        "--start-from", "table of order state to copy if the output has none yet"
    ),
    argument(
        "--batch-id", "number of this feed, from 1; by default the next one", type=int
    ),
)
def merge_events(spark: SparkSession, options: Namespace) -> None:
    """Upsert newly arrived events into order state."""
    state_table = order_state.OrderStateTable(spark, options.output)
    if options.start_from and state_table.state.last_batch() < 0:
        state_table.start_from(open_order_state(spark, options.start_from))
    state_table.merge(open_feed(spark, options.feed), options.batch_id)


@commands(_FEED, OUTPUT, KEEP_STATUS)
def rebuild_state(spark: SparkSession, options: Namespace) -> None:
    """Rebuild all order state from a feed in event-time order."""
    order_state.rebuild_state(
        open_feed(spark, options.feed), options.output, options.keep_status
    )


@commands(_FEED, OUTPUT)
def archive_events(spark: SparkSession, options: Namespace) -> None:
    """Add a feed to the monthly event archive and show the archive manifest."""
    archive = EventArchive(spark, options.output)
    archive.load(open_feed(spark, options.feed))
    archive.manifest().orderBy("event_month", ascending=False).show()


@commands(
    _FEED,
    OUTPUT,
    argument("--share", "fraction of the orders to keep", type=float, default=0.1),
    argument("--seed", "another seed draws other orders", type=int, default=0),
)
def sample_log(spark: SparkSession, options: Namespace) -> None:
    """Write all events for a deterministic sample of orders as a log for test replays."""
    event_log.write_sample_log(
        open_feed(spark, options.feed), options.output, options.share, options.seed
    )


@commands(
    *_MODEL_ARGS,
    _STATE,
    argument(
        "--before",
        "learn from outcomes known before this date",
        type=date.fromisoformat,
        required=True,
    ),
)
def train(spark: SparkSession, options: Namespace) -> None:
    """Train and save an order-level model."""
    _MODELS[options.model](spark, options.models).train(
        open_order_state(spark, options.state), options.before
    )


@commands(
    *_MODEL_ARGS,
    _STATE,
    OUTPUT,
    argument(
        "--since",
        "score the orders from this date on",
        type=date.fromisoformat,
        required=True,
    ),
)
def score(spark: SparkSession, options: Namespace) -> None:
    """Score recent orders with a saved model."""
    model = _MODELS[options.model](spark, options.models)
    scores = model.score(
        model.held_out(open_order_state(spark, options.state), options.since)
    )
    replace_table(scores, f"{options.output}/{options.model}-scores")
