"""Helpers for reading and writing small test tables without Spark."""

from __future__ import annotations

import csv
import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from waybill import schemas

_ARROW_TYPES = {
    schemas.STRING: pa.string(),
    schemas.INTEGER: pa.int32(),
    schemas.BIGINT: pa.int64(),
    schemas.MONEY: pa.decimal128(18, 2),
    schemas.TIMESTAMP: pa.timestamp("us"),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}


def write_parquet(path: Path, schema: schemas.Schema, rows: list) -> None:
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_tables(folder: Path, **tables: list) -> str:
    """Write all twelve tables as Parquet; any table not provided is written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in schemas.TABLES.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_csv_folder(path: str) -> list[dict]:
    """Read a folder's CSV part files in filename order, using Python's csv module."""
    rows = []
    for part_file in sorted(Path(path).glob("part-*")):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def march_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 3, day, hour)


def make_event(
    seq: int,
    event_type: str,
    time: datetime,
    order_id: str = "ORD-1",
    event_id: str = "",
    **payload,
) -> dict:
    """Build an event feed row."""
    return {
        "arrival_seq": seq,
        "event_id": event_id or f"e{seq}",
        "event_time": time,
        "event_type": event_type,
        "order_id": order_id,
        "payload_json": json.dumps(payload),
        "consumed_at": time,
    }


def make_message(event: dict, received_at: datetime | None = None) -> dict:
    """Build a queue message from an event feed row."""
    body = {name: event[name] for name in schemas.EVENT}
    return {
        "message_seq": event["arrival_seq"],
        "received_at": received_at or event["consumed_at"],
        "body": json.dumps(body, default=str),
    }
