"""Helpers for running NumPy code on text inside Spark tasks, in chunks of bounded size."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waybill.llm.arrays import (
    lengths_to_offsets,
    run_offsets,
    run_start_mask,
    chunk_row_ranges,
)
from waybill.llm.documents import text_or_empty
from waybill.scratch import new_scratch_path
from waybill.sources.files import HadoopFileSystem

T = TypeVar("T")
Columns = Sequence[pa.Array | np.ndarray | list]

MAX_CHUNK_BYTES = 1 << 20

_shipped_to = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so they can import it without having it installed."""
    sc = spark.sparkContext
    if sc in _shipped_to:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _sources(files("waybill"), "waybill"):
            archive.writestr(name, source)
    path = f"{new_scratch_path(spark, 'library')}/waybill-{uuid.uuid4().hex}.zip"
    HadoopFileSystem(spark).write(path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _shipped_to.add(sc)


def _sources(directory, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def share(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast an object from this library. The caller must ensure it is small enough to broadcast."""
    ship_library(spark)
    return spark.sparkContext.broadcast(value)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch, casting each column to its type in the schema."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_chunk_ranges(
    texts: pa.Array, max_chunk_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield row ranges with at most ``max_chunk_bytes`` of text. An oversized text gets its own range."""
    return chunk_row_ranges(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()),
        max_chunk_bytes,
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain lists of columns."""
    ship_library(df.sparkSession)
    schema = arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: (to_record_batch(columns, schema) for columns in func(batches)),
        ddl,
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns a plain list of columns. The caller must limit group size."""
    ship_library(df.sparkSession)
    schema = arrow_schema(ddl)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([to_record_batch(func(group), schema)]), ddl
    )


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups, with their group offsets, from rows sorted by integer keys.

    This is much faster than ``applyInArrow`` for many small groups. The caller must limit group size.
    """
    pending_group = None
    for batch in batches:
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        offsets = run_offsets(run_start_mask(*(rows[key].to_numpy() for key in keys)))
        if len(offsets) > 2:
            yield rows[: offsets[-2]], offsets[:-1]
        pending_group = rows[offsets[-2] :] if len(rows) else None
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_chunk_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for start, end in iter_chunk_ranges(batch["text"], max_chunk_bytes):
            yield batch[start:end]


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Columns], ddl: str
) -> DataFrame:
    """Replace the ``text`` column with the columns ``func`` derives from it, one output row per input row."""
    passthrough_schema = df.drop("text").schema
    passthrough_cols = passthrough_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_batches(batches):
            yield [*chunk.select(passthrough_cols).columns, *func(chunk["text"])]

    return map_batches(df, process_batches, f"{passthrough_schema.toDDL()}, {ddl}")


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Keep rows whose text satisfies ``predicate``. Only the text leaves the JVM, and nothing is shuffled."""
    ship_library(docs.sparkSession)

    @F.arrow_udf("boolean")
    def evaluate_predicate(texts: pa.Array) -> pa.Array:
        mask = np.zeros(len(texts), bool)
        for start, end in iter_chunk_ranges(texts):
            mask[start:end] = predicate(texts[start:end])
        return pa.array(mask)

    return docs.where(evaluate_predicate(text_or_empty()))
