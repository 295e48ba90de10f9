"""Ordered streaming sources: a directory of Parquet files, or a Kafka topic.

Streaming jobs require rows in sequence order across micro-batches. Spark's file source reads files
by modification time, so each queue file covers one sequence range and modification times are set
in sequence order. Object stores don't support setting modification times; use Kafka there instead.
"""

from __future__ import annotations

import math
import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.times import to_utc_ntz
from waybill.schemas import TABLES, Schema, to_ddl
from waybill.scratch import new_scratch_path
from waybill.sources.files import HadoopFileSystem
from waybill.sources.tables import read_table, table_path, write_with_marker

_SEGMENT_PREFIX = "segment-"
_ROWS_PER_FILE = 50_000
_BYTES_PER_CORE = 16 << 20
_MIN_FILE_BYTES = 256 << 10
_TIMESTAMP_THREADS = 32
_KAFKA_RECORDS_PER_CORE = 250_000
_KAFKA_PARTITION_BITS = 16


def max_bytes_per_trigger(spark: SparkSession) -> int:
    """Return the limit on Parquet bytes per micro-batch. It scales with cluster cores, not with input size."""
    return _BYTES_PER_CORE * spark.sparkContext.defaultParallelism


class FileQueue:
    """A file-backed queue with a single producer and any number of independent consumers.

    The schema's first column is the sequence number.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._path = path
        self._schema = schema
        self.sequence = next(iter(schema))

    def _segments(self) -> list[str]:
        return [
            f"{self._path}/{name}"
            for name in self._files.names(self._path, _SEGMENT_PREFIX)
        ]

    def _read(self, segment: str) -> DataFrame:
        return self._spark.read.schema(to_ddl(self._schema)).parquet(segment)

    def last_sequence(self) -> int:
        """Return the highest published sequence number, or 0 if the queue is empty."""
        for segment in reversed(self._segments()):
            max_sequence = self._read(segment).agg(F.max(self.sequence)).first()[0]
            if max_sequence is not None:
                return max_sequence
        return 0

    def append(self, rows: DataFrame, batch_size: int = 1) -> DataFrame:
        """Publish rows that are already range-partitioned by sequence number, and read them back.

        Files of bounded size, split only at multiples of ``batch_size`` rows, are written to a hidden staging
        directory. A single rename then commits them as a segment named after its latest modification time.
        """
        staging_dir = f"{self._path}/_pending-{uuid.uuid4().hex}"
        rows_per_file = max(_ROWS_PER_FILE // batch_size, 1) * batch_size
        sorted_rows = rows.select(*self._schema).sortWithinPartitions(self.sequence)
        write_with_marker(
            sorted_rows, staging_dir, maxRecordsPerFile=str(rows_per_file)
        )
        files = [
            f"{staging_dir}/{name}"
            for name in sorted(
                self._files.names(staging_dir, "part-"), key=_parse_task_and_file_number
            )
        ]

        segment_mtimes = [
            int(segment.rpartition(_SEGMENT_PREFIX)[2]) for segment in self._segments()
        ]
        base_mtime = max([int(time.time()), *segment_mtimes])
        with ThreadPoolExecutor(_TIMESTAMP_THREADS) as pool:
            if not all(
                pool.map(self._files.set_modified, files, count(base_mtime + 1))
            ):
                raise OSError(
                    f"The file system of {self._path} can't keep files in order of time; publish to Kafka"
                )
        segment = f"{self._path}/{_SEGMENT_PREFIX}{base_mtime + len(files)}"
        self._files.rename(staging_dir, segment)
        return self._read(segment)

    def stream(self, bytes_per_batch: int | None = None) -> DataFrame:
        """Stream the queue from the start. Each micro-batch reads up to ``bytes_per_batch``, but at least one file."""
        max_bytes = bytes_per_batch or max_bytes_per_trigger(self._spark)
        reader = self._spark.readStream.schema(to_ddl(self._schema)).option(
            "maxBytesPerTrigger", max_bytes
        )
        return reader.parquet(f"{self._path}/{_SEGMENT_PREFIX}*")

    def replay(self, min_batches: int = 3) -> DataFrame:
        """Stream the queue's contents, limiting micro-batch size so that even a small queue spans several batches."""
        if min_batches < 2:
            return self.stream()
        bytes_per_batch = math.ceil(
            0.9 * self._files.total_size(self._path) / (min_batches - 1)
        )
        return self.stream(min(bytes_per_batch, max_bytes_per_trigger(self._spark)))


def _parse_task_and_file_number(name: str) -> tuple[int, ...]:
    return tuple(map(int, re.fullmatch(r"part-(\d+)-.*[-.]c(\d+)\..*", name).groups()))


def replay_table(
    spark: SparkSession, data_dir: str, name: str, min_batches: int = 3
) -> DataFrame:
    """Replay a stored feed as a stream, in its original arrival sequence.

    File size and bytes per trigger are capped, so a larger table yields more micro-batches, not larger ones.
    """
    table_bytes = HadoopFileSystem(spark).total_size(table_path(data_dir, name))
    files_per_batch = max(
        1,
        min(
            spark.sparkContext.defaultParallelism,
            table_bytes // (min_batches * _MIN_FILE_BYTES),
        ),
    )
    num_partitions = max(
        min_batches * files_per_batch, math.ceil(table_bytes / (4 * _BYTES_PER_CORE))
    )
    queue = FileQueue(spark, new_scratch_path(spark, name), TABLES[name])
    queue.append(
        read_table(spark, data_dir, name).repartitionByRange(
            num_partitions, queue.sequence
        )
    )
    return queue.replay(min_batches)


def read_kafka_stream(
    spark: SparkSession, servers: str, topic: str, records_per_batch: int | None = None
) -> DataFrame:
    """Stream a topic as messages from the earliest offsets. Spark's Kafka connector must be on the classpath."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    max_offsets = (
        records_per_batch
        or _KAFKA_RECORDS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return from_kafka_records(
        spark.readStream.format("kafka")
        .options(**options, maxOffsetsPerTrigger=max_offsets)
        .load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Key records by order ID, since Kafka only orders within a partition."""
    return records.select(
        F.expr(
            f"shiftleft(offset, {_KAFKA_PARTITION_BITS}) + partition AS message_seq"
        ),
        to_utc_ntz("timestamp").alias("received_at"),
        F.expr("CAST(value AS string) AS body"),
    )


def to_kafka_records(messages: DataFrame, key: str, sequence_column: str) -> DataFrame:
    """Convert messages to Kafka records with ``key`` and ``value`` columns.

    Kafka only preserves order per producer, so a single task sends all records for a key, sorted by sequence.
    """
    return (
        messages.repartition(key)
        .sortWithinPartitions(sequence_column)
        .selectExpr(f"{key} AS key", "body AS value")
    )


def write_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Write records to Kafka with at-least-once delivery. Spark's Kafka connector must be on the classpath."""
    records.write.save(
        format="kafka", topic=topic, **{"kafka.bootstrap.servers": servers}
    )
