"""Base class and helpers for streaming jobs: checkpointing, micro-batch handling and query supervision."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.operators.ordering import OrderedGroups
from waybill.scratch import checkpointed
from waybill.session import ADAPTIVE_SETTINGS, run_concurrently, session_settings
from waybill.sources.batch_tables import AppendTable, KeyedTable

logger = logging.getLogger(__name__)

# State grows with the number of orders and event ids, so it is stored off-heap in RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Executors may still be registering when a stream starts, so assume at least this many cores.
_MIN_CORES = 16
_MOST_BROADCAST_REPEATS = 100_000


class StreamJob(ABC):
    """A streaming job that updates tables under ``output_dir`` exactly once across restarts and failures.

    A job declares *branches* of its source: either plain rows or stateful aggregations, for which each
    micro-batch contains only the updated rows. All branches run as one query, so :meth:`apply` sees
    them at the same source offset. It writes each table under the batch id and reads previous results
    only from earlier batches, so replaying a batch is idempotent.
    """

    name: str

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def branches(self, source: DataFrame) -> dict[str, DataFrame]:
        """Return the named streams whose micro-batches are passed to :meth:`apply` as keyword arguments."""

    @abstractmethod
    def apply(self, batch_id: int, **branches: DataFrame) -> None:
        """Process one micro-batch and write its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, source: DataFrame, continuous: bool = False) -> StreamingQuery:
        """Start or resume the query. Unless ``continuous``, it stops after processing all available data."""
        branches = self.branches(source)
        tagged_branches = (
            rows.selectExpr(f"struct(*) AS {name}") for name, rows in branches.items()
        )
        writer = (
            reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                tagged_branches,
            )
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output_dir}/_checkpoints/{self.name}")
            .foreachBatch(self._apply_batch)
        )
        with session_settings(self.spark, self._stream_settings()):
            return (writer if continuous else writer.trigger(availableNow=True)).start()

    def run(self, source: DataFrame, until: Event | None = None) -> None:
        """Start or resume the job. It stops when ``until`` is set or, if omitted, when the source is drained."""
        run_jobs([self], source, until)

    def drain(self, source: DataFrame) -> DataFrame:
        """Process all available source data and return the result."""
        self.run(source)
        return self.result()

    def table_path(self, name: str) -> str:
        """Return the path of the named output table."""
        return f"{self.output_dir}/{name}"

    def write_all(
        self, batch_id: int, rows: dict[AppendTable | KeyedTable, DataFrame]
    ) -> None:
        """Write the batch's rows to multiple tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(table.write, df, batch_id) for table, df in rows.items()),
        )

    def _stream_settings(self) -> dict[str, str]:
        """Return the state store and shuffle partition settings for the query.

        A larger source needs more micro-batches, each running one task per partition of every branch. If the
        partition count also scaled with input size, the task count would grow quadratically. So, like the
        ingestion rate, it is capped by the core count unless dynamic allocation is enabled.
        """
        context = self.spark.sparkContext
        defaults = dict(_STATE_SETTINGS)
        if context.master.startswith("local"):
            defaults[_SHUFFLE_PARTITIONS_KEY] = str(context.defaultParallelism)
        settings = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        configured_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        if (
            configured_partitions
            and context.getConf()
            .get("spark.dynamicAllocation.enabled", "false")
            .lower()
            != "true"
        ):
            settings[_SHUFFLE_PARTITIONS_KEY] = str(
                min(
                    int(configured_partitions),
                    max(context.defaultParallelism, _MIN_CORES),
                )
            )
        return settings

    def _apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for stateful streams, but the batch processing here needs it.
        with session_settings(batch.sparkSession, ADAPTIVE_SETTINGS):
            batch.persist()
            try:
                logger.info(
                    "%s: batch %d has %d rows", self.name, batch_id, batch.count()
                )
                branches = {
                    name: batch.where(f"{name} IS NOT NULL").select(f"{name}.*")
                    for name in batch.columns
                }
                self.apply(batch_id, **branches)
            finally:
                batch.unpersist()


def shuffle_for_reuse(rows: DataFrame, sequence: str) -> DataFrame:
    """Add a shuffle so that branches share expensive rows through exchange reuse instead of recomputing them.

    Spark runs identical shuffles only once. Rows are packed into a single column so that predicate
    pushdown and column pruning cannot make the shuffle differ between branches.
    """
    packed = rows.selectExpr(sequence, "array(struct(*)) AS packed")
    return packed.repartition(sequence).selectExpr("inline_outer(packed)")


def get_first_arrivals(
    events: DataFrame, sequence: str, *keys: Column | str
) -> DataFrame:
    """Return a branch with the lowest sequence number ever seen for each key in the micro-batch.

    Micro-batch rows with one of these sequence numbers are first occurrences. Unlike ``dropDuplicates``,
    this picks the lowest sequence number among duplicates in the same batch and pre-aggregates them
    before the shuffle. The state store holds one number per key and no payload.
    """
    return events.groupBy(*keys).agg(F.min(sequence).alias(sequence)).select(sequence)


def deduplicate_batch(rows: DataFrame, firsts: DataFrame, sequence: str) -> DataFrame:
    """Deduplicate a micro-batch, keeping the rows identified by :func:`get_first_arrivals`.

    Duplicates are usually rare. When there are few enough, broadcasting their sequence numbers for an
    anti join avoids both a batch-sized broadcast and a shuffle of the payloads.
    """
    duplicates = checkpointed(
        rows.select(sequence).join(firsts.hint("merge"), sequence, "anti")
    )
    join_hint = (
        "broadcast" if duplicates.count() <= _MOST_BROADCAST_REPEATS else "merge"
    )
    return rows.where(f"{sequence} IS NOT NULL").join(
        duplicates.hint(join_hint), sequence, "anti"
    )


def continuing(carried: DataFrame, events: DataFrame, sequence: str) -> OrderedGroups:
    """Group a micro-batch's events by order id, prepending each order's state row from earlier batches.

    This lets window functions span batches without a join on a potentially skewed order id. The
    ``carried`` state rows are identified by a null sequence number.
    """
    rows = events.unionByName(carried, allowMissingColumns=True)
    return OrderedGroups.of(rows, ["order_id"], [F.asc_nulls_first(sequence)])


def run_jobs(
    jobs: Sequence[StreamJob],
    source: DataFrame,
    until: Event | None = None,
    refresh_callbacks: Mapping[Callable[[], None], float] | None = None,
    restarts: int = 0,
) -> None:
    """Run jobs concurrently, stopping when ``until`` is set or, if omitted, when the source is drained.

    Failed jobs resume from their checkpoints, up to ``restarts`` times across all jobs, and every job is
    stopped on exit. ``refresh_callbacks`` maps each callback to the seconds between its calls, and each
    runs in its own thread. Every callback is invoked once more at the end, and only exceptions from
    that final call propagate.
    """
    refresh_callbacks = refresh_callbacks or {}
    ended = Event()
    with ThreadPoolExecutor() as pool:
        for callback, interval in refresh_callbacks.items():
            pool.submit(
                inheritable_thread_target(source.sparkSession)(_refresh_periodically),
                callback,
                interval,
                ended,
            )
        try:
            _supervise(jobs, source, until, restarts)
        finally:
            ended.set()
    for callback in refresh_callbacks:
        callback()


def _refresh_periodically(
    follow: Callable[[], None], interval: float, ended: Event
) -> None:
    while not ended.wait(interval):
        try:
            follow()
        except Exception:
            logger.exception(
                "A refresh failed, and will be tried again in %s seconds", interval
            )


def _supervise(
    jobs: Sequence[StreamJob], source: DataFrame, until: Event | None, restarts: int
) -> None:
    continuous = until is not None
    active_queries: dict[StreamJob, StreamingQuery] = {}
    try:
        for job in jobs:
            active_queries[job] = job.start(source, continuous)
        while active_queries and not (continuous and until.is_set()):
            for job, query in list(active_queries.items()):
                try:
                    if query.awaitTermination(1):
                        del active_queries[job]
                except StreamingQueryException as exc:
                    if restarts == 0:
                        raise
                    restarts -= 1
                    logger.warning("Resuming %s, which failed: %s", job.name, exc)
                    active_queries[job] = job.start(source, continuous)
    finally:
        for query in active_queries.values():
            query.stop()
