"""Parquet tables that are updated incrementally in numbered batches.

Plain Parquet has no ``MERGE``, so each batch writes only its own rows to ``changes/batch_id=N``,
and the folders are merged on read. Rewriting the last batch overwrites its output, which makes
retries idempotent, and readers skip uncommitted folders (those without a ``_SUCCESS`` marker).

Compaction is tiered: sixteen change folders are compacted into one under ``merged-1``, sixteen of
those into one under ``merged-2``, and so on. Read and write amplification therefore both grow
logarithmically with the number of batches. A folder under ``snapshots`` holds a full copy of the
table. It supersedes all earlier batches and is never compacted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.joins import build_key_range_filter, skew_join
from waybill.schemas import BIGINT, STRING, Schema, to_ddl
from waybill.sources.files import HadoopFileSystem
from waybill.sources.tables import empty_table, write_with_marker

_CHANGES_DIR = "changes"
_MERGED_PREFIX = "merged-"
_SNAPSHOTS_DIR = "snapshots"
_BATCH_PREFIX = "batch_id="

# Lookups skip Parquet pages by key range, and the default of 20,000 rows per page is too coarse for that.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


def _tier_dir_name(level: int) -> str:
    return f"{_MERGED_PREFIX}{level}" if level else _CHANGES_DIR


class BatchFolders:
    """Manages the per-batch folders of one table."""

    folders_per_merge = 16

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self.path = path

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return self._newest()[0]

    def is_started(self) -> bool:
        """Return whether any batch, committed or not, has been written to the table path."""
        return bool(self._kinds())

    def read_last_folder(self) -> DataFrame:
        """Read the latest committed folder with the schema it was written with."""
        batch_id, kind = self._newest()
        if batch_id < 0:
            raise FileNotFoundError(f"Input not found: {self.path}")
        return self._spark.read.parquet(self._folder(kind, batch_id))

    def superseded_folders(self) -> list[str]:
        """List the folders that a retention job may delete because no read as of a recent batch needs them."""
        cutoff_id = self.last_batch() + 1 - self.folders_per_merge
        snapshot_id = self._last_finished(_SNAPSHOTS_DIR, cutoff_id)
        retained = {
            _SNAPSHOTS_DIR: [snapshot_id],
            **self._covering(cutoff_id, snapshot_id),
        }
        candidates = (
            (kind, batch_id)
            for kind in self._kinds()
            for batch_id in self._finished(kind, cutoff_id)
        )
        return sorted(
            self._folder(kind, batch_id)
            for kind, batch_id in candidates
            if batch_id not in retained[kind]
        )

    def _kinds(self) -> list[str]:
        return [
            name
            for name in self._files.names(self.path, "")
            if name.startswith((_CHANGES_DIR, _MERGED_PREFIX, _SNAPSHOTS_DIR))
        ]

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}/{_BATCH_PREFIX}{batch_id}"

    def _finished(
        self, kind: str, before: int | None = None, after: int = -1
    ) -> Iterator[int]:
        """Return the IDs of the committed batches between the exclusive bounds, latest first."""
        batch_ids = (
            int(name.removeprefix(_BATCH_PREFIX))
            for name in self._files.names(f"{self.path}/{kind}", _BATCH_PREFIX)
        )
        in_range = sorted(
            batch_id
            for batch_id in batch_ids
            if after < batch_id and (before is None or batch_id < before)
        )
        return (
            batch_id
            for batch_id in reversed(in_range)
            if self._files.exists(f"{self._folder(kind, batch_id)}/_SUCCESS")
        )

    def _last_finished(self, kind: str, before: int | None = None) -> int:
        return next(self._finished(kind, before), -1)

    def _newest(self) -> tuple[int, str]:
        return max(
            ((self._last_finished(kind), kind) for kind in self._kinds()),
            default=(-1, _CHANGES_DIR),
        )

    def _covering(self, before: int | None, after: int) -> dict[str, list[int]]:
        """Return, by tier, the fewest folders that cover the batch range. Each is identified by its last batch ID."""
        ids_by_tier = {}
        max_level = max(
            (
                int(name.removeprefix(_MERGED_PREFIX))
                for name in self._files.names(self.path, _MERGED_PREFIX)
            ),
            default=0,
        )
        for level in range(max_level, -1, -1):
            ids_by_tier[_tier_dir_name(level)] = batch_ids = list(
                self._finished(_tier_dir_name(level), before, after)
            )
            after = max(batch_ids, default=after)
        return ids_by_tier

    def _save(self, rows: DataFrame, kind: str, batch_id: int, **options: str) -> None:
        if self._files.exists(f"{self.path}/_SUCCESS"):
            raise ValueError(
                f"{self.path} holds a plain table, to which batches can't be added"
            )
        if batch_id < max(self.last_batch(), 0):
            raise ValueError(
                f"{self.path} is past batch {batch_id}; only its last batch can be written again"
            )
        write_with_marker(rows, self._folder(kind, batch_id), **options)


class VersionedTable(BatchFolders):
    """A small table that is replaced in full and stays readable during a write or after a failed one."""

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write the rows as the next version and read them back."""
        version = self.last_batch() + 1
        self._save(rows, _SNAPSHOTS_DIR, version)
        return self._spark.read.schema(rows.schema).parquet(
            self._folder(_SNAPSHOTS_DIR, version)
        )

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.read_last_folder()


class _BatchTable(BatchFolders):
    """Base class for incremental tables. Files are sorted by ``keys`` to allow data skipping on the first key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str] = ()
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.keys = list(keys)

    def _merge(self, changes: DataFrame) -> DataFrame:
        """Merge the rows of several batches for compaction. By default, all rows are kept."""
        return changes

    def _conform(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        casts = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.schema.items()
        )
        return rows.selectExpr(*casts, *extra_exprs)

    def _save_sorted(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        if self.keys:
            self._save(
                rows.sortWithinPartitions(*self.keys),
                kind,
                batch_id,
                **_SMALL_PAGE_OPTIONS,
            )
        else:
            self._save(rows, kind, batch_id)

    def _add(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch and compact full tiers. Earlier batches determine which, so retries are deterministic."""
        snapshot_id = self._last_finished(_SNAPSHOTS_DIR)
        if snapshot_id == batch_id:
            raise ValueError(
                f"Batch {batch_id} of {self.path} is a whole copy, so changes need a later batch"
            )
        self._save_sorted(rows, _CHANGES_DIR, batch_id)
        ids_by_tier = self._covering(batch_id, snapshot_id)
        level = 0
        while (
            len(batch_ids := [*ids_by_tier.get(_tier_dir_name(level), []), batch_id])
            >= self.folders_per_merge
        ):
            merged = self._merge(self._load(_tier_dir_name(level), batch_ids))
            level += 1
            self._save_sorted(
                self._conform(merged, "deleted", "written_in"),
                _tier_dir_name(level),
                batch_id,
            )

    def _load(self, kind: str, batch_ids: Iterable[int]) -> DataFrame:
        folders = [self._folder(kind, batch_id) for batch_id in batch_ids]
        columns = {**self.schema, "deleted": "boolean", "written_in": BIGINT}
        if not folders:
            return empty_table(self._spark, columns)
        reader = self._spark.read.schema(
            to_ddl({**columns, "batch_id": BIGINT})
        ).option("basePath", f"{self.path}/{kind}")
        written_in = (
            "written_in"
            if kind.startswith(_MERGED_PREFIX)
            else "batch_id AS written_in"
        )
        return reader.parquet(*folders).selectExpr(*self.schema, "deleted", written_in)

    def _changes(self, before: int | None, after: int) -> DataFrame:
        tiers = (
            self._load(kind, batch_ids)
            for kind, batch_ids in self._covering(before, after).items()
        )
        return reduce(DataFrame.union, tiers).where(f"written_in > {after}")


class AppendTable(_BatchTable):
    """An append-only table."""

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows of one batch."""
        self._add(self._conform(rows), batch_id)

    def read(self, before: int | None = None, after: int = -1) -> DataFrame:
        """Read all committed batches, or only those with IDs between the exclusive bounds."""
        return self._changes(before, after).select(*self.schema)


class RejectTable(AppendTable):
    """A dead-letter table of the rows that a job rejected, each with its ``reject_reason``."""

    def __init__(self, spark: SparkSession, path: str, source_schema: Schema):
        super().__init__(spark, path, {**source_schema, "reject_reason": STRING})

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append one batch's rejected rows. They are sparse, so they are rebalanced to avoid many small files."""
        super().write(rows.hint("rebalance"), batch_id)


class KeyedTable(_BatchTable):
    """A table with one row per key that supports upserts and deletes."""

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key. Rows where ``deleted`` is true are tombstones."""
        self._add(
            self._conform(
                rows, "deleted" if "deleted" in rows.columns else "false AS deleted"
            ),
            batch_id,
        )

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows as a full snapshot that supersedes all earlier batches."""
        self._save_sorted(self._conform(rows), _SNAPSHOTS_DIR, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state before the given batch."""
        return self._combine(*self._parts(before))

    def changed(self, before: int, after: int) -> DataFrame:
        """Return the latest change per key between the exclusive batch bounds, omitting deleted keys."""
        return self._conform(
            self._merge(self._changes(before, after)).where("NOT deleted")
        )

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but return only rows that match ``keys_df``, which holds the leading key columns.

        Only Parquet pages that overlap the ranges of the first key are read. That key must be a string or an integer.
        """
        range_filter = build_key_range_filter(keys_df, self.keys[0])
        parts = (
            skew_join(part.where(range_filter), keys_df, keys_df.columns, "semi")
            for part in self._parts(before)
        )
        return self._combine(*parts)

    def _parts(self, before: int | None) -> tuple[DataFrame, DataFrame]:
        snapshot_id = self._last_finished(_SNAPSHOTS_DIR, before)
        return self._load(
            _SNAPSHOTS_DIR, [snapshot_id] if snapshot_id >= 0 else []
        ), self._changes(before, snapshot_id)

    def _merge(self, changes: DataFrame) -> DataFrame:
        value_columns = [name for name in changes.columns if name not in self.keys]
        latest = F.expr(
            f"max_by(struct({', '.join(value_columns)}), written_in) AS newest"
        )
        return changes.groupBy(*self.keys).agg(latest).select(*self.keys, "newest.*")

    def _combine(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = snapshot.join(changes.select(*self.keys), self.keys, "anti")
        return self._conform(unchanged).union(
            self._conform(self._merge(changes).where("NOT deleted"))
        )


class AggregateTable(KeyedTable):
    """A keyed table that merges each batch's partial aggregates into one row per key with associative ``aggregates``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        aggregates: list[Column],
    ):
        super().__init__(spark, path, schema, keys)
        self._aggregates = aggregates

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Pre-aggregate and write one batch, which may have any number of rows per key."""
        super().write(rows.groupBy(*self.keys).agg(*self._aggregates), batch_id)

    def _merge(self, changes: DataFrame) -> DataFrame:
        aggregated = changes.groupBy(*self.keys).agg(
            *self._aggregates, F.max("written_in").alias("written_in")
        )
        return aggregated.withColumn("deleted", F.lit(False))

    def _combine(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return self._conform(self._merge(snapshot.union(changes)))


class TotalsTable(AggregateTable):
    """A table of partial totals. ``measures`` maps each non-key column to ``sum``, ``min`` or ``max``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        measures: Mapping[str, str],
    ):
        aggregates = [
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in measures.items()
        ]
        super().__init__(
            spark,
            path,
            schema,
            [name for name in schema if name not in measures],
            aggregates,
        )
