"""Helpers for repartitioning work across tasks and materializing the results of large shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from waybill.scratch import scratch_table
from waybill.session import SHUFFLE_CLEANUP_SETTINGS, get_parallelism, session_settings

_MAX_PARTITIONS = 100_000


def repartition_evenly(rows: DataFrame, unit_id_col: str, n_units: int) -> DataFrame:
    """Distribute work units evenly by their zero-based int id, which hash partitioning would not guarantee."""
    return rows.repartitionById(min(n_units, _MAX_PARTITIONS), unit_id_col)


def repartition_by_hash(
    rows: DataFrame, keys: Sequence[str], min_partitions: int
) -> DataFrame:
    """Hash-partition by ``keys``, using the larger of ``min_partitions`` (capped) and the session's parallelism."""
    return rows.repartition(
        max(min(min_partitions, _MAX_PARTITIONS), get_parallelism(rows.sparkSession)),
        *keys,
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize the rows in shared scratch storage and let Spark clean up upstream shuffle files immediately."""
    with session_settings(rows.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return scratch_table(rows)
