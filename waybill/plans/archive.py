"""A long-term archive of deduplicated events, partitioned by event month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.times import month_of
from waybill.operators.events import complete_events, deduplicate_events
from waybill.schemas import DATE, EVENT_FEED, to_ddl
from waybill.scratch import checkpointed, scratch_table
from waybill.sources.files import HadoopFileSystem
from waybill.sources.tables import empty_table

_SCHEMA = {**EVENT_FEED, "event_month": DATE}


class EventArchive:
    """An event archive that keeps the record with the lowest ``arrival_seq`` for each event.

    Loads may overlap, repeat or run in any order.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self.path = f"{output_dir}/event_archive"

    def read(self) -> DataFrame:
        """Read all archived events. Filter on ``event_month`` for partition pruning."""
        if not HadoopFileSystem(self._spark).exists(self.path):
            return empty_table(self._spark, _SCHEMA)
        return self._spark.read.schema(to_ddl(_SCHEMA)).parquet(self.path)

    def load(self, feed: DataFrame) -> None:
        """Upsert the feed's complete events, writing only to partitions that change.

        The archive is scanned once to find existing records for the feed's events.
        New records are appended before the ones they supersede are deleted, so a failure
        between the two steps loses no data, and a rerun completes the load.
        """
        value_columns = (name for name in EVENT_FEED if name != "event_id")
        deduplicated = scratch_table(
            deduplicate_events(complete_events(feed), *value_columns)
        )
        archived = self.read().join(deduplicated, "event_id", "semi")
        existing = scratch_table(
            archived.selectExpr(
                "event_id AS held_id", "arrival_seq AS held_seq", "event_month"
            )
        )
        new_events = deduplicated.join(
            existing, F.expr("event_id = held_id AND held_seq <= arrival_seq"), "anti"
        )
        self._write(
            new_events.withColumn("event_month", month_of("event_time")), "append"
        )
        self._take_out(
            existing.join(
                deduplicated,
                F.expr("event_id = held_id AND arrival_seq < held_seq"),
                "semi",
            )
        )

    def manifest(self) -> DataFrame:
        """Return summary statistics for each archived month."""
        by_month = self.read().groupBy("event_month")
        return by_month.agg(
            F.count("*").alias("event_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.expr("coalesce(sum(length(payload_json)), 0) AS payload_chars"),
        )

    def _write(self, events: DataFrame, mode: str) -> None:
        # Rebalance by month to avoid small files while still splitting large partitions.
        rebalanced = events.select(*_SCHEMA).hint("rebalance", "event_month")
        writer = rebalanced.write.partitionBy("event_month").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode(mode).parquet(self.path)

    def _take_out(self, superseded: DataFrame) -> None:
        months = _collect_event_months(superseded)
        if not months:
            return
        affected = self.read().where(F.col("event_month").isin(months))
        retained = checkpointed(
            affected.join(
                superseded,
                F.expr("event_id = held_id AND arrival_seq = held_seq"),
                "anti",
            )
        )
        self._write(retained, "overwrite")
        # Dynamic partition overwrite skips partitions with no output rows, so clear those explicitly.
        for month in months - _collect_event_months(retained):
            empty_df = empty_table(self._spark, EVENT_FEED)
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/event_month={month.isoformat()}"
            )


def _collect_event_months(events: DataFrame) -> set[date]:
    return {
        row.event_month for row in events.select("event_month").distinct().collect()
    }
