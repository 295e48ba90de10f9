"""Streaming jobs that monitor the event feed. Their source schema is :data:`waybill.schemas.EVENT_FEED`.

None uses a watermark: events can arrive weeks late or be timestamped years ahead, and all must be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.functions.times import SECONDS_PER_HOUR, day_of, hour_of, seconds_between
from waybill.operators.events import complete_events
from waybill.operators.ordering import preceding_max
from waybill.schemas import BIGINT, DATE, EVENT_FEED, STRING, TIMESTAMP
from waybill.sources.batch_tables import AppendTable, TotalsTable
from waybill.streaming.job import (
    StreamJob,
    continuing,
    get_first_arrivals,
    deduplicate_batch,
)


class EventDeduplicator(StreamJob):
    """Deduplicates events by id, keeping the first arrival no matter how late a duplicate arrives."""

    name = "dedup"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.log = AppendTable(spark, self.table_path("unique_events"), EVENT_FEED)

    def branches(self, source: DataFrame) -> dict[str, DataFrame]:
        events = complete_events(source)
        return {
            "events": events,
            "firsts": get_first_arrivals(events, "arrival_seq", "event_id"),
        }

    def apply(self, batch_id: int, events: DataFrame, firsts: DataFrame) -> None:
        self.log.write(deduplicate_batch(events, firsts, "arrival_seq"), batch_id)

    def result(self) -> DataFrame:
        """Return the deduplicated event log."""
        return self.log.read()


class HourlyEventCounts(StreamJob):
    """Counts arrivals and distinct events by event-time hour and event type."""

    name = "hourly-counts"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = {
            "hour_start": TIMESTAMP,
            "event_type": STRING,
            "arrival_count": BIGINT,
            "event_count": BIGINT,
        }
        measures = {"arrival_count": "sum", "event_count": "sum"}
        self.counts = TotalsTable(
            spark, self.table_path("hourly_event_counts"), schema, measures
        )

    def branches(self, source: DataFrame) -> dict[str, DataFrame]:
        events = complete_events(source).withColumn("hour_start", hour_of("event_time"))
        return {
            "events": events.select("arrival_seq", "hour_start", "event_type"),
            "firsts": get_first_arrivals(
                events, "arrival_seq", "event_id", "hour_start", "event_type"
            ),
        }

    def apply(self, batch_id: int, events: DataFrame, firsts: DataFrame) -> None:
        flagged_events = events.join(
            firsts.selectExpr("arrival_seq", "1 AS event_count"), "arrival_seq", "left"
        )
        self.counts.write(
            flagged_events.selectExpr("*", "1 AS arrival_count").fillna(
                {"event_count": 0}
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the counts per hour and event type."""
        return self.counts.read()


class ArrivalLagMonitor(StreamJob):
    """Tracks arrival lag and out-of-order events per consumption date.

    An event is delayed if it is consumed more than an hour after its event time, and out of order if
    an event for the same order with a later event time arrived before it.
    """

    name = "arrival-lag"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        count_columns = (
            "arrival_count",
            "delayed_count",
            "future_count",
            "out_of_order_count",
        )
        self.days = TotalsTable(
            spark,
            self.table_path("daily_arrival_lag"),
            {
                "consumed_date": DATE,
                **dict.fromkeys(count_columns, BIGINT),
                "max_lag_seconds": "double",
            },
            {**dict.fromkeys(count_columns, "sum"), "max_lag_seconds": "max"},
        )
        self.newest = TotalsTable(
            spark,
            self.table_path("newest_event_times"),
            {"order_id": STRING, "event_time": TIMESTAMP},
            {"event_time": "max"},
        )

    def branches(self, source: DataFrame) -> dict[str, DataFrame]:
        return {
            "events": complete_events(source).select(
                "order_id", "arrival_seq", "event_time", "consumed_at"
            )
        }

    def apply(self, batch_id: int, events: DataFrame) -> None:
        previous_max_times = self.newest.lookup(
            events.select("order_id").distinct(), before=batch_id
        )
        history = continuing(previous_max_times, events, "arrival_seq").with_columns(
            newest_before=preceding_max("event_time")
        )
        arrivals = history.rows().where("arrival_seq IS NOT NULL")
        lags = arrivals.withColumns(
            {
                "consumed_date": day_of("consumed_at"),
                "lag_seconds": seconds_between("event_time", "consumed_at"),
            }
        )
        lag_metrics = lags.selectExpr(
            "consumed_date",
            "1 AS arrival_count",
            f"if(lag_seconds > {SECONDS_PER_HOUR}, 1, 0) AS delayed_count",
            "if(lag_seconds < 0, 1, 0) AS future_count",
            "if(event_time < newest_before, 1, 0) AS out_of_order_count",
            "lag_seconds AS max_lag_seconds",
        )
        self.write_all(batch_id, {self.days: lag_metrics, self.newest: events})

    def result(self) -> DataFrame:
        """Return the daily lag metrics."""
        return self.days.read()
