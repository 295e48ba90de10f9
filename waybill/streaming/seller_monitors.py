"""Streaming jobs that monitor seller activity. The source schema is :data:`waybill.schemas.EVENT_FEED`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.payload import with_payload_values
from waybill.functions.times import SECONDS_PER_HOUR, day_of, epoch_seconds
from waybill.operators.events import complete_events
from waybill.operators.joins import skew_join
from waybill.schemas import BIGINT, DATE, MONEY, STRING, TIMESTAMP
from waybill.scratch import checkpointed
from waybill.sources.batch_tables import KeyedTable, TotalsTable
from waybill.streaming.job import StreamJob, get_first_arrivals, deduplicate_batch
from waybill.vocabulary import ORDER_CREATED, SHIPPED_TO_CARRIER

_SLOT_KEYS = ["seller_id", "slot"]
_MIN_SLOT_SENTINEL = -(2**62)


class SellerOrderVolume(StreamJob):
    """Aggregates new order count and value per seller over sliding windows that start at each midnight."""

    name = "seller-volume"

    def __init__(self, spark: SparkSession, output_dir: str, period_days: int = 7):
        super().__init__(spark, output_dir)
        self._period_days = period_days
        schema = {
            "seller_id": STRING,
            "period_start": DATE,
            "created_events": BIGINT,
            "order_value": MONEY,
        }
        measures = {"created_events": "sum", "order_value": "sum"}
        self.periods = TotalsTable(
            spark, self.table_path("seller_order_volume"), schema, measures
        )

    def branches(self, source: DataFrame) -> dict[str, DataFrame]:
        events = complete_events(source)
        created_events = with_payload_values(
            events.where(f"event_type = '{ORDER_CREATED}'"), "seller_id", "total_price"
        )
        orders = created_events.select(
            "arrival_seq", "seller_id", "total_price", day_of("event_time").alias("day")
        )
        return {
            "orders": orders.where("seller_id IS NOT NULL"),
            "firsts": get_first_arrivals(events, "arrival_seq", "event_id"),
        }

    def apply(self, batch_id: int, orders: DataFrame, firsts: DataFrame) -> None:
        period_deltas = deduplicate_batch(orders, firsts, "arrival_seq").selectExpr(
            "seller_id",
            f"explode(sequence(day - {self._period_days - 1}, day)) AS period_start",
            "1 AS created_events",
            "coalesce(total_price, 0) AS order_value",
        )
        self.periods.write(period_deltas, batch_id)

    def result(self) -> DataFrame:
        """Return the totals per seller and period."""
        return self.periods.read()


class DispatchSessions(StreamJob):
    """Sessionizes each seller's shipments, starting a new session (run) after a gap of over ``gap_hours``.

    Event time is bucketed into slots as long as the gap, so shipments in one slot always share a session.
    Sessionization operates on slots, of which a seller has only a few per day regardless of volume,
    and a micro-batch recomputes only the sessions that its shipments can extend or merge.

    A busy seller's session may never close, so distinct orders are counted incrementally. Each slot counts
    its orders by their previous slot; an order is new to a session if that slot precedes the session start.

    Any seller may appear in any batch, so the state tables are sorted by slot or order rather than seller.
    This lets a batch read only the time range it affects and skip the rest.
    """

    name = "dispatch-runs"

    def __init__(self, spark: SparkSession, output_dir: str, gap_hours: int = 6):
        super().__init__(spark, output_dir)
        self._gap_seconds = gap_hours * SECONDS_PER_HOUR
        order_slot_schema = {"order_id": STRING, "seller_id": STRING, "slot": BIGINT}
        self.appearances = KeyedTable(
            spark,
            self.table_path("dispatch_orders"),
            order_slot_schema,
            list(order_slot_schema),
        )
        slot_key_schema = {"slot": BIGINT, "seller_id": STRING}
        totals_key_schema = {**slot_key_schema, "previous_slot": BIGINT}
        self.tallies = TotalsTable(
            spark,
            self.table_path("dispatch_slots"),
            {
                **totals_key_schema,
                "first_at": TIMESTAMP,
                "last_at": TIMESTAMP,
                "arrivals": BIGINT,
                "orders": BIGINT,
            },
            {"first_at": "min", "last_at": "max", "arrivals": "sum", "orders": "sum"},
        )
        session_schema = {
            "seller_id": STRING,
            "run_start": TIMESTAMP,
            "run_end": TIMESTAMP,
            "arrival_count": BIGINT,
            "order_count": BIGINT,
        }
        self.runs = KeyedTable(
            spark,
            self.table_path("dispatch_runs"),
            session_schema,
            ["seller_id", "run_start"],
        )
        slot_session_schema = {
            **slot_key_schema,
            "run_start": TIMESTAMP,
            "run_end": TIMESTAMP,
        }
        self.runs_by_slot = KeyedTable(
            spark,
            self.table_path("dispatch_runs_by_slot"),
            slot_session_schema,
            list(slot_key_schema),
        )

    def branches(self, source: DataFrame) -> dict[str, DataFrame]:
        shipped_events = complete_events(source).where(
            f"event_type = '{SHIPPED_TO_CARRIER}'"
        )
        seller_shipments = with_payload_values(shipped_events, "seller_id").where(
            "seller_id IS NOT NULL"
        )
        return {
            "shipments": seller_shipments.select("seller_id", "order_id", "event_time")
        }

    def apply(self, batch_id: int, shipments: DataFrame) -> None:
        slotted_shipments = shipments.withColumn("slot", self._slot("event_time"))
        self._tally(slotted_shipments, batch_id)

        batch_slots = slotted_shipments.select(*_SLOT_KEYS).distinct()
        reopened_sessions = checkpointed(self._runs_beside(batch_slots, batch_id))
        affected_slots = batch_slots.union(
            self._with_slots(reopened_sessions).select(*_SLOT_KEYS)
        )
        sessions = checkpointed(
            self._find_runs(
                checkpointed(self.tallies.lookup(affected_slots, before=batch_id + 1))
            )
        )
        changes = sessions.join(
            reopened_sessions.select(*self.runs.keys), self.runs.keys, "full"
        )
        changes = changes.selectExpr("*", "run_end IS NULL AS deleted")
        self.write_all(
            batch_id,
            {self.runs: changes, self.runs_by_slot: self._with_slots(sessions)},
        )

    def result(self) -> DataFrame:
        """Return all dispatch sessions."""
        return self.runs.read()

    def _slot(self, time_col: str) -> Column:
        return F.floor(epoch_seconds(time_col) / self._gap_seconds).cast("bigint")

    def _tally(self, slotted_shipments: DataFrame, batch_id: int) -> None:
        """Update slot totals, recounting affected orders since a late shipment can fall between two of the same order."""
        batch_order_slots = slotted_shipments.select(*self.appearances.keys).distinct()
        stored_order_slots = self.appearances.lookup(
            batch_order_slots.drop("slot").distinct(), before=batch_id
        )
        order_deltas = _order_deltas_by_previous_slot(
            stored_order_slots.union(batch_order_slots).distinct(), 1
        ).union(_order_deltas_by_previous_slot(stored_order_slots, -1))
        time_exprs = ("event_time AS first_at", "event_time AS last_at")
        arrival_deltas = slotted_shipments.selectExpr(
            *_SLOT_KEYS,
            f"{_MIN_SLOT_SENTINEL} AS previous_slot",
            *time_exprs,
            "1 AS arrivals",
        )
        slot_deltas = arrival_deltas.unionByName(order_deltas, allowMissingColumns=True)
        self.write_all(
            batch_id, {self.appearances: batch_order_slots, self.tallies: slot_deltas}
        )

    def _with_slots(self, sessions: DataFrame) -> DataFrame:
        return sessions.withColumn(
            "slot",
            F.explode(F.sequence(self._slot("run_start"), self._slot("run_end"))),
        )

    def _runs_beside(self, slots: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored sessions that overlap or are adjacent to the given slots."""
        lookup_slots = slots.selectExpr(
            "seller_id", "explode(sequence(slot - 1, slot + 1)) AS slot"
        ).distinct()
        return (
            self.runs_by_slot.lookup(lookup_slots, before=batch_id)
            .select("seller_id", "run_start", "run_end")
            .distinct()
        )

    def _find_runs(self, slot_totals: DataFrame) -> DataFrame:
        window_spec = "PARTITION BY seller_id ORDER BY slot"
        continues_session = f"first_at <= lag(last_at) OVER ({window_spec}) + INTERVAL {self._gap_seconds} SECONDS"
        slot_sessions = (
            slot_totals.groupBy(*_SLOT_KEYS)
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
            .selectExpr(
                *_SLOT_KEYS, f"if({continues_session}, NULL, first_at) AS opens_at"
            )
            .selectExpr(*_SLOT_KEYS, f"max(opens_at) OVER ({window_spec}) AS run_start")
        )
        session_groups = skew_join(slot_totals, slot_sessions, _SLOT_KEYS).groupBy(
            "seller_id", "run_start"
        )
        return session_groups.agg(
            F.max("last_at").alias("run_end"),
            F.sum("arrivals").alias("arrival_count"),
            F.sum(
                F.when(
                    F.col("previous_slot") < self._slot("run_start"), F.col("orders")
                )
            ).alias("order_count"),
        )


def _order_deltas_by_previous_slot(order_slots: DataFrame, sign: int) -> DataFrame:
    previous_slot = f"lag(slot, 1, {_MIN_SLOT_SENTINEL}) OVER (PARTITION BY seller_id, order_id ORDER BY slot)"
    return order_slots.selectExpr(
        *_SLOT_KEYS, f"{previous_slot} AS previous_slot", f"{sign} AS orders"
    )
