"""Estimate delivery probabilities by modelling observed event sequences as an absorbing Markov chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.linear_systems import solve_absorbing_chain
from waybill.operators.ordering import lead, running_sum
from waybill.reports.history import order_journeys
from waybill.scratch import scratch_table
from waybill.vocabulary import DELIVERED_TO_CUSTOMER


def delivery_outcome_probabilities(feed: DataFrame) -> DataFrame:
    """Return the probability of eventual delivery and the expected number of steps to absorption per event type.

    A step is a transition from an event before an order's first delivery to the next event, or to the
    end of the sequence. Every observed transition lies on a terminating path, so absorption is guaranteed.
    """
    journeys = order_journeys(feed).with_columns(
        next_type=lead("event_type"),
        deliveries=running_sum(f"int(event_type = '{DELIVERED_TO_CUSTOMER}')"),
    )
    undelivered = journeys.rows().where("deliveries = 0")
    transition_counts = scratch_table(
        undelivered.groupBy("event_type", "next_type").agg(F.count("*").alias("weight"))
    )
    transitions = transition_counts.selectExpr(
        "event_type AS state",
        f"nullif(next_type, '{DELIVERED_TO_CUSTOMER}') AS next_state",
        f"next_type <=> '{DELIVERED_TO_CUSTOMER}' AS ends_well",
        "weight",
    )
    state_counts = transitions.groupBy("state").agg(F.sum("weight").alias("step_count"))
    return state_counts.join(solve_absorbing_chain(transitions), "state").selectExpr(
        "state AS event_type",
        "step_count",
        "least(chance, 1D) AS delivery_probability",
        "steps AS expected_steps",
    )
