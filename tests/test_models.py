"""Tests for model accuracy on held-out orders, data leakage, and exact results where the solution is unique."""

import math
from collections import Counter, defaultdict
from datetime import date
from random import Random
from unittest.mock import MagicMock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.tables import make_event, march_timestamp, read_rows
from waybill.models import order_model
from waybill.models.delivery_effects import adjusted_delivery_days
from waybill.models.order_risks import (
    DeliveryDaysModel,
    LateDeliveryRiskModel,
    LowReviewRiskModel,
)
from waybill.models.seller_forecast import forecast_seller_orders, forecast_market_trend
from waybill.queries import models
from waybill.schemas import EVENT_FEED, STORED_ORDER
from waybill.sources.tables import read_stored_orders

KNOWN_AT_PURCHASE = {
    "order_id",
    "seller_id",
    "product_id",
    "order_purchase_timestamp",
    "payment_type",
    "total_price",
    "total_freight",
}
KNOWN_AT_DELIVERY = set(STORED_ORDER) - {
    "review_score",
    "status",
    "last_event_time",
    "updated_at",
}


def area_under_roc(rows):
    labeled = pd.DataFrame(
        [row[1:] for row in rows if row[2] is not None], columns=["score", "outcome"]
    )
    num_positives = labeled.outcome.sum()
    rank_sum = labeled.score.rank()[labeled.outcome == 1].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labeled) - num_positives)
    )


@pytest.mark.parametrize("query", [models.late_delivery_risk, models.low_review_risk])
def test_risk_models_meet_auc_threshold_on_held_out_orders(spark, large_dir, query):
    rows = query(spark, large_dir).collect()

    assert all(0 <= row[1] <= 1 for row in rows)
    assert area_under_roc(rows) >= 0.78


def test_delivery_estimates_beat_median_baseline_with_90_percent_coverage(
    spark, large_dir
):
    scored = pd.DataFrame(
        [
            row.asDict()
            for row in models.delivery_days_estimate(spark, large_dir).collect()
        ]
    )
    orders = pd.read_parquet(f"{large_dir}/stored_orders.parquet")
    purchase = orders.order_purchase_timestamp
    delivery = orders.order_delivered_customer_date
    cutoff = pd.Timestamp(models.TRAINING_CUTOFF)
    median = (delivery - purchase)[
        (purchase < cutoff) & (delivery < cutoff)
    ].median() / pd.Timedelta(days=1)

    assert sorted(scored.order_id) == sorted(orders.order_id[purchase >= cutoff])
    assert (
        (scored.predicted_days >= 0) & (scored.promised_days >= scored.predicted_days)
    ).all()
    labeled = scored.dropna()
    assert (labeled.predicted_days - labeled.actual_days).abs().mean() <= 0.88 * (
        median - labeled.actual_days
    ).abs().mean()
    assert 0.87 <= (labeled.actual_days <= labeled.promised_days).mean() <= 0.94


@pytest.mark.parametrize(
    ("model_class", "known"),
    [
        (DeliveryDaysModel, KNOWN_AT_PURCHASE),
        (LateDeliveryRiskModel, KNOWN_AT_PURCHASE | {"order_estimated_delivery_date"}),
        (LowReviewRiskModel, KNOWN_AT_DELIVERY),
    ],
)
def test_saved_model_scores_edge_case_orders_without_data_leakage(
    spark, awkward_dir, out, model_class, known
):
    orders_df = read_stored_orders(spark, awkward_dir)
    model_class(spark, out).train(
        orders_df.where("seller_id != 'S-1'"), date(2025, 5, 1)
    )
    masked_df = orders_df.withColumns(
        {
            name: F.lit(None).cast(STORED_ORDER[name])
            for name in set(STORED_ORDER) - known
        }
    )

    loaded_model = model_class(spark, out)
    scores = [row[:-1] for row in loaded_model.score(orders_df).collect()]
    assert len(scores) == orders_df.count()
    assert all(
        math.isfinite(value) and value >= 0 for row in scores for value in row[1:]
    )
    assert_same_rows(
        [row[:-1] for row in loaded_model.score(masked_df).collect()], scores
    )


@pytest.mark.parametrize(
    "query", [models.late_delivery_risk, models.delivery_days_estimate]
)
def test_scores_are_constant_without_training_data(spark, awkward_dir, query):
    scores = {
        row[1] for row in query(spark, awkward_dir, cutoff=date(2000, 1, 1)).collect()
    }
    assert len(scores) == 1
    assert math.isfinite(scores.pop())


def test_failed_or_empty_training_run_preserves_previous_model(
    spark, awkward_dir, out, monkeypatch
):
    orders_df = read_stored_orders(spark, awkward_dir)
    model = DeliveryDaysModel(spark, out)
    with pytest.raises(FileNotFoundError, match="No trained model"):
        model.score(orders_df)
    scores = model.backtest(orders_df, date(2025, 4, 1)).collect()

    with pytest.raises(ValueError, match="No outcome was known"):
        model.train(orders_df, date(205, 4, 1))
    monkeypatch.setattr(
        order_model,
        "write_with_marker",
        MagicMock(side_effect=OSError("made-up full disk")),
    )
    with pytest.raises(OSError, match="full disk"):
        model.train(orders_df, date(2026, 1, 1))
    assert_same_rows(model.score(model.held_out(orders_df, date(2025, 4, 1))), scores)


def test_payment_methods_are_learned_from_training_data(spark, frame, out):
    def make_order(index, payment_type, days):
        times = {
            "order_purchase_timestamp": march_timestamp(1),
            "order_delivered_customer_date": march_timestamp(1 + days),
        }
        return {"order_id": f"o{index}", "payment_type": payment_type, **times}

    df = frame(
        STORED_ORDER,
        [make_order(n, *[("pix", 2), ("cheque,pix", 20)][n % 2]) for n in range(40)],
    )
    model = DeliveryDaysModel(spark, out)
    model.train(df, date(2026, 1, 1))

    assert all(
        row.predicted_days == pytest.approx(row.actual_days, rel=0.05)
        for row in model.score(df).collect()
    )


def test_seller_clusters_are_compact_and_numbered_by_volume(spark, large_dir):
    rows = models.seller_segments(spark, large_dir).collect()
    features = np.array(
        [
            (math.log(row.delivered_orders), row.late_rate, row.avg_delivery_days)
            for row in rows
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment_id for row in rows])

    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.5 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.95
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])


def test_seller_forecasts_beat_historical_average_without_data_leakage(
    spark, large_dir
):
    start = pd.Timestamp(models.FORECAST_START)
    orders = pd.read_parquet(f"{large_dir}/stored_orders.parquet").dropna(
        subset="seller_id"
    )
    train = orders[orders.order_purchase_timestamp < start]
    average = train.groupby("seller_id").size() / (
        (start - train.order_purchase_timestamp.min()) / pd.Timedelta(weeks=1)
    )
    actual = Counter(
        zip(
            orders.seller_id,
            (orders.order_purchase_timestamp - start) // pd.Timedelta(weeks=1),
        )
    )

    forecast_df = models.seller_order_forecast(spark, large_dir)
    rows = forecast_df.collect()
    assert {
        (row.seller_id, (row.week_start - start.date()).days / 7): row.actual_orders
        for row in rows
    } == {
        (seller, week): actual[seller, week]
        for seller in average.index
        for week in range(4)
    }
    assert sum(row.forecast_orders for row in rows) == pytest.approx(
        sum(row.actual_orders for row in rows), rel=0.1
    )
    errors = [
        (
            row.forecast_orders - row.actual_orders,
            average[row.seller_id] - row.actual_orders,
        )
        for row in rows
    ]
    model_mse, baseline_mse = np.square(errors).mean(axis=0)
    assert model_mse < baseline_mse

    train_df = read_stored_orders(spark, large_dir).where(
        f"order_purchase_timestamp < TIMESTAMP_NTZ '{start}'"
    )
    train_only_forecast_df = forecast_seller_orders(train_df, models.FORECAST_START)
    assert_same_rows(
        train_only_forecast_df.drop("actual_orders"), forecast_df.drop("actual_orders")
    )


def test_market_trend_ignores_outlier_week_and_is_non_negative():
    assert forecast_market_trend(
        {-7: 3, -6: 10, -5: 12, -4: 14, -3: 90, -2: 18, -1: 20}, 2
    ) == pytest.approx([22, 24])
    assert forecast_market_trend({-4: 9, -3: 30, -2: 20, -1: 10}, 2) == pytest.approx(
        [0, 0], abs=1e-6
    )
    assert forecast_market_trend({-1: 5}, 1) == [5]
    assert forecast_market_trend({}, 1) == [0]


def test_market_trend_uses_full_history():
    recent = {week: 100 + 37 * week % 50 for week in range(-30, 0)}
    downtrend, uptrend = (
        forecast_market_trend(dict.fromkeys(range(-90, -30), orders) | recent, 1)
        for orders in (200, 50)
    )
    assert 100 < downtrend[0] < uptrend[0] < 170


def reference_effects(feed):
    events_by_order = defaultdict(list)
    for row in by_hand.filter_complete_events(feed):
        events_by_order[row["order_id"]].append(row)

    def get_first_non_null(events, key):
        values = (by_hand.payload_value(row["payload_json"], key) for row in events)
        return next((value for value in values if value is not None), None)

    def get_event_dates(events, event_type):
        return [
            row["event_time"].date()
            for row in events
            if row["event_type"] == event_type
        ]

    order_factors, days = [], []
    for events in events_by_order.values():
        created = get_event_dates(events, "ORDER_CREATED")
        delivered = get_event_dates(events, "DELIVERED_TO_CUSTOMER")
        seller = get_first_non_null(events, "seller_id")
        state = get_first_non_null(events, "customer_state")
        if created and delivered and None not in (seller, state):
            order_factors.append({("seller", seller), ("state", state)})
            days.append((max(delivered) - min(created)).days)

    factors, days = sorted(set().union(*order_factors)), np.array(days, dtype=float)
    design = np.array(
        [
            [factor in row_factors for factor in factors]
            for row_factors in order_factors
        ],
        dtype=float,
    )
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(factors)), design.T @ (days - days.mean())
    )
    return [
        (*factor, int(column.sum()), column @ days / column.sum(), days.mean() + effect)
        for factor, column, effect in zip(factors, design.T, effects)
    ]


def test_seller_and_state_effects_match_ridge_regression(spark, mixed_dir):
    expected = reference_effects(read_rows(mixed_dir, "order_events"))
    assert_same_rows(models.adjusted_delivery_days(spark, mixed_dir), expected)


def test_effects_match_reference_for_high_cardinality_factors(frame):
    rng, feed = Random(1), []
    for index in range(6000):
        factors = {
            "seller_id": f"f{index % 3100}",
            "customer_state": f"f{rng.randrange(250)}",
        }
        feed.append(
            make_event(
                2 * index, "ORDER_CREATED", march_timestamp(1), f"o{index}", **factors
            )
        )
        feed.append(
            make_event(
                2 * index + 1,
                "DELIVERED_TO_CUSTOMER",
                march_timestamp(rng.randint(1, 30)),
                f"o{index}",
            )
        )

    assert_same_rows(
        adjusted_delivery_days(frame(EVENT_FEED, feed)), reference_effects(feed)
    )


def test_delivery_probabilities_match_markov_chain_reference(spark, mixed_dir):
    deduplicated_events = {}
    for row in by_hand.filter_complete_events(read_rows(mixed_dir, "order_events")):
        deduplicated_events.setdefault(row["event_id"], row)
    event_types_by_order = defaultdict(list)
    for row in sorted(
        deduplicated_events.values(),
        key=lambda row: (row["event_time"], row["event_type"]),
    ):
        event_types_by_order[row["order_id"]].append(row["event_type"])
    transitions = defaultdict(Counter)
    for event_types in event_types_by_order.values():
        for state, next_state in zip(event_types, [*event_types[1:], None]):
            if state == "DELIVERED_TO_CUSTOMER":
                break
            transitions[state][next_state] += 1

    def compute_expectation(values, src):
        return (
            sum(values.get(dst, 0.0) * count for dst, count in transitions[src].items())
            / transitions[src].total()
        )

    probabilities, expected_steps = {"DELIVERED_TO_CUSTOMER": 1.0}, {}
    for _ in range(2000):
        probabilities |= {
            state: compute_expectation(probabilities, state) for state in transitions
        }
        expected_steps = {
            state: 1 + compute_expectation(expected_steps, state)
            for state in transitions
        }

    expected = [
        (state, transitions[state].total(), probabilities[state], expected_steps[state])
        for state in transitions
    ]
    assert_same_rows(models.delivery_outcome_odds(spark, mixed_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        models.seller_segments,
        models.seller_order_forecast,
        models.adjusted_delivery_days,
        models.delivery_outcome_odds,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
