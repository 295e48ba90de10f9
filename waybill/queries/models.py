"""Model queries. Models are trained on earlier data, and predictive models are backtested on later data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waybill.models import delivery_effects, delivery_odds
from waybill.models.order_risks import (
    DeliveryDaysModel,
    LateDeliveryRiskModel,
    LowReviewRiskModel,
)
from waybill.models.seller_forecast import forecast_seller_orders
from waybill.models.seller_segments import segment_sellers
from waybill.scratch import new_scratch_path
from waybill.sources.tables import read_feed, read_stored_orders

TRAINING_CUTOFF = date(2024, 12, 1)
FORECAST_START = date(2025, 2, 1)


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict, as of purchase time, the probability that each order misses its estimated delivery date."""
    model = LateDeliveryRiskModel(spark, new_scratch_path(spark, "models"))
    return model.backtest(read_stored_orders(spark, data_dir), cutoff)


def delivery_days_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each order's delivery days, along with a 90th-percentile delivery promise."""
    model = DeliveryDaysModel(spark, new_scratch_path(spark, "models"))
    return model.backtest(read_stored_orders(spark, data_dir), cutoff)


def low_review_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict, as of delivery time, the probability that each order gets a low review score."""
    model = LowReviewRiskModel(spark, new_scratch_path(spark, "models"))
    return model.backtest(read_stored_orders(spark, data_dir), cutoff)


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into four segments by volume, lateness and speed."""
    return segment_sellers(read_stored_orders(spark, data_dir))


def seller_order_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each seller's weekly order count over a four-week horizon."""
    return forecast_seller_orders(read_stored_orders(spark, data_dir), start)


def adjusted_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery days by seller and by customer state, each controlling for the other."""
    return delivery_effects.adjusted_delivery_days(read_feed(spark, data_dir))


def delivery_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventual delivery and the expected remaining steps from each order stage."""
    return delivery_odds.delivery_outcome_probabilities(read_feed(spark, data_dir))
