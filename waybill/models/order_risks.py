"""Per-order models for delivery time, late-delivery risk and low-review risk."""

from __future__ import annotations

from abc import abstractmethod
from datetime import date
from typing import ClassVar

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.delivery import (
    DELIVERY,
    ESTIMATE,
    PURCHASE,
    is_late,
    valid_review_score,
)
from waybill.functions.times import elapsed_days, time_literal
from waybill.models.order_model import OrderModel, log_amount_features

_REGULARISATION = 1e-3


def _purchase_features(payment_flags: list[Column]) -> list[Column]:
    """Return the features available at purchase time.

    Freight is a proxy for distance, which order state doesn't include. Payment methods matter because
    some take days to be approved.
    """
    return [
        *log_amount_features(F.col("total_freight")),
        *log_amount_features(F.col("total_price")),
        *payment_flags,
    ]


def _log_delivery_days() -> Column:
    return log_amount_features(elapsed_days(PURCHASE, DELIVERY))[0]


def _delivered_before(orders: DataFrame, cutoff: date) -> DataFrame:
    return orders.where(
        (F.col(PURCHASE) < time_literal(cutoff))
        & (F.col(DELIVERY) < time_literal(cutoff))
    )


class DeliveryDaysModel(OrderModel):
    """Predicts delivery days at purchase time, along with a promised lead time that most deliveries meet.

    Delivery days are skewed, so the target is log-transformed. The median and an upper quantile of the
    training residuals are added to the fitted value to derive the predicted and promised days respectively.
    """

    name = "delivery-days"
    prior_orders = 5
    kept_share = 0.9
    days_without_history: ClassVar = {"predicted_days": 7.0, "promised_days": 14.0}

    def examples(self, orders: DataFrame, cutoff: date) -> DataFrame:
        return _delivered_before(orders, cutoff).withColumn(
            "label", _log_delivery_days()
        )

    def held_out(self, orders: DataFrame, cutoff: date) -> DataFrame:
        return orders.where(F.col(PURCHASE) >= time_literal(cutoff))

    def _features(self, payment_flags: list[Column]) -> list[Column]:
        return _purchase_features(payment_flags)

    def _fit(self, examples: DataFrame, version_dir: str) -> None:
        model = LinearRegression(regParam=_REGULARISATION, solver="normal").fit(
            examples
        )
        model.save(f"{version_dir}/estimator")
        residual_quantiles = model.transform(examples).selectExpr(
            f"percentile_approx(label - prediction, array(0.5, {self.kept_share})) AS margins"
        )
        residual_quantiles.write.parquet(f"{version_dir}/margins")

    def _predict(self, orders: DataFrame, version_dir: str) -> DataFrame:
        median_residual, upper_residual = (
            self._spark.read.parquet(f"{version_dir}/margins").first().margins
        )

        def to_days(residual: float) -> Column:
            return F.greatest(F.expm1(F.col("prediction") + residual), F.lit(0.0))

        scored = LinearRegressionModel.load(f"{version_dir}/estimator").transform(
            orders
        )
        return scored.select(
            "order_id",
            to_days(median_residual).alias("predicted_days"),
            to_days(upper_residual).alias("promised_days"),
            elapsed_days(PURCHASE, DELIVERY).alias("actual_days"),
        )

    def _guess(self, orders: DataFrame) -> DataFrame:
        defaults = (
            F.lit(days).alias(name) for name, days in self.days_without_history.items()
        )
        return orders.select(
            "order_id", *defaults, elapsed_days(PURCHASE, DELIVERY).alias("actual_days")
        )


class _RiskModel(OrderModel):
    """Base class for logistic regression on a binary outcome."""

    probability_column: ClassVar[str]
    outcome_column: ClassVar[str]

    @abstractmethod
    def _outcome(self) -> Column:
        """Return the outcome as an integer, or null if not yet known."""

    def _fit(self, examples: DataFrame, version_dir: str) -> None:
        model = LogisticRegression(
            family="binomial", regParam=_REGULARISATION, tol=1e-4
        ).fit(examples)
        model.save(f"{version_dir}/estimator")

    def _predict(self, orders: DataFrame, version_dir: str) -> DataFrame:
        scored = LogisticRegressionModel.load(f"{version_dir}/estimator").transform(
            orders
        )
        probability = vector_to_array(F.col("probability"))[1].alias(
            self.probability_column
        )
        return scored.select(
            "order_id", probability, self._outcome().alias(self.outcome_column)
        )

    def _guess(self, orders: DataFrame) -> DataFrame:
        default_probability = F.lit(0.5).alias(self.probability_column)
        return orders.select(
            "order_id", default_probability, self._outcome().alias(self.outcome_column)
        )


class LateDeliveryRiskModel(_RiskModel):
    """Predicts at purchase time the probability that an order arrives after its estimated delivery date."""

    name = "late-delivery"
    prior_orders = 5
    probability_column = "late_probability"
    outcome_column = "is_late"

    def examples(self, orders: DataFrame, cutoff: date) -> DataFrame:
        return (
            _delivered_before(orders, cutoff)
            .withColumn("label", self._outcome())
            .where("label IS NOT NULL")
        )

    def held_out(self, orders: DataFrame, cutoff: date) -> DataFrame:
        return orders.where(F.col(PURCHASE) >= time_literal(cutoff)).where(
            f"{ESTIMATE} IS NOT NULL"
        )

    def _outcome(self) -> Column:
        return F.expr(f"int({DELIVERY} > {ESTIMATE})")

    def _seller_signal(self) -> Column:
        # Late orders are rare, so a seller's delivery time takes far less data to estimate than its late rate.
        return _log_delivery_days()

    def _features(self, payment_flags: list[Column]) -> list[Column]:
        return [
            *_purchase_features(payment_flags),
            log_amount_features(elapsed_days(PURCHASE, ESTIMATE))[0],
        ]


class LowReviewRiskModel(_RiskModel):
    """Predicts at delivery time the probability that an order gets a review score of 1 or 2."""

    name = "low-review"
    prior_orders = 20
    probability_column = "low_probability"
    outcome_column = "is_low"

    def examples(self, orders: DataFrame, cutoff: date) -> DataFrame:
        reviewed = orders.withColumn("label", self._outcome()).where(
            "label IS NOT NULL"
        )
        return reviewed.where(F.col(DELIVERY) < time_literal(cutoff))

    def held_out(self, orders: DataFrame, cutoff: date) -> DataFrame:
        return orders.where(F.col(DELIVERY) >= time_literal(cutoff))

    def _outcome(self) -> Column:
        return (valid_review_score() <= 2).cast("int")

    def _features(self, payment_flags: list[Column]) -> list[Column]:
        days_late = elapsed_days(ESTIMATE, DELIVERY)
        delivery_days = elapsed_days(PURCHASE, DELIVERY)
        return [
            is_late(),
            *log_amount_features(days_late),
            *log_amount_features(delivery_days),
        ]
