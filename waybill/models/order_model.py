"""Base class for per-order models: seller target encoding, numeric features and MLlib model persistence."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Iterator
from datetime import date
from typing import ClassVar

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.joins import skew_join
from waybill.scratch import checkpointed
from waybill.sources.files import HadoopFileSystem
from waybill.sources.tables import replace_table, write_with_marker

_NUM_FOLDS = 5
_CONSTANT = "CONSTANT"
_VERSION_PREFIX = "version-"
# Only the most frequent payment methods get an indicator feature; the rest are absorbed by the intercept.
_MAX_PAYMENT_FEATURES = 12


def log_amount_features(amount: Column) -> list[Column]:
    """Return two features for an amount: its log1p, treating negative and null values as 0, and a null indicator."""
    return [F.log1p(F.greatest(amount.cast("double"), F.lit(0.0))), amount.isNull()]


class OrderModel(ABC):
    """A model that is trained on the orders before a cutoff, saved to a directory, and loaded for scoring.

    There are too many sellers to give each a coefficient, so the seller is target-encoded as one feature:
    the deviation of its mean label from the global mean, smoothed as if it had ``prior_orders`` more orders
    at that mean. The encodings are saved as a table and joined to the orders; unseen sellers get 0.

    A shop with no history gets a constant model, which is saved as a version without an estimator.
    """

    name: ClassVar[str]
    prior_orders: ClassVar[int]

    def __init__(self, spark: SparkSession, model_dir: str):
        self._spark = spark
        self._folder = f"{model_dir}/{self.name}"

    @abstractmethod
    def examples(self, orders: DataFrame, cutoff: date) -> DataFrame:
        """Return the training set: orders whose outcome was known before the cutoff, with that outcome as ``label``."""

    @abstractmethod
    def held_out(self, orders: DataFrame, cutoff: date) -> DataFrame:
        """Return the holdout set: orders that would be scored on or after the cutoff."""

    @abstractmethod
    def _features(self, payment_flags: list[Column]) -> list[Column]:
        """Return non-null features that are available at scoring time, optionally including ``payment_flags``."""

    @abstractmethod
    def _fit(self, examples: DataFrame, version_dir: str) -> None:
        """Fit on ``features`` and ``label``, and save the model to ``version_dir``."""

    @abstractmethod
    def _predict(self, orders: DataFrame, version_dir: str) -> DataFrame:
        """Score ``features`` with the model saved in ``version_dir``."""

    @abstractmethod
    def _guess(self, orders: DataFrame) -> DataFrame:
        """Return a constant fallback score for every order, with the same schema as :meth:`_predict`."""

    def _seller_signal(self) -> Column:
        """Return the target used to encode sellers."""
        return F.col("label")

    def train(self, orders: DataFrame, cutoff: date) -> None:
        """Fit the model and save it as a new version, which is used for scoring once fully written.

        Seller encodings are computed out-of-fold, so that a training order's own outcome doesn't leak
        into its features. If there is no training data and a fitted model already exists, that model
        is kept and ``ValueError`` is raised.
        """
        examples = self.examples(orders, cutoff).withColumns(
            {
                "signal": self._seller_signal(),
                "fold": F.expr(f"pmod(xxhash64(order_id), {_NUM_FOLDS})"),
            }
        )
        version_dir = f"{self._folder}/{_VERSION_PREFIX}{time.time_ns()}"
        global_mean = examples.agg(F.avg("signal")).first()[0]
        if global_mean is None:
            if any(map(self._is_fitted, self._versions())):
                raise ValueError(
                    f"No outcome was known before {cutoff}, so the saved {self.name} model stays"
                )
            HadoopFileSystem(self._spark).write(f"{version_dir}/{_CONSTANT}", b"")
            return
        fold_stats = checkpointed(
            examples.where("seller_id IS NOT NULL")
            .groupBy("seller_id", "fold")
            .agg(
                F.count("*").alias("orders"),
                F.sum(F.col("signal") - global_mean).alias("excess"),
            )
        )
        out_of_fold_stats = fold_stats.withColumns(
            {
                name: F.expr(f"sum({name}) OVER (PARTITION BY seller_id) - {name}")
                for name in ("orders", "excess")
            }
        )
        methods = replace_table(
            _top_payment_methods(examples), f"{version_dir}/payment_methods"
        )
        features_df = self._with_features(
            examples, out_of_fold_stats, methods, on=["seller_id", "fold"]
        )

        train_df = features_df.select("features", "label").persist()
        try:
            self._fit(train_df, version_dir)
        finally:
            train_df.unpersist()
        sellers = fold_stats.groupBy("seller_id").agg(
            F.sum("orders").alias("orders"), F.sum("excess").alias("excess")
        )
        write_with_marker(sellers, f"{version_dir}/sellers")

    def score(self, orders: DataFrame) -> DataFrame:
        """Score orders with the latest saved model. Each row includes the actual outcome, or null if not yet known."""
        version_dir = next(self._versions(), None)
        if version_dir is None:
            raise FileNotFoundError(f"No trained model in {self._folder}")
        if not self._is_fitted(version_dir):
            return self._guess(orders)
        sellers, methods = (
            self._spark.read.parquet(f"{version_dir}/{name}")
            for name in ("sellers", "payment_methods")
        )
        return self._predict(
            self._with_features(orders, sellers, methods, on=["seller_id"]), version_dir
        )

    def backtest(self, orders: DataFrame, cutoff: date) -> DataFrame:
        """Train on the outcomes known before the cutoff, then score the holdout set."""
        self.train(orders, cutoff)
        return self.score(self.held_out(orders, cutoff))

    def _versions(self) -> Iterator[str]:
        """Return the directories of fully written versions, newest first."""
        fs = HadoopFileSystem(self._spark)
        version_dirs = (
            f"{self._folder}/{name}"
            for name in reversed(fs.names(self._folder, _VERSION_PREFIX))
        )
        return (
            path
            for path in version_dirs
            if self._is_fitted(path) or fs.exists(f"{path}/{_CONSTANT}")
        )

    def _is_fitted(self, version_dir: str) -> bool:
        """Check for a complete fitted model. The sellers table is written last, so its success marker is enough."""
        return HadoopFileSystem(self._spark).exists(f"{version_dir}/sellers/_SUCCESS")

    def _with_features(
        self, orders: DataFrame, sellers: DataFrame, methods: DataFrame, on: list[str]
    ) -> DataFrame:
        seller_effect = F.expr(f"coalesce(excess / (orders + {self.prior_orders}), 0)")
        payment_flags = [
            F.array_contains(_split_payment_methods(), method)
            for (method,) in sorted(methods.collect())
        ]
        features = F.array(
            *(
                feature.cast("double")
                for feature in (seller_effect, *self._features(payment_flags))
            )
        )
        return skew_join(orders, sellers, on, "left").withColumn(
            "features", array_to_vector(features)
        )


def _split_payment_methods() -> Column:
    return F.expr("split(coalesce(payment_type, ''), ',')")


def _top_payment_methods(examples: DataFrame) -> DataFrame:
    method_counts = (
        examples.select(F.explode(_split_payment_methods()).alias("method"))
        .groupBy("method")
        .count()
    )
    return (
        method_counts.orderBy(F.desc("count"), "method")
        .limit(_MAX_PAYMENT_FEATURES)
        .select("method")
    )
