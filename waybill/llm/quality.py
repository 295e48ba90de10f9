"""Score document quality with kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-size
linear model. Each partition computes a partial sum of the normal equations, so every labelled row
is used and only one small system is collected to the driver. Isotonic regression on leave-one-out
scores then calibrates the ridge scores to probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import to_list_array
from waybill.llm.documents import select_id_and_text
from waybill.llm.shuffles import stored
from waybill.llm.tasks import Columns, filter_texts, map_batches, map_texts
from waybill.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from waybill.operators.joins import skew_join

_ROWS_PER_BATCH = 2048
# Ridge scores are binned at these knots for calibration; they fall only slightly outside [0, 1].
_KNOTS = np.linspace(-0.5, 1.5, 401)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int = 0
    ) -> FourierFeatures:
        """Sample features for a Gaussian kernel with the given bandwidth (standard deviation) per statistic."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None],
            rng.uniform(0, 2 * np.pi, n_features),
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """A feature map, ridge weights, and an isotonic calibration curve from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return self.score_statistics(compute_text_statistics(texts))

    def score_statistics(self, statistics: np.ndarray) -> np.ndarray:
        """Return quality probabilities from precomputed text statistics."""
        batches = np.split(
            statistics, range(_ROWS_PER_BATCH, len(statistics), _ROWS_PER_BATCH)
        )
        scores = np.concatenate(
            [self.features(batch) @ self.weights for batch in batches]
        )
        return np.interp(scores, self.ridge_scores, self.probabilities)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and text statistics in shared scratch storage. Null text counts as empty."""
    ddl = ", ".join(f"{name} double" for name in STATISTIC_NAMES)
    return stored(
        map_texts(
            select_id_and_text(docs),
            lambda texts: list(compute_text_statistics(texts).T),
            ddl,
        )
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    features: int = 512,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.3,
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` (1 for good, 0 for bad) from :func:`compute_document_statistics`.

    The kernel ``bandwidth`` is in standard deviations, measured over all documents. Labels with a null id,
    a null value or no matching document are ignored, and multiple labels for one id are averaged. If all
    labels are the same, every score equals that label; if there are no labels, every score is 0.5.
    """
    stddevs = statistics.agg(
        *(F.round(F.stddev_pop(name), 6) for name in STATISTIC_NAMES)
    ).first()
    feature_map = FourierFeatures.draw(
        bandwidth * np.array([stddev or 1.0 for stddev in stddevs]), features
    )
    targets = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.avg("quality").alias("target")
    )
    examples = stored(
        skew_join(statistics, targets.where("target IS NOT NULL"), "doc_id")
    )

    normal_equations = _sum_over_partitions(
        examples, feature_map, lambda z, y: z.T @ np.column_stack([z, y])
    )
    if normal_equations is None:
        return QualityModel(
            feature_map, np.zeros(features + 1), np.zeros(1), np.full(1, 0.5)
        )
    # The intercept is barely regularized, so out-of-distribution texts get a near-average score.
    inverse = symmetric_inverse(
        normal_equations[:, :-1] + np.diag([l2_penalty] * features + [1e-3])
    )
    weights = inverse @ normal_equations[:, -1]

    def bin_leave_one_out_scores(z: np.ndarray, y: np.ndarray) -> np.ndarray:
        leverage = ((z @ inverse) * z).sum(axis=1)
        bin_indices = np.searchsorted(
            _KNOTS[:-1], (z @ weights - leverage * y) / (1 - leverage)
        )
        return np.stack(
            [
                np.bincount(bin_indices, values, len(_KNOTS))
                for values in (np.ones_like(y), y)
            ]
        )

    return QualityModel(
        feature_map,
        weights,
        *fit_isotonic_curve(
            _KNOTS,
            *_sum_over_partitions(examples, feature_map, bin_leave_one_out_scores),
        ),
    )


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for each row of :func:`compute_document_statistics`.

    Empty texts are also scored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            (batch["doc_id"], model.score_statistics(_to_statistics_matrix(batch)))
            for batch in batches
        )

    return map_batches(statistics, score_batches, "doc_id long, score double")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep rows that score at least ``min_score``. Rows are scored independently, and null text counts as empty."""
    return filter_texts(docs, lambda texts: model.score(texts) >= min_score)


def symmetric_inverse(matrix: np.ndarray) -> np.ndarray:
    """Invert a symmetric positive definite matrix by eigendecomposition.

    ``np.linalg.inv`` can hang in OpenBLAS 0.3.30 after the process forks, which happens when Spark starts.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return (eigenvectors / eigenvalues) @ eigenvectors.T


def fit_isotonic_curve(
    knots: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm and return the non-empty knots with their non-decreasing means."""
    non_empty = counts > 0
    pools = []
    for count, total in zip(counts[non_empty], sums[non_empty]):
        pool = np.array([1, count, total])
        while pools and pools[-1][2] / pools[-1][1] >= pool[2] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    sizes, counts, sums = np.transpose(pools)
    return knots[non_empty], np.repeat(sums / counts, sizes.astype(int))


def _to_statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in STATISTIC_NAMES])


def _sum_over_partitions(
    examples: DataFrame,
    feature_map: FourierFeatures,
    term_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray | None:
    """Sum the ``term_fn(features, targets)`` matrices within each partition, then element-wise in a shuffle."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            batch[start : start + _ROWS_PER_BATCH]
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        total = sum(
            term_fn(
                feature_map(_to_statistics_matrix(chunk)), chunk["target"].to_numpy()
            )
            for chunk in chunks
        )
        if isinstance(total, np.ndarray):
            yield np.arange(len(total)), to_list_array(
                total.ravel(), np.arange(len(total) + 1) * total.shape[1]
            )

    coalesced = examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    partial_sums = map_batches(
        coalesced, sum_partition, "row int, cells array<double>"
    ).select("row", F.posexplode("cells"))
    sums = partial_sums.groupBy("row", "pos").agg(F.sum("col").alias("sum")).toArrow()
    if not len(sums):
        return None
    rows, columns, values = (column.to_numpy() for column in sums.columns)
    return values[np.lexsort([columns, rows])].reshape(rows.max() + 1, -1)
