"""Cluster sellers by order volume, late rate and delivery time."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.delivery import PURCHASE
from waybill.operators.kpis import seller_deliveries
from waybill.scratch import checkpointed

_FEATURE_EXPRS = ("ln(delivered_orders)", "late_rate", "avg_delivery_days")

# K-means can converge to a poor local optimum. Restart if a cluster is empty or this ratio is exceeded.
_MAX_UNEXPLAINED_VARIANCE_RATIO = 0.45
_MAX_STARTS = 5


def segment_sellers(orders: DataFrame, num_segments: int = 4) -> DataFrame:
    """Assign a ``segment_id`` to each seller with a known delivery time. Segments are numbered by ascending volume."""
    sellers = checkpointed(
        seller_deliveries(orders.dropna(subset=["seller_id", PURCHASE])).selectExpr(
            "seller_id",
            "delivered_orders",
            "late_deliveries / delivered_orders AS late_rate",
            "avg_delivery_days",
        )
    )
    moments = (
        f"struct(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0))"
        for x in _FEATURE_EXPRS
    )
    num_sellers, *feature_stats = sellers.selectExpr("count(*)", *moments).first()
    total_variance = num_sellers * sum(1 for _, stddev in feature_stats if stddev)
    if not total_variance:
        return sellers.withColumn("segment_id", F.lit(0))

    scaled_features = (
        (F.expr(x) - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(_FEATURE_EXPRS, feature_stats)
    )
    features_df = sellers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = _fit_best_kmeans(features_df, num_segments, total_variance)
    centroids = model.clusterCenters()
    clusters_by_volume = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment_id = (
        F.array_position(F.lit(clusters_by_volume), F.col("prediction")) - 1
    ).cast("int")
    return model.transform(features_df).select(
        *sellers.columns, segment_id.alias("segment_id")
    )


def _fit_best_kmeans(
    features_df: DataFrame, num_segments: int, total_variance: float
) -> KMeansModel:
    def evaluate(model: KMeansModel) -> tuple[int, float]:
        num_empty_clusters = num_segments - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return num_empty_clusters, model.summary.trainingCost / total_variance

    models = []
    for seed in range(_MAX_STARTS):
        models.append(
            KMeans(k=num_segments, seed=seed, maxIter=100, tol=5e-3).fit(features_df)
        )
        if evaluate(models[-1]) <= (0, _MAX_UNEXPLAINED_VARIANCE_RATIO):
            break
    return min(models, key=evaluate)
