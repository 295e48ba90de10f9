"""Simulate executor loss in a local Spark session."""

from __future__ import annotations

from pyspark.sql import SparkSession


def simulate_executor_loss(spark: SparkSession) -> None:
    """Unregister all shuffle outputs and remove all cached RDD blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
