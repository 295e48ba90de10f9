"""Helpers for inspecting Spark physical plans and their execution metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waybill.session import session_settings


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows output by its Parquet scans."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def get_plan_text(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_broadcast_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows broadcast."""

    def count_subtree(node) -> int:
        child_total = sum(
            count_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )
        return child_total + (
            node.metrics().apply("numOutputRows").value()
            if node.nodeName() == "BroadcastExchange"
            else 0
        )

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        return count_subtree(df._jdf.queryExecution().executedPlan())
