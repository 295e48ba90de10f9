"""Readers and writers for Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.schemas import TABLES, Schema, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. The table may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from ``TABLES``."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def read_stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``stored_orders``: order state, one row per order."""
    return read_table(spark, data_dir, "stored_orders")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``order_events``: the feed of consumed events, one row per arrival."""
    return read_table(spark, data_dir, "order_events")


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema. The optimizer prunes it from any plan that uses it."""
    null_columns = (
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.range(1).where("false").selectExpr(*null_columns)


def write_with_marker(rows: DataFrame, path: str, **options: str) -> None:
    """Overwrite a Parquet directory and write a ``_SUCCESS`` marker, even if the cluster disables markers."""
    writer = rows.write.mode("overwrite").options(**options)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        path
    )


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    write_with_marker(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
