"""Readers for the Parquet tables of a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from waybill.llm.documents import in_fold
from waybill.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, including any extra columns.

    The tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``),
    ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
    """
    return spark.read.parquet(table_path(data_dir, table_name))


def has_held_out_label() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used to measure accuracy."""
    return in_fold(5, 0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").where(~has_held_out_label())
