"""Helpers for identifying documents whose IDs may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a non-null string."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def document_key() -> Column:
    """Return ``document``, a non-null join key shared by rows with the same ID and text.

    The key sorts by ID with nulls last, then by text hash.
    """
    return build_document_key(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))


def build_document_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a :func:`document_key` from a document ID and a text hash."""
    fields = (
        doc_id.isNull().alias("nameless"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )
    return F.struct(*fields).alias("document")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the ``document`` key and nest all columns in ``row`` to avoid clashes with intermediate columns."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ID string modulo ``num_folds`` equals ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
