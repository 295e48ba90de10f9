"""Whitespace-insensitive exact deduplication with an extendible hash index, using only DataFrame functions.

The index is stored in the shared folder as a hash directory plus one file per bucket page. Each page
is processed by a single task, which chains texts with the same key and compares them byte for byte,
so hash collisions never merge distinct texts. The texts are shuffled once.

A duplicate group too large for one page is spread across its bucket's overflow pages. Each page emits
one representative per distinct text, and only the representatives are compared across pages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.llm.documents import select_id_and_text, text_or_empty
from waybill.llm.hash_directory import HashDirectory, leading_bits, plan_directory
from waybill.llm.shuffles import repartition_evenly, stored
from waybill.operators.joins import skew_join

PAGE_BYTES = 128 << 20

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_ROW_OVERHEAD_BYTES = 100


def find_exact_copies(
    docs: DataFrame, page_bytes: int = PAGE_BYTES, key_bits: int = 64
) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace.

    Each group keeps the row with the most code points, breaking ties by smallest ID with nulls last.
    Null, empty and blank texts form one group. Duplicate rows all count toward the group size, and
    exactly one row per group is kept, even if rows are fully identical. The result does not depend on
    ``page_bytes`` or ``key_bits`` (the hash width).

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest of the
    text with whitespace removed.
    """
    index_df = _build_hash_index(
        select_id_and_text(docs), page_bytes, key_bits, payload=F.sha2("body", 256)
    )
    return index_df.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("payload").alias("text_sha256")
    )


def drop_exact_duplicates(
    docs: DataFrame, page_bytes: int = PAGE_BYTES, key_bits: int = 64
) -> DataFrame:
    """Deduplicate documents, returning the rows that :func:`find_exact_copies` marks as ``kept``."""
    index_df = _build_hash_index(
        docs, page_bytes, key_bits, payload=F.when(F.col("kept"), F.col("row"))
    )
    return index_df.where("kept").select("payload.*")


def _normalized_text() -> Column:
    stripped = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        _WHITE_SPACE,
        text_or_empty("row.text"),
    )
    return stripped.cast("binary")


def _dedup_sort_order() -> list[Column]:
    return [F.desc("n_chars"), F.asc_nulls_last("doc_id"), F.asc("text_hash")]


def _build_hash_index(
    docs: DataFrame, page_bytes: int, key_bits: int, payload: Column
) -> DataFrame:
    """Build the hash index and return one entry per row, with its duplicate group and evaluated ``payload``."""
    if not 1 <= key_bits <= 64:
        raise ValueError("A key has 1 to 64 bits")
    hash_key = F.shiftleft(F.xxhash64(_normalized_text()), 64 - key_bits)
    keyed_df = docs.select(F.struct("*").alias("row")).withColumn("key", hash_key)
    row_bytes = (
        F.octet_length(text_or_empty("row.text")).cast("long") + _ROW_OVERHEAD_BYTES
    )
    directory = plan_directory(keyed_df, F.col("key"), row_bytes, page_bytes)
    index_df = stored(
        _build_collision_chains(_repartition_by_page(keyed_df, directory), payload)
    )
    non_overflow_df = index_df.where("NOT overflows").drop("body")
    return non_overflow_df.unionByName(
        _merge_overflow_pages(index_df.where("overflows"))
    )


def _repartition_by_page(df: DataFrame, directory: HashDirectory) -> DataFrame:
    slots_df = F.broadcast(stored(directory.as_table(df.sparkSession)))
    # Include the partition ID in the salt so that duplicates with the same doc_id also spread across pages.
    salt = F.xxhash64(F.col("row.doc_id").cast("long"), F.spark_partition_id())
    page = (F.col("first_page") + F.pmod(salt, F.col("pages"))).cast("int")
    joined_df = df.join(
        slots_df, leading_bits(F.col("key"), directory.depth) == F.col("slot"), "left"
    )
    paged_df = joined_df.select(
        "row", "key", page.alias("page"), (F.col("pages") > 1).alias("overflows")
    )
    return repartition_evenly(paged_df, "page", sum(directory.pages.values()))


def _build_collision_chains(df: DataFrame, payload: Column) -> DataFrame:
    """Per page and key, assign each distinct text a chain position (``link``) and pick its representative row."""
    text = text_or_empty("row.text")
    chain_window = Window.partitionBy("page", "key").orderBy(
        "body", *_dedup_sort_order()
    )
    link_window = Window.partitionBy("page", "key", "link")
    derived_cols = {
        "doc_id": F.col("row.doc_id").cast("long"),
        "n_chars": F.length(text),
        "text_hash": F.xxhash64(text),
        "body": _normalized_text(),
    }
    return (
        df.withColumns(derived_cols)
        .withColumn("kept", ~F.lag("body").over(chain_window).eqNullSafe(F.col("body")))
        .withColumn(
            "link",
            F.count_if("kept").over(
                chain_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumns(
            {
                "payload": payload,
                "body": F.when(F.col("kept") & F.col("overflows"), F.col("body")),
            }
        )
        .drop("row")
        .withColumn(
            "keep_id", F.max(F.when(F.col("kept"), F.col("doc_id"))).over(link_window)
        )
        .withColumn("group_size", F.count("*").over(link_window))
    )


def _merge_overflow_pages(overflow_df: DataFrame) -> DataFrame:
    """Deduplicate representatives across a bucket's pages and join the result back to the rows they represent."""
    group_window = Window.partitionBy("key", "body")
    rank_window = group_window.orderBy(*_dedup_sort_order(), "page")
    join_keys = ["page", "key", "link"]
    representatives_df = overflow_df.where("kept").select(
        *join_keys,
        F.first("doc_id").over(rank_window).alias("keep_id"),
        F.sum("group_size").over(group_window).alias("group_size"),
        (F.row_number().over(rank_window) == 1).alias("best"),
    )
    merged_df = skew_join(
        overflow_df.drop("body", "keep_id", "group_size"),
        representatives_df,
        join_keys,
        "left",
    )
    return merged_df.withColumn("kept", F.col("kept") & F.col("best")).drop("best")
