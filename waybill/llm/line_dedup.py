"""Deduplicate runs of lines across the corpus, using only built-in DataFrame functions.

Each sliding window of lines is hashed, and a single aggregation finds the first occurrence of each hash.
Only these first occurrences are joined back to the documents; all other windows are duplicates. This
avoids skew: even a window shared by a third of all documents is reduced to one row per task before
the shuffle, and is never used as a join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.documents import document_key, text_or_empty
from waybill.operators.joins import skew_join

_TRIM_CHARS = " \t\x0b\x0c\r"


def remove_repeated_lines(docs_df: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove lines covered by a window that occurs earlier, ordered by ``doc_id`` and then line number.

    Lines are split on ``\\n`` and compared by 128-bit hash, ignoring surrounding whitespace. Windows skip
    blank lines, which are removed only if the lines on both sides are removed. Texts shorter than one
    window are unchanged. Null IDs sort last, and different texts with the same ID are ordered by hash.
    Rows with identical ID and text count as one document, and each receives the same result.

    Returns ``doc_id``, the remaining ``text`` (empty for null), ``n_lines`` before removal,
    ``n_removed`` and ``removed``: the merged line ranges, zero-based with an exclusive ``end``.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    texts_df = docs_df.select(document_key(), text_or_empty().alias("text"))
    lines = (
        F.when(F.col("text") != "", F.split("text", "\n"))
        .otherwise(F.array())
        .alias("lines")
    )
    first_occurrences_df = _first_occurrence_windows(
        texts_df.select("document", lines), window_lines
    )
    line_numbers = F.transform(
        "lines", lambda line, i: F.when(_trim_line(line) != "", i)
    )
    return (
        skew_join(texts_df, first_occurrences_df, "document", "left")
        .select("document.doc_id", "firsts", lines)
        .withColumn("filled", F.array_compact(line_numbers))
        .withColumn(
            "later", _duplicate_windows(F.col("filled"), F.col("firsts"), window_lines)
        )
        .withColumn(
            "removed", _covered_ranges(F.col("later"), F.col("filled"), window_lines)
        )
        .withColumn("kept", _lines_outside_ranges(F.col("lines"), F.col("removed")))
        .select(
            "doc_id",
            F.array_join("kept", "\n").alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_removed"),
            "removed",
        )
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _window_count(nonblank_lines: Column, window_lines: int) -> Column:
    return F.greatest(F.size(nonblank_lines) - (window_lines - 1), F.lit(0))


def _first_occurrence_windows(docs_df: DataFrame, window_lines: int) -> DataFrame:
    """Return ``firsts`` for each ``document``: the positions of its windows that have no earlier occurrence."""
    nonblank_lines = F.array_remove(F.transform("lines", _trim_line), "").alias(
        "filled"
    )
    n_windows = _window_count(F.col("filled"), window_lines)
    field_names = [f"line_{shift}" for shift in range(window_lines)]
    windows = F.arrays_zip(
        *(
            F.slice("filled", shift + 1, n_windows).alias(name)
            for shift, name in enumerate(field_names)
        )
    )
    hashes = [
        F.xxhash64(F.lit(seed), *(f"window.{name}" for name in field_names))
        for seed in range(2)
    ]
    return (
        docs_df.select("document", nonblank_lines)
        .select("document", F.posexplode(windows).alias("place", "window"))
        .groupBy(*hashes)
        .agg(F.min(F.struct("document", "place")).alias("first"))
        .groupBy("first.document")
        .agg(F.collect_list("first.place").alias("firsts"))
    )


def _duplicate_windows(
    nonblank_indices: Column, first_positions: Column, window_lines: int
) -> Column:
    positions = F.slice(
        F.sequence(F.lit(0), F.size(nonblank_indices)),
        1,
        _window_count(nonblank_indices, window_lines),
    )
    return F.array_except(positions, F.coalesce(first_positions, F.array()))


def _covered_ranges(
    duplicate_positions: Column, nonblank_indices: Column, window_lines: int
) -> Column:
    """Merge overlapping or adjacent windows, and map their positions among non-blank lines to line numbers."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right - left > window_lines, F.lit(True))

    def to_line_range(first: Column, last: Column) -> Column:
        return F.struct(
            F.get(nonblank_indices, first).alias("start"),
            (F.get(nonblank_indices, last + window_lines - 1) + 1).alias("end"),
        )

    run_starts = F.filter(
        duplicate_positions,
        lambda pos, i: has_gap(F.get(duplicate_positions, i - 1), pos),
    )
    run_ends = F.filter(
        duplicate_positions,
        lambda pos, i: has_gap(pos, F.get(duplicate_positions, i + 1)),
    )
    return F.zip_with(run_starts, run_ends, to_line_range)


def _lines_outside_ranges(lines: Column, removed_ranges: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), removed_ranges["end"])
    ends = F.concat(removed_ranges["start"], F.array(F.size(lines)))
    return F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
    )
