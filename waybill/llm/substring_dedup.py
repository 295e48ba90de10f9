"""Cross-document exact substring deduplication using a distributed suffix array.

1. Each task splits its texts into suffix runs (see :mod:`waybill.llm.suffix_runs`) and sorts them.
   This resolves local duplicates, so a task shuffles each substring about once regardless of its frequency.
2. Unresolved runs are shuffled by anchor into buckets of bounded size. Each bucket sorts its
   suffixes and reports those that match a suffix from a document with a smaller id.
3. The match reports are serialized and shuffled to their document's partition (the ``home`` column),
   and the bytes they cover are removed.

Hashes are only used for partitioning; suffix equality is checked on the actual bytes. A match report
is a (first suffix, suffix count, distance) triple. A distance of 0 means the suffixes occur in an
earlier document. Any other distance is a back-reference to matching suffixes in the same document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    extend_hashes,
    from_binary_array,
    pack_columns,
    run_offsets,
    run_start_mask,
    hashes_to_buckets,
    unpack_columns,
)
from waybill.llm.documents import document_key, build_document_key, select_id_and_text
from waybill.llm.shuffles import repartition_evenly, stored
from waybill.llm.suffix_runs import (
    ANCHOR_BYTES,
    AnchorOrder,
    SuffixRuns,
    anchor_hashes,
    bucket_hashes,
    concat_with_padding,
    extract_run_bytes,
    iter_sorted_suffixes,
)
from waybill.llm.tasks import Columns, map_batches, map_groups, share, chunk_batches
from waybill.operators.joins import skew_join
from waybill.session import get_parallelism

_SAMPLE_STRIDE = 1021
# Caps the broadcast size. The choice of frequent strings only affects bucket balance.
_MAX_FREQUENT_STRINGS = 1_000_000
_UNREPORTED = -1

_SHUFFLE_PAYLOAD_SCHEMA = (
    "bucket int, owners binary, runs binary, texts binary, reports binary"
)
_DOCUMENT_REPORTS_SCHEMA = "doc_id long, text_hash long, reports binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = 8 << 20,
    batch_bytes: int = 6 << 20,
    waves: int = 2,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Matching uses the original UTF-8 bytes and never crosses document boundaries. Rows with equal ids
    don't affect each other. Rows with a null id are excluded from matching on both sides. Texts shorter
    than ``min_bytes`` are unchanged, and null texts are treated as empty.

    Each task processes ``batch_bytes`` of text at a time, and each bucket sorts the suffixes of about
    ``bucket_bytes``. ``waves`` is the number of passes; each pass reads all texts but needs only its
    share of the shuffle space. These three settings don't affect the result.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal byte ranges, zero-based with an exclusive ``end``)
    and ``kept`` (the remaining bytes, as binary because a range may split a multibyte character).
    """
    if not ANCHOR_BYTES <= min_bytes <= 4096 or waves < 1:
        raise ValueError(
            f"Strings have {ANCHOR_BYTES} to 4096 bytes, and there is at least one wave"
        )
    spark = docs.sparkSession
    texts_df = select_id_and_text(docs)
    total_bytes, anchor_order = _estimate_size_and_skew(texts_df, bucket_bytes)
    buckets_per_pass = math.ceil(
        max(total_bytes / bucket_bytes, get_parallelism(spark)) / waves
    )
    layout = _Layout(
        share(spark, anchor_order), min_bytes, batch_bytes, buckets_per_pass, waves
    )
    # Sort so that a retried task builds the same batches and emits the same shuffle payloads.
    keyed_df = texts_df.where("doc_id IS NOT NULL").withColumn(
        "text_hash", F.xxhash64("text")
    )
    keyed_df = keyed_df.sortWithinPartitions("doc_id", "text_hash")
    reports_df = reduce(
        DataFrame.union,
        (
            _compute_pass_reports(keyed_df, layout, pass_index)
            for pass_index in range(waves)
        ),
    )
    doc_reports_df = map_groups(
        repartition_evenly(reports_df, "home", buckets_per_pass),
        ["home"],
        _group_reports_by_document,
        _DOCUMENT_REPORTS_SCHEMA,
    )
    doc_reports_df = doc_reports_df.select(
        build_document_key(F.col("doc_id"), F.col("text_hash")), "reports"
    )
    joined_df = skew_join(
        texts_df.select("*", document_key()), doc_reports_df, "document", "left"
    ).drop("document")
    return map_batches(
        joined_df, partial(_remove_duplicate_spans, min_bytes), _RESULT_SCHEMA
    )


class _Layout(NamedTuple):
    anchor_order: Broadcast[AnchorOrder]
    depth: int
    batch_bytes: int
    buckets_per_wave: int
    waves: int


class _Segment(NamedTuple):
    doc_id: int
    text_hash: int
    offset: int
    text: bytes


def _estimate_size_and_skew(
    texts_df: DataFrame, bucket_bytes: int
) -> tuple[int, AnchorOrder]:
    """Sample substrings at a fixed stride to estimate total text size and find anchors that would skew buckets."""

    def sample_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_batches(batches):
            data, _ = from_binary_array(chunk["text"])
            if len(data) >= ANCHOR_BYTES:
                yield [
                    anchor_hashes(
                        data, np.arange(0, len(data) - ANCHOR_BYTES + 1, _SAMPLE_STRIDE)
                    ).view(np.int64)
                ]

    counts_df = stored(
        map_batches(texts_df.select("text"), sample_hashes, "hash long")
        .groupBy("hash")
        .count()
    )
    total_bytes = (counts_df.agg(F.sum("count")).first()[0] or 0) * _SAMPLE_STRIDE
    # Each occurrence of an anchor adds a few dozen suffixes to its bucket.
    skew_threshold = (
        min(bucket_bytes, total_bytes / get_parallelism(texts_df.sparkSession))
        / 100
        / _SAMPLE_STRIDE
    )
    frequent_df = counts_df.where(F.col("count") >= max(skew_threshold, 4)).orderBy(
        F.desc("count"), "hash"
    )
    hashes = frequent_df.limit(_MAX_FREQUENT_STRINGS).toArrow()["hash"].to_numpy()
    return total_bytes, AnchorOrder(hashes.view(np.uint64))


def _compute_pass_reports(
    keyed_df: DataFrame, layout: _Layout, pass_index: int
) -> DataFrame:
    def emit_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for segments in _batch_segments(
            _segments(batches, layout.depth, layout.batch_bytes), layout.batch_bytes
        ):
            if payloads := list(_build_shuffle_payloads(segments, layout, pass_index)):
                yield list(zip(*payloads))

    payloads_df = repartition_evenly(
        map_batches(keyed_df, emit_payloads, _SHUFFLE_PAYLOAD_SCHEMA),
        "bucket",
        layout.buckets_per_wave,
    )
    sort_bucket = partial(_sort_bucket, layout.depth, layout.buckets_per_wave)
    return stored(
        map_groups(payloads_df, ["bucket"], sort_bucket, "home int, reports binary")
    )


def _segments(
    batches: Iterable[pa.RecordBatch], depth: int, batch_bytes: int
) -> Iterator[_Segment]:
    """Split each distinct row's text into overlapping segments so that every suffix belongs to exactly one."""
    previous_key = None
    for chunk in chunk_batches(batches):
        keys = zip(chunk["doc_id"].to_pylist(), chunk["text_hash"].to_pylist())
        for key, text in zip(keys, chunk["text"].cast(pa.large_binary()).to_pylist()):
            if key != previous_key:
                for offset in range(0, len(text) - depth + 1, batch_bytes):
                    yield _Segment(
                        *key, offset, text[offset : offset + batch_bytes + depth - 1]
                    )
            previous_key = key


def _batch_segments(
    segments: Iterable[_Segment], batch_bytes: int
) -> Iterator[list[_Segment]]:
    batch, size = [], 0
    for segment in segments:
        if batch and size + len(segment.text) > batch_bytes:
            yield batch
            batch, size = [], 0
        batch.append(segment)
        size += len(segment.text)
    if batch:
        yield batch


def _build_shuffle_payloads(
    segments: list[_Segment], layout: _Layout, pass_index: int
) -> Iterator[tuple]:
    """Yield this pass's per-bucket payloads, each with unresolved runs and a share of the local match reports."""
    *keys, texts = zip(*segments)
    doc_ids, text_hashes, offsets = np.array(keys, np.int64)
    data = concat_with_padding(texts, layout.depth)
    bounds = lengths_to_offsets(list(map(len, texts)))
    offset_shifts = offsets - bounds[:-1]

    runs = layout.anchor_order.value.cut(data, bounds, layout.depth)
    buckets, pass_indices = divmod(
        hashes_to_buckets(
            bucket_hashes(data, runs), layout.buckets_per_wave * layout.waves
        ),
        layout.waves,
    )
    selected_indices = np.flatnonzero(pass_indices == pass_index)
    runs = runs.take(selected_indices)
    buckets = buckets[selected_indices]
    segment_ids = np.searchsorted(bounds, runs.starts, "right") - 1
    distances, unresolved_counts = _resolve_local_matches(
        data, runs, doc_ids[segment_ids], segment_ids, layout.depth
    )

    starts, counts, distances = _run_length_encode_reports(distances)
    report_segment_ids = np.searchsorted(bounds, starts, "right") - 1
    # Buckets only forward these reports, so any bucket assignment works.
    report_buckets = _assign_document_partitions(
        doc_ids, text_hashes, layout.buckets_per_wave
    )
    reports_by_bucket = _group_by_bucket(
        report_buckets[report_segment_ids],
        np.stack(
            [
                report_segment_ids,
                starts + offset_shifts[report_segment_ids],
                counts,
                distances,
            ]
        ),
    )

    unresolved_indices = np.flatnonzero(unresolved_counts)
    unresolved_indices = unresolved_indices[
        np.argsort(buckets[unresolved_indices], kind="stable")
    ]
    runs = runs.take(unresolved_indices)
    segment_ids = segment_ids[unresolved_indices]
    text, text_offsets = extract_run_bytes(data, runs, layout.depth)
    columns = [
        segment_ids,
        runs.starts + offset_shifts[segment_ids],
        runs.counts,
        runs.leads,
        text_offsets[:-1],
        text_offsets[1:],
    ]
    runs_by_bucket = _group_by_bucket(buckets[unresolved_indices], np.stack(columns))

    empty_columns = np.zeros((len(columns), 0), np.int64)
    for bucket in sorted(runs_by_bucket.keys() | reports_by_bucket.keys()):
        bucket_runs = runs_by_bucket.get(bucket, empty_columns)
        bucket_reports = reports_by_bucket.get(bucket, empty_columns[:4])
        row_indices = np.append(bucket_runs[0], bucket_reports[0])
        bounds = run_offsets(run_start_mask(row_indices))
        row_indices = row_indices[bounds[:-1]]
        packed_keys = pack_columns(
            np.diff(doc_ids[row_indices], prepend=0),
            text_hashes[row_indices],
            np.diff(bounds),
        )
        bucket_text = (
            text[bucket_runs[4, 0] : bucket_runs[5, -1]] if bucket_runs.size else b""
        )
        yield bucket, packed_keys, pack_columns(*bucket_runs[1:4]), zstandard.compress(
            bucket_text, 1
        ), pack_columns(*bucket_reports[1:])


def _assign_document_partitions(
    doc_ids: np.ndarray, text_hashes: np.ndarray, homes: int
) -> np.ndarray:
    return hashes_to_buckets(
        extend_hashes(doc_ids.view(np.uint64), text_hashes.view(np.uint64)), homes
    )


def _group_by_bucket(buckets: np.ndarray, columns: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(buckets, kind="stable")
    buckets, columns = buckets[order], columns.take(order, axis=1)
    return {
        int(buckets[start]): columns[:, start:end]
        for start, end in pairwise(run_offsets(run_start_mask(buckets)))
    }


def _in_later_document(doc_ids: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    return (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )


def _resolve_local_matches(
    data: np.ndarray,
    runs: SuffixRuns,
    doc_ids: np.ndarray,
    segment_ids: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the match distance for the suffix at each byte and the number of unresolved suffixes per run."""
    distances = np.full(len(data), _UNREPORTED, np.int32)
    unresolved_counts = runs.counts.copy()
    for positions, run_ids, is_group_start in iter_sorted_suffixes(data, runs, depth):
        is_repeat = ~is_group_start & ~run_start_mask(segment_ids[run_ids])
        has_earlier_match = _in_later_document(doc_ids[run_ids], is_group_start)
        repeat_indices = np.flatnonzero(is_repeat)
        distances[positions[repeat_indices]] = (
            positions[repeat_indices] - positions[repeat_indices - 1]
        )
        distances[positions[has_earlier_match]] = 0
        np.subtract.at(unresolved_counts, run_ids[is_repeat | has_earlier_match], 1)
    return distances, unresolved_counts


def _run_length_encode_reports(
    distances: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets = run_offsets(run_start_mask(distances))
    match_indices = np.flatnonzero(distances[offsets[:-1]] != _UNREPORTED)
    return (
        offsets[match_indices],
        np.diff(offsets)[match_indices],
        distances[offsets[match_indices]].astype(np.int64),
    )


def _sort_bucket(depth: int, homes: int, parcels: pa.Table) -> Columns:
    """Sort one bucket's suffixes and return its new and forwarded reports, serialized per document partition."""
    all_runs, all_reports = [], []
    for packed_keys, runs, reports in zip(
        *(parcels[name].to_pylist() for name in ("owners", "runs", "reports"))
    ):
        doc_id_deltas, text_hashes, repeat_counts = unpack_columns(packed_keys, 3)
        keys = np.repeat([np.cumsum(doc_id_deltas), text_hashes], repeat_counts, axis=1)
        runs = unpack_columns(runs, 3)
        all_runs.append(np.vstack([keys[:, : runs.shape[1]], runs]))
        all_reports.append(
            np.vstack([keys[:, runs.shape[1] :], unpack_columns(reports, 3)])
        )
    doc_ids, text_hashes, offsets, counts, anchor_offsets = np.hstack(all_runs)
    data = concat_with_padding(
        [zstandard.decompress(texts.as_buffer()) for texts in parcels["texts"]], depth
    )
    runs = SuffixRuns(
        lengths_to_offsets(counts + depth - 1)[:-1], counts, anchor_offsets
    )

    distances = np.full(len(data), _UNREPORTED, np.int8)
    for positions, run_ids, is_group_start in iter_sorted_suffixes(data, runs, depth):
        distances[positions[_in_later_document(doc_ids[run_ids], is_group_start)]] = 0
    starts, counts, distances = _run_length_encode_reports(distances)
    run_ids = np.searchsorted(runs.starts, starts, "right") - 1
    new_reports = (
        doc_ids[run_ids],
        text_hashes[run_ids],
        starts + (offsets - runs.starts)[run_ids],
        counts,
        distances,
    )

    reports = _sort_and_deduplicate_reports([np.stack(new_reports), *all_reports])
    reports_by_partition = _group_by_bucket(
        _assign_document_partitions(*reports[:2], homes), reports
    )
    return list(reports_by_partition), [
        pack_columns(*columns) for columns in reports_by_partition.values()
    ]


def _sort_and_deduplicate_reports(report_batches: list[np.ndarray]) -> np.ndarray:
    """Sort reports (one per column) by document id, text hash and position, and drop adjacent duplicates."""
    reports = np.hstack(report_batches)
    reports = reports.take(np.lexsort(reports[2::-1]), axis=1)
    return reports.take(np.flatnonzero(run_start_mask(*reports)), axis=1)


def _group_reports_by_document(packs: pa.Table) -> Columns:
    reports = _sort_and_deduplicate_reports(
        [unpack_columns(packed, 5) for packed in packs["reports"].to_pylist()]
    )
    offsets = run_offsets(run_start_mask(*reports[:2]))
    return *reports[:2, offsets[:-1]], to_binary_array(
        reports[2:].T.astype("<i4").ravel(), 3 * offsets
    )


def _remove_duplicate_spans(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in chunk_batches(batches):
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        reports, offsets = from_binary_array(chunk["reports"], "<i4")
        span_bounds = [
            _duplicate_span_bounds(reports[start:end].reshape(-1, 3), depth)
            for start, end in pairwise(offsets)
        ]
        starts, ends = np.concatenate(span_bounds).reshape(-1, 2).T
        ranges = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        removed_ranges = to_list_array(
            ranges,
            lengths_to_offsets([len(doc_bounds) // 2 for doc_bounds in span_bounds]),
        )
        yield chunk["doc_id"], list(map(len, texts)), removed_ranges, list(
            map(_remove_byte_ranges, texts, span_bounds)
        )


def _duplicate_span_bounds(reports: np.ndarray, depth: int) -> np.ndarray:
    """Return alternating start and end offsets of the maximal duplicate spans in one document."""
    starts, counts, _ = reports[reports[:, 2] == 0].T
    if not len(starts):
        return np.zeros(0, np.int64)
    size = (reports[:, 0] + reports[:, 1]).max() + 1
    is_duplicate = (
        np.cumsum(
            np.bincount(starts, minlength=size)
            - np.bincount(starts + counts, minlength=size)
        )
        > 0
    )
    for start, count, distance in sorted(reports[reports[:, 2] > 0].tolist()):
        source_mask = is_duplicate[start - distance : start][:count]
        is_duplicate[start : start + count] |= (
            source_mask if count <= distance else np.resize(source_mask, count)
        )
    positions = np.flatnonzero(is_duplicate)
    gaps = np.flatnonzero(np.diff(positions) > depth)
    return np.sort(
        np.concatenate(
            [
                positions[:1],
                positions[gaps] + depth,
                positions[gaps + 1],
                positions[-1:] + depth,
            ]
        )
    )


def _remove_byte_ranges(text: bytes, edges: np.ndarray) -> bytes:
    offsets = [0, *edges.tolist(), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
