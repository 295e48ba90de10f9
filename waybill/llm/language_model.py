"""Score texts with an n-gram language model backed by a log-frequency Bloom filter.

Texts are split on ASCII whitespace, with A-Z lowercased, and terminated by an end token that also
serves as the context for the first word. Tokens are identified by 64-bit hashes. Unigram counts are
exact. Higher-order counts are discounted by one, so a text gains nothing from being in the training
set and the many singleton n-grams need no storage.

Each Python worker keeps its own copy of a broadcast, so only small models are broadcast. For larger models,
each bundle (batch of texts) shuffles its distinct keys to tasks that each hold one model shard. Both
strategies produce the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    lengths_to_offsets,
    extend_hashes,
    pack_columns,
    concat_ranges,
    row_sums,
    run_offsets,
    run_start_mask,
    hashes_to_buckets,
    unpack_columns,
)
from waybill.llm.count_filter import NgramCounts, build_filter_cells
from waybill.llm.documents import select_id_and_text, text_or_empty
from waybill.llm.shuffles import repartition_evenly, repartition_by_hash, stored
from waybill.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_texts,
    share,
    chunk_batches,
)
from waybill.llm.words import split_words
from waybill.session import session_settings

_END_TOKEN = 0
_BATCH_BYTES = 3 << 20
_SHARD_BYTES = 16 << 20
_BUNDLES_PER_TASK = 8
# A text's keys are larger than the text itself, so score in passes and keep only one pass's keys on disk at a time.
_NUM_PASSES = 4
# Arrow batches use off-heap memory, with one copy in the JVM and one in Python.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
# A context with this count gets half the interpolation weight of a very frequent one.
_HALF_WEIGHT_COUNT = 2
_ARRAY_COLUMNS = ("cells", "words", "word_counts")
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


class Smoothing(NamedTuple):
    """Smoothing parameters: the n-gram order, the maximum interpolation weight, and training token counts."""

    order: int
    weight: float
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class LanguageModel:
    """A table of ``cells``, ``words`` and ``word_counts`` per ``segment``, with size and smoothing metadata."""

    table: DataFrame
    segments: int
    cells: int
    smoothing: Smoothing

    @property
    def size_bytes(self) -> int:
        """The in-memory size of the full model, in bytes."""
        return 8 * (self.cells + 2 * self.smoothing.distinct_tokens)


def train_language_model(
    docs_df: DataFrame,
    order: int = 3,
    weight: float = 0.3,
    segment_bytes: int = 6 << 20,
) -> LanguageModel:
    """Train a model by counting all n-grams, with one segment per ``segment_bytes`` of input text.

    Only ``text`` is read. A null or empty text contributes an end token, and duplicate rows are all counted.
    Empty input produces an empty model that assigns probability 1 to every text.
    """
    if order < 1 or not 0 <= weight < 1:
        raise ValueError("The order is at least 1, and the weight lies in [0, 1)")
    texts_df = docs_df.select(text_or_empty().alias("text"))
    segments = math.ceil(
        (texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1)
        / segment_bytes
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunk_batches(batches, _BATCH_BYTES):
            for is_word, keys in zip(
                (True, False), _TokenBatch(chunk["text"], order).keys()
            ):
                keys, counts = np.unique(keys, return_counts=True)
                segment_ids, payloads = _pack_by_partition(
                    hashes_to_buckets(keys, segments), keys, counts
                )
                yield segment_ids, [is_word] * len(segment_ids), payloads

    schema = "segment int, is_word boolean, packed binary"
    all_segments_df = docs_df.sparkSession.range(segments, numPartitions=1).selectExpr(
        "int(id)", "NULL", "NULL"
    )
    partial_counts_df = repartition_evenly(
        map_batches(texts_df, count_ngrams, schema).union(all_segments_df),
        "segment",
        segments,
    )
    schema = "segment int, cells binary, words binary, word_counts binary, n_cells long, n_words long, n_tokens long"
    with session_settings(docs_df.sparkSession, _SMALL_BATCH_CONF):
        model_df = stored(
            map_groups(partial_counts_df, ["segment"], _build_segment, schema)
        )
    n_cells, n_words, n_tokens = model_df.agg(
        F.sum("n_cells"), F.sum("n_words"), F.sum("n_tokens")
    ).first()
    return LanguageModel(
        model_df, segments, n_cells, Smoothing(order, weight, n_tokens, n_words)
    )


def score_texts(
    docs_df: DataFrame, model: LanguageModel, most_broadcast_bytes: int = 10 << 20
) -> DataFrame:
    """Score each row independently, returning ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Scores are log10 probabilities of the whole text; a null or empty text is just the end token.
    ``base_score`` uses unigram counts with add-one smoothing. ``score`` interpolates each higher order
    with a weight that grows with its context count, up to the model's weight.
    """
    texts_df = select_id_and_text(docs_df)
    smoothing = model.smoothing
    if model.size_bytes > most_broadcast_bytes:
        return _score_with_shuffle(texts_df, model)
    broadcast_counts = share(docs_df.sparkSession, _collect_counts(model))

    def score_batch(texts: pa.Array) -> Columns:
        tokens = _TokenBatch(texts, smoothing.order)
        (words, word_indices), (ngrams, ngram_indices) = (
            np.unique(keys, return_inverse=True) for keys in tokens.keys()
        )
        key_counts = (
            broadcast_counts.value.of_words(words)[word_indices],
            broadcast_counts.value.of_ngrams(ngrams)[ngram_indices],
        )
        return tokens.scores(*key_counts, smoothing)

    return map_texts(texts_df, score_batch, _SCORE_SCHEMA)


class _TokenBatch:
    """The concatenated tokens of a batch of texts."""

    def __init__(self, texts: pa.Array, order: int):
        words = split_words(texts)
        self._words = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)
        self._bounds = words.bounds + np.arange(len(words.bounds))
        positions = concat_ranges(np.zeros(len(texts), np.int64), np.diff(self._bounds))
        self._has_context = [
            positions >= ngram_size - 2 for ngram_size in range(2, order + 1)
        ]

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the unigram keys, and the keys of the n-grams ending at each token, grouped by n-gram order."""
        keys, ngrams = self._words, [self._words[:0]]
        for has_context in self._has_context:
            keys = extend_hashes(np.roll(keys, 1) + np.uint64(len(ngrams)), self._words)
            ngrams.append(keys[has_context])
        return self._words, np.concatenate(ngrams)

    def scores(
        self, word_counts: np.ndarray, ngram_counts: np.ndarray, smoothing: Smoothing
    ) -> Columns:
        """Compute the score columns from the count of each key returned by :meth:`keys`."""
        unigram_probs = (word_counts + 1) / (
            smoothing.tokens + smoothing.distinct_tokens + 1
        )
        probs, clipped_counts = unigram_probs, np.maximum(word_counts - 1, 0)
        for has_context in self._has_context:
            counts = np.zeros(len(unigram_probs))
            context_counts = np.roll(clipped_counts, 1) * has_context
            counts[has_context], ngram_counts = np.split(
                ngram_counts, [has_context.sum()]
            )
            # An n-gram cannot be more frequent than its prefix or suffix; clipping corrects most Bloom filter errors.
            clipped_counts = np.minimum(
                counts, np.minimum(context_counts, clipped_counts)
            )
            scale = smoothing.weight / (context_counts + _HALF_WEIGHT_COUNT)
            probs = scale * clipped_counts + (1 - scale * context_counts) * probs
        sums = (
            row_sums(values, self._bounds)
            for values in (word_counts > 0, np.log10(unigram_probs), np.log10(probs))
        )
        return np.diff(self._bounds), *sums


def _pack_by_partition(
    partition_ids: np.ndarray, keys: np.ndarray, *values: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Return the distinct partition IDs and one payload for each, holding its delta-encoded keys and their values.

    ``keys`` must be sorted.
    """
    offsets = run_offsets(run_start_mask(partition_ids))
    deltas = np.diff(keys, prepend=keys[:1])
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    payloads = [
        pack_columns(*(column[start:end] for column in (deltas, *values)))
        for start, end in pairwise(offsets)
    ]
    return partition_ids[offsets[:-1]], payloads


def _unpack_payloads(
    parcels: Iterable[bytes], columns: int = 2
) -> tuple[np.ndarray, ...]:
    unpacked = [unpack_columns(payload, columns) for payload in parcels]
    for deltas, *_ in unpacked:
        np.cumsum(deltas, out=deltas)
    keys, *values = np.hstack([np.zeros((columns, 0), np.int64), *unpacked])
    return keys.view(np.uint64), *values


def _build_segment(parcels: pa.Table) -> Columns:
    def aggregate_counts(is_word: bool) -> tuple[np.ndarray, np.ndarray]:
        word_flags = parcels["is_word"].to_pylist()
        keys, counts = _unpack_payloads(
            payload.as_py()
            for payload, flag in zip(parcels["packed"], word_flags)
            if flag is is_word
        )
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        counts = counts[sort_indices]
        offsets = run_offsets(run_start_mask(keys))
        return keys[offsets[:-1]], np.diff(lengths_to_offsets(counts)[offsets])

    (words, word_counts), (ngrams, counts) = aggregate_counts(True), aggregate_counts(
        False
    )
    cells = build_filter_cells(ngrams[counts > 1], counts[counts > 1] - 1)
    sizes = len(cells), len(words), int(word_counts.sum())
    row = (
        parcels["segment"][0].as_py(),
        cells.tobytes(),
        words.tobytes(),
        word_counts.tobytes(),
        *sizes,
    )
    return [[value] for value in row]


def _collect_counts(model: LanguageModel) -> NgramCounts:
    """Collect the segments into preallocated arrays on the driver, one partition at a time."""
    sizes = np.array(
        sorted(model.table.select("segment", "n_cells", "n_words").collect())
    )
    cell_offsets = lengths_to_offsets(sizes[:, 1])
    word_offsets = lengths_to_offsets(sizes[:, 2])
    offsets_by_column = {
        "cells": cell_offsets,
        "words": word_offsets,
        "word_counts": word_offsets,
    }
    arrays = {
        name: np.empty(offsets[-1], np.uint64)
        for name, offsets in offsets_by_column.items()
    }
    for row in model.table.toLocalIterator(prefetchPartitions=True):
        for name, offsets in offsets_by_column.items():
            arrays[name][offsets[row.segment] : offsets[row.segment + 1]] = (
                np.frombuffer(row[name], np.uint64)
            )
    return NgramCounts(
        model.segments, first_segment=0, cell_bounds=cell_offsets, **arrays
    )


def _score_with_shuffle(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts against a model that is too large to broadcast.

    Texts are tagged with a bundle ID rather than packed into one row: Spark buffers by row count,
    so rows must stay small.
    """

    def assign_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        for chunk_idx, chunk in enumerate(chunk_batches(batches, _BATCH_BYTES)):
            labels = (partition_id << 32) + chunk_idx, (
                partition_id + chunk_idx
            ) % _NUM_PASSES
            yield *chunk.columns, *(np.full(len(chunk), label) for label in labels)

    with session_settings(rows.sparkSession, _SMALL_BATCH_CONF):
        texts_df = stored(
            map_batches(
                rows, assign_bundles, "doc_id long, text string, bundle long, wave int"
            )
        )
        passes = texts_df.groupBy("wave").agg(F.count_distinct("bundle")).collect() or [
            (0, 1)
        ]
        score_dfs = [
            stored(
                _score_pass(texts_df.where(F.col("wave") == pass_id), n_bundles, model)
            )
            for pass_id, n_bundles in passes
        ]
    return reduce(DataFrame.union, score_dfs)


def _score_pass(texts_df: DataFrame, n_bundles: int, model: LanguageModel) -> DataFrame:
    """Score one pass of texts by shuffling their keys to the model shards.

    A shard is a range of consecutive segments. If the texts are much larger than the model, each shard
    is replicated across several tasks.
    """
    segments = model.segments
    order = model.smoothing.order
    segments_per_shard = max(segments * _SHARD_BYTES // model.size_bytes, 1)
    n_shards = math.ceil(segments / segments_per_shard)
    n_tasks = math.ceil(n_bundles / _BUNDLES_PER_TASK)
    n_replicas = math.ceil(n_tasks / n_shards)

    def build_lookup_requests(bundle: pa.Table) -> Columns:
        requests = []
        for is_word, keys in zip(
            (True, False), _TokenBatch(bundle["text"].combine_chunks(), order).keys()
        ):
            keys = np.sort(keys)
            keys = keys[run_start_mask(keys)]
            shard_payloads = zip(
                *_pack_by_partition(
                    hashes_to_buckets(keys, segments) // segments_per_shard, keys
                )
            )
            requests += [
                (bundle["bundle"][0].as_py(), is_word, *shard_payload)
                for shard_payload in shard_payloads
            ]
        return list(zip(*requests))

    schema = "bundle long, is_word boolean, shard int, packed binary"
    requests_df = map_groups(
        repartition_by_hash(texts_df.select("bundle", "text"), ["bundle"], n_tasks),
        ["bundle"],
        build_lookup_requests,
        schema,
    )
    requests_df = requests_df.withColumn(
        "copy", F.pmod(F.xxhash64("bundle"), F.lit(n_replicas))
    )
    replica_expr = f"explode(sequence(0, {n_replicas - 1})) AS copy"
    replicas_df = model.table.selectExpr(
        "segment",
        *_ARRAY_COLUMNS,
        f"int(segment DIV {segments_per_shard}) AS shard",
        replica_expr,
    )
    lookup_df = requests_df.unionByName(replicas_df, allowMissingColumns=True)
    lookup_df = repartition_evenly(
        lookup_df.selectExpr("*", f"int(shard * {n_replicas} + copy) AS task"),
        "task",
        n_shards * n_replicas,
    )
    lookup_df = lookup_df.sortWithinPartitions("task", F.asc_nulls_last("segment"))
    responses_df = map_batches(lookup_df, partial(_lookup_counts, segments), schema)
    texts_and_counts_df = repartition_by_hash(
        texts_df.drop("wave").unionByName(responses_df, allowMissingColumns=True),
        ["bundle"],
        n_tasks,
    )
    return map_groups(
        texts_and_counts_df,
        ["bundle"],
        partial(_score_text_group, model.smoothing),
        f"doc_id long, {_SCORE_SCHEMA}",
    )


def _lookup_counts(
    segments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Stream lookup requests, replacing their keys with counts. A shard's model rows must precede its requests."""
    shard_rows = []
    for batch in batches:
        responses = []
        for row in batch.to_pylist():
            if row["bundle"] is None:
                shard_rows.append(row)
                continue
            if shard_rows:
                counts = _shard_to_counts(shard_rows, segments)
                shard_rows = []
            lookup_fn = counts.of_words if row["is_word"] else counts.of_ngrams
            packed_counts = pack_columns(
                lookup_fn(*_unpack_payloads([row["packed"]], 1))
            )
            responses.append(
                (row["bundle"], row["is_word"], row["shard"], packed_counts)
            )
        if responses:
            yield list(zip(*responses))


def _shard_to_counts(shard_rows: list[dict], segments: int) -> NgramCounts:
    cells, *word_arrays = (
        np.frombuffer(b"".join(row[name] for row in shard_rows), np.uint64)
        for name in _ARRAY_COLUMNS
    )
    cell_offsets = lengths_to_offsets(
        [len(row["cells"]) // cells.itemsize for row in shard_rows]
    )
    return NgramCounts(
        segments, shard_rows[0]["segment"], cells, cell_offsets, *word_arrays
    )


def _score_text_group(smoothing: Smoothing, bundle: pa.Table) -> Columns:
    """Score a bundle from its text rows and lookup responses. Its distinct keys do not depend on row order."""
    texts = bundle.select(["doc_id", "text"]).filter(bundle["text"].is_valid())
    responses = bundle.filter(bundle["text"].is_null()).sort_by(
        [("is_word", "descending"), ("shard", "ascending")]
    )
    counts = np.hstack(
        [unpack_columns(payload, 1) for payload in responses["packed"].to_pylist()]
    )[0].view(np.float64)
    tokens = _TokenBatch(texts["text"].combine_chunks(), smoothing.order)
    (words, word_indices), (_, ngram_indices) = (
        np.unique(keys, return_inverse=True) for keys in tokens.keys()
    )
    key_counts = counts[word_indices], counts[len(words) + ngram_indices]
    return texts["doc_id"].combine_chunks(), *tokens.scores(*key_counts, smoothing)
