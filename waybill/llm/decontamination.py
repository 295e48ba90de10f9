"""Detect benchmark contamination using Wu-Manber search for word windows (n-grams) from benchmark items.

The benchmark is broadcast, and the documents are scanned once without a shuffle. A benchmark too large
for a single broadcast is sharded by hash, and each additional shard costs one more scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from waybill.llm.documents import document_key, to_keyed_rows, text_or_empty
from waybill.llm.shuffles import stored
from waybill.llm.tasks import Columns, filter_texts, map_texts, share
from waybill.llm.words import split_words
from waybill.llm.wu_manber import WuManberMatcher
from waybill.operators.joins import skew_join

SHARD_BYTES = 8 << 20

_HIT_COLUMNS = ("hit_words", "item_ids")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the words in each document that are covered by a window of consecutive words from a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. A word is a run of ASCII alphanumeric or non-ASCII
    characters, with A-Z lowercased. An item shorter than ``window_words`` forms a single window; items
    and documents that are null or have no words produce none. Duplicate item IDs are reported once.
    Items with a null ID still match but are omitted from ``item_ids``. Each row of ``docs`` is searched
    independently.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions) and ``item_ids`` (sorted strings).
    """
    first_index, extra_hits_df = _build_benchmark_shards(
        docs, benchmark, window_words, shard_bytes
    )
    hits_df = _search(docs, first_index)
    if extra_hits_df is not None:
        merged_cols = {
            name: F.array_union(name, F.coalesce(f"further_{name}", F.array()))
            for name in _HIT_COLUMNS
        }
        hits_df = skew_join(hits_df, extra_hits_df, "document", "left").withColumns(
            merged_cols
        )
    return hits_df.select(
        "document.doc_id",
        "n_words",
        *(F.sort_array(name).alias(name) for name in _HIT_COLUMNS),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no matches."""
    first_index, extra_hits_df = _build_benchmark_shards(
        docs, benchmark, window_words, shard_bytes
    )
    clean_df = filter_texts(docs, lambda texts: first_index.value.is_clean(texts))
    return (
        clean_df
        if extra_hits_df is None
        else skew_join(
            to_keyed_rows(clean_df), extra_hits_df, "document", "anti"
        ).select("row.*")
    )


def _build_benchmark_shards(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shard_bytes: int
) -> tuple[Broadcast[WindowIndex], DataFrame | None]:
    """Return the first shard's broadcast index and the other shards' hits per ``document`` (None if unsharded)."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 16
    num_shards = max(
        math.ceil((items_df.agg(F.sum(item_bytes)).first()[0] or 0) / shard_bytes), 1
    )

    def broadcast_shard_index(shard: int) -> Broadcast[WindowIndex]:
        table = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
        ).toArrow()
        return share(
            docs.sparkSession,
            WindowIndex(*(col.combine_chunks() for col in table.columns), window_words),
        )

    hit_dfs = []
    for index in map(broadcast_shard_index, range(1, num_shards)):
        hit_dfs.append(stored(_search(docs, index).where("size(hit_words) > 0")))
        index.destroy()
    if not hit_dfs:
        return broadcast_shard_index(0), None
    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(f"further_{name}") for name in _HIT_COLUMNS
    )
    return broadcast_shard_index(0), reduce(DataFrame.union, hit_dfs).groupBy(
        "document"
    ).agg(*agg_exprs)


def _search(docs: DataFrame, index: Broadcast[WindowIndex]) -> DataFrame:
    keyed_df = docs.select(document_key(), text_or_empty().alias("text"))
    schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return map_texts(keyed_df, lambda texts: index.value.hits(texts), schema)


class WindowIndex:
    """Index of the distinct word windows in a set of benchmark items.

    Uses one matcher per window length so that short items don't limit the shift distance for longer windows.
    """

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        words = split_words(texts, _SEPARATORS)
        word_dict = words.spellings().dictionary_encode()
        item_dict = item_ids.dictionary_encode()
        self._vocabulary = word_dict.dictionary
        self._item_ids = item_dict.dictionary
        word_ids = word_dict.indices.to_numpy().view(np.uint32)
        item_codes = item_dict.indices.fill_null(-1).to_numpy()
        word_counts = np.diff(words.bounds)
        window_lengths = np.minimum(word_counts, window_words)
        self._matchers: list[tuple[int, WuManberMatcher]] = []
        pair_chunks = [np.zeros(0, np.int64)]
        num_windows = 0
        for length in np.unique(window_lengths[window_lengths > 0]).tolist():
            rows = np.flatnonzero(window_lengths == length)
            counts = word_counts[rows] - length + 1
            starts = concat_ranges(words.bounds[rows], counts)
            source_items = np.repeat(item_codes[rows], counts)
            windows = (
                sliding_window_view(word_ids, length)[starts]
                .view(f"V{4 * length}")
                .ravel()
            )
            _, first_idx, window_ids = np.unique(
                windows, return_index=True, return_inverse=True
            )
            self._matchers.append(
                (
                    num_windows,
                    WuManberMatcher(
                        word_ids, starts[first_idx].astype(np.int32), length
                    ),
                )
            )
            pair_chunks.append(
                np.unique(
                    ((window_ids + num_windows) << 32 | source_items)[source_items >= 0]
                )
            )
            num_windows += len(first_idx)
        window_item_pairs = np.concatenate(pair_chunks)
        self._sources = window_item_pairs.astype(np.int32)
        self._source_bounds = np.searchsorted(
            window_item_pairs >> 32, np.arange(num_windows + 1)
        )

    def is_clean(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts that contain no benchmark window."""
        word_ids, offsets = self._symbols(texts)
        clean_mask = np.ones(len(texts), bool)
        for rows, *_ in self._occurrences(word_ids, offsets):
            clean_mask[rows] = False
        return clean_mask

    def hits(self, texts: pa.Array) -> Columns:
        """Return each text's word count, matched word positions and matching benchmark item IDs."""
        word_ids, offsets = self._symbols(texts)
        is_hit = np.zeros(len(word_ids), bool)
        match_chunks = [np.zeros(0, np.int64)]
        for rows, window_ids, starts, length in self._occurrences(word_ids, offsets):
            for i in range(length):
                is_hit[starts + i] = True
            match_chunks.append(rows << 32 | window_ids)
        hit_positions = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hit_positions, offsets)
        hit_positions -= offsets[offsets_to_row_indices(hit_offsets)]
        matches = np.unique(np.concatenate(match_chunks))
        match_offsets = np.searchsorted(matches >> 32, np.arange(len(offsets)))
        items = [
            self._items_of(matches[start:end] & 0xFFFFFFFF)
            for start, end in pairwise(match_offsets)
        ]
        item_ids = to_list_array(
            self._item_ids.take(np.concatenate(items)),
            lengths_to_offsets(list(map(len, items))),
        )
        return np.diff(offsets), to_list_array(hit_positions, hit_offsets), item_ids

    def _symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, _SEPARATORS)
        word_ids = pc.index_in(words.spellings(), self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        return word_ids.to_numpy().view(np.uint32), words.bounds

    def _occurrences(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ``(rows, window_ids, starts, length)`` per window length, excluding matches that span texts."""
        for first_window_id, matcher in self._matchers:
            starts, pattern_ids = matcher.search(word_ids)
            rows = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + matcher.length <= offsets[rows + 1]
            yield rows[in_bounds], pattern_ids[in_bounds] + first_window_id, starts[
                in_bounds
            ], matcher.length

    def _items_of(self, window_ids: np.ndarray) -> np.ndarray:
        if not len(window_ids):
            return self._sources[:0]
        starts = self._source_bounds[window_ids]
        return np.unique(
            self._sources[
                concat_ranges(starts, self._source_bounds[window_ids + 1] - starts)
            ]
        )
