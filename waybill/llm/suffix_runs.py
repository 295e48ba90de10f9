"""Split text into suffix runs that can be partitioned and sorted independently.

A suffix's anchor is its minimizer: the 16-byte substring with the smallest hash within its first
``depth`` bytes. Suffixes that match up to that depth have the same anchor at the same offset, so
they can be bucketed by both. Adjacent suffixes usually share an anchor, so each run is shuffled
as one contiguous byte range. At depth 50, this costs about 4 bytes per suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from waybill.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    sliding_uint64_view,
    from_binary_array,
    duplicate_mask,
    mix64,
    run_offsets,
    run_start_mask,
    chunk_row_ranges,
)
from waybill.llm.suffix_sort import deep_shallow_sort

ANCHOR_BYTES = 16

_CHUNK_SIZE = 1 << 16
_RUNS_PER_SORT = 6000


class SuffixRuns(NamedTuple):
    """Runs of ``counts`` consecutive suffixes at ``starts``, with anchors ``leads`` bytes after each start."""

    starts: np.ndarray
    counts: np.ndarray
    leads: np.ndarray

    def take(self, selection: np.ndarray) -> SuffixRuns:
        """Select runs by index array or boolean mask."""
        return SuffixRuns(*(column[selection] for column in self))


def concat_with_padding(parts: list[bytes], depth: int) -> np.ndarray:
    """Concatenate byte strings and append zero padding so that fixed-width reads stay in bounds."""
    return np.frombuffer(b"".join([*parts, bytes(2 * depth)]), np.uint8)


def anchor_hashes(data: np.ndarray, positions: np.ndarray | slice) -> np.ndarray:
    """Hash the 16 bytes at each position. Only the high bits are well mixed."""
    words = sliding_uint64_view(data, "<")
    hashes = words[positions] * GOLDEN_RATIO_64
    hashes ^= hashes >> 32
    hashes += words[8:][positions]
    hashes *= GOLDEN_RATIO_64
    return hashes


def bucket_hashes(data: np.ndarray, runs: SuffixRuns) -> np.ndarray:
    """Return a uniformly distributed hash of each run's anchor."""
    return mix64(anchor_hashes(data, runs.starts + runs.leads))


class AnchorOrder:
    """Ranks 16-byte strings by hash, with the frequent ones last so that they rarely become anchors."""

    def __init__(self, frequent_hashes: np.ndarray):
        self._shift = 64 - (len(frequent_hashes).bit_length() + 5)
        self._is_frequent = np.zeros(1 << (64 - self._shift), np.uint8)
        self._is_frequent[frequent_hashes >> self._shift] = 1

    def cut(self, data: np.ndarray, offsets: np.ndarray, depth: int) -> SuffixRuns:
        """Split each text's suffixes of at least ``depth`` bytes into runs. Every text must be at least that long."""
        anchors = self._anchors(data, offsets[-1] - depth + 1, depth - ANCHOR_BYTES + 1)
        is_boundary = np.append(run_start_mask(anchors), True)
        valid_ends = offsets[1:] - depth + 1
        is_boundary[offsets[:-1]] = is_boundary[valid_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = SuffixRuns(
            boundaries[:-1],
            np.diff(boundaries),
            anchors[boundaries[:-1]] - boundaries[:-1],
        )
        return runs.take(
            runs.starts
            < np.repeat(valid_ends, np.diff(np.searchsorted(runs.starts, offsets)))
        )

    def _anchors(
        self, data: np.ndarray, num_suffixes: int, window_size: int
    ) -> np.ndarray:
        """Find each suffix's anchor position with a sliding-window minimum, computed by doubling.

        Each key packs a frequency flag, 15 hash bits and a position.
        """
        anchors = np.empty(num_suffixes, np.int32)
        positions = np.arange(_CHUNK_SIZE, dtype=np.uint32)
        for start in range(0, num_suffixes, _CHUNK_SIZE - window_size):
            end = min(start + _CHUNK_SIZE - window_size, num_suffixes)
            hashes = anchor_hashes(data, slice(start, end + window_size - 1))
            keys = (
                self._is_frequent.take((hashes >> self._shift).view(np.int64)).astype(
                    np.uint32
                )
                << 31
            )
            keys |= (hashes >> 49).astype(np.uint32) << 16
            keys |= positions[: len(keys)]
            width = 1
            while step := min(width, window_size - width):
                keys = np.minimum(keys[:-step], keys[step:])
                width += step
            anchors[start:end] = (keys & 0xFFFF) + start
        return anchors


def extract_run_bytes(
    data: np.ndarray, runs: SuffixRuns, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes spanned by each run, and their offsets."""
    width = 2 * depth - ANCHOR_BYTES
    windows = sliding_window_view(data, width)[runs.starts].ravel()
    starts = np.arange(len(runs.starts)) * width
    offsets = np.append(
        np.column_stack([starts, starts + runs.counts + depth - 1]), len(windows)
    )
    return from_binary_array(
        to_binary_array(windows, offsets).take(np.arange(0, len(offsets) - 1, 2))
    )


def iter_sorted_suffixes(
    data: np.ndarray, runs: SuffixRuns, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Build the suffix array for runs that share an anchor, in batches of a few thousand runs.

    Yields suffix positions, their run indices, and a mask marking the start of each group of suffixes
    with the same first ``depth`` bytes. Within a group, suffixes are ordered by run.
    """
    index_bits = len(runs.starts).bit_length()
    run_ids = np.arange(len(runs.starts), dtype=np.uint64)
    sorted_keys = np.sort(bucket_hashes(data, runs) << index_bits | run_ids)
    is_new_anchor = run_start_mask(sorted_keys >> index_bits)
    has_shared_anchor = duplicate_mask(is_new_anchor)
    sorted_run_ids = (sorted_keys[has_shared_anchor] & ((1 << index_bits) - 1)).view(
        np.int64
    )
    is_new_anchor = is_new_anchor[has_shared_anchor]
    bounds = run_offsets(is_new_anchor)
    candidate_offsets = np.arange(depth - ANCHOR_BYTES + 1)[:, None]
    for start, end in chunk_row_ranges(bounds, _RUNS_PER_SORT):
        batch_run_ids = sorted_run_ids[bounds[start] : bounds[end]]
        anchor_ids = np.cumsum(is_new_anchor[bounds[start] : bounds[end]])
        starts, counts, anchor_offsets = runs.take(batch_run_ids)
        anchor_distances, local_run_ids = np.nonzero(
            (candidate_offsets <= anchor_offsets)
            & (candidate_offsets > anchor_offsets - counts)
        )
        positions = (starts + anchor_offsets)[local_run_ids] - anchor_distances
        order, is_group_start = deep_shallow_sort(
            data,
            positions,
            run_start_mask(anchor_distances, anchor_ids[local_run_ids]),
            depth,
        )
        yield positions[order], batch_run_ids[local_run_ids[order]], is_group_start
