"""Log-frequency Bloom filter for n-gram counts (Talbot and Osborne, 2007), with exact word counts.

Each count is quantized to a log2 level, and the pairs (key, 1) through (key, level) are inserted
into a Bloom filter. A lookup probes successive levels until the first miss. False positives can only
overestimate a count, and their probability falls geometrically with each extra level. All bits for a
pair are in the same 64-bit cell, so each probe needs a single memory read.

Keys are range-partitioned into segments. Each segment is built by a separate task and sized to its
contents, so the false positive rate is independent of corpus size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from waybill.llm.arrays import extend_hashes, concat_ranges, hashes_to_buckets

_BITS_PER_PAIR = 14
_PROBED_BITS = 5
_MAX_LEVELS = 62
# Estimated count per level: the midpoint of [2 ** (level - 1), 2 ** level - 1], or 0 for level 0.
_LEVEL_COUNTS = np.append(0, (3 * 2.0 ** np.arange(_MAX_LEVELS) - 1) / 2)


def build_filter_cells(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one segment's Bloom filter from keys and their counts. Zero counts use no space."""
    levels = np.frexp(counts)[1].astype(np.int64)
    hashes = extend_hashes(
        np.repeat(keys, levels),
        concat_ranges(np.ones_like(levels), levels).view(np.uint64),
    )
    cells = np.zeros(len(hashes) * _BITS_PER_PAIR // 64 + 1, np.uint64)
    np.bitwise_or.at(cells, hashes_to_buckets(hashes, len(cells)), _probe_masks(hashes))
    return cells


def _probe_masks(hashes: np.ndarray) -> np.ndarray:
    masks = np.zeros_like(hashes)
    for probe in range(_PROBED_BITS):
        masks |= np.uint64(1) << (hashes >> 6 * probe & 63)
    return masks


class NgramCounts(NamedTuple):
    """Filter cells and sorted words for a contiguous range of segments. ``segments`` is the model's total."""

    segments: int
    first_segment: int
    cells: np.ndarray
    cell_bounds: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray

    def of_words(self, keys: np.ndarray) -> np.ndarray:
        """Look up exact word counts, returning 0 for unknown words."""
        positions = np.searchsorted(self.words, keys)
        matched = np.flatnonzero(positions < len(self.words))
        matched = matched[self.words[positions[matched]] == keys[matched]]
        counts = np.zeros(len(keys))
        counts[matched] = self.word_counts[positions[matched]]
        return counts

    def of_ngrams(self, keys: np.ndarray) -> np.ndarray:
        """Look up quantized n-gram counts by probing successive levels."""
        segment_indices = hashes_to_buckets(keys, self.segments) - self.first_segment
        starts = self.cell_bounds[segment_indices]
        sizes = np.diff(self.cell_bounds)[segment_indices]
        levels = np.zeros(len(keys), np.int64)
        active = np.arange(len(keys))
        for level in range(1, _MAX_LEVELS + 1):
            hashes = extend_hashes(keys[active], np.uint64(level))
            masks = _probe_masks(hashes)
            active = active[
                self.cells[starts[active] + hashes_to_buckets(hashes, sizes[active])]
                & masks
                == masks
            ]
            if not len(active):
                break
            levels[active] = level
        return _LEVEL_COUNTS[levels]
