"""Wu-Manber multi-pattern matching (1994) over sequences of word ids."""

from __future__ import annotations

import numpy as np

from waybill.llm.arrays import GOLDEN_RATIO_64, concat_ranges

_BLOCK_SIZE = 3
_LANE_SIZE = 128


class WuManberMatcher:
    """Finds all occurrences of a set of distinct, equal-length patterns.

    The shift table gives how far the window can advance, based on its last block of symbols. When the
    shift is zero, the block's hash selects a bucket of patterns, a prefix hash narrows the bucket, and
    the remaining candidates are verified against the text symbol by symbol.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int):
        """Index the patterns, which are the slices of ``symbols`` of the given length that begin at ``starts``."""
        self.length = length
        self._symbols, self._starts = symbols, starts
        self._block = min(_BLOCK_SIZE, (length + 1) // 2)
        self._table_bits = min(len(starts).bit_length() + 6, 24)
        self._shifts = np.full(
            1 << self._table_bits, min(length - self._block + 1, 255), np.uint8
        )
        for end in range(max(self._block, length - 255), length + 1):
            self._shifts[self._block_hashes(symbols, starts + end)] = length - end
        keys = self._bucket_keys(symbols, starts)
        self._by_key = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._by_key]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match."""
        starts = self.candidates(text)
        keys = self._bucket_keys(text, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        starts = np.repeat(starts, bucket_sizes)
        pattern_ids = self._by_key[concat_ranges(bucket_starts, bucket_sizes)]
        for offset in range(self.length):
            is_match = (
                text[starts + offset]
                == self._symbols[self._starts[pattern_ids] + offset]
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def candidates(self, text: np.ndarray) -> np.ndarray:
        """Return the start positions of zero-shift windows. The scan is vectorised across chunks (lanes) of the text."""
        ends = np.arange(self.length, len(text) + 1, _LANE_SIZE)
        lane_limits = np.minimum(ends + _LANE_SIZE, len(text) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self._shifts[self._block_hashes(text, ends)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            is_active = ends < lane_limits
            ends = ends[is_active]
            lane_limits = lane_limits[is_active]
        return np.concatenate(candidate_ends) - self.length

    def _block_hashes(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_windows(symbols, ends - self._block, self._block, self._table_bits)

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        prefix_hashes = _hash_windows(symbols, starts, self.length - self._block, 32)
        return self._block_hashes(symbols, starts + self.length) << 32 | prefix_hashes


def _hash_windows(
    symbols: np.ndarray, starts: np.ndarray, length: int, bits: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes += symbols[starts + offset]
        hashes *= GOLDEN_RATIO_64
    return (hashes >> (64 - bits)).view(np.int64)
