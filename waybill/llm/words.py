"""Vectorised word splitting for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from waybill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    sliding_uint64_view,
    extend_hashes,
    from_binary_array,
    mix64,
    concat_ranges,
)

WHITESPACE = b" \t\n\x0b\x0c\r"

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """The byte spans of the words in a batch of texts. ``bounds`` holds each text's offsets into the word arrays."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        offsets = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]), len(self.data)
        )
        return to_binary_array(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from its length and all of its 8-byte blocks."""
        blocks = sliding_uint64_view(np.append(self.data, np.zeros(8, np.uint8)), "<")

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(blocks[starts] & _PREFIX_MASKS[np.minimum(remaining, 8)])

        hashes = hash_blocks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        counts = (self.lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, counts)
        offsets = concat_ranges(np.ones_like(counts), counts) << 3
        tail_hashes = hash_blocks(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            extend_hashes(offsets.view(np.uint64), tail_hashes),
            lengths_to_offsets(counts)[:-1],
        )
        return extend_hashes(self.lengths.view(np.uint64), hashes)


def isin_bytes(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``values``."""
    lookup_table = bytes(byte in values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> WordSpans:
    """Split texts into maximal runs of non-separator bytes, lowercasing ASCII letters."""
    data, offsets = from_binary_array(texts)
    in_word = ~isin_bytes(data, separators)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    lengths = np.flatnonzero(is_boundary[1:] & in_word) + 1 - starts
    return WordSpans(
        np.frombuffer(data.tobytes().lower(), np.uint8),
        starts,
        lengths,
        np.searchsorted(starts, offsets),
    )
