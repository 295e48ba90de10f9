"""Document-level text quality features that don't rely on language-specific word lists."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from waybill.llm.arrays import (
    extend_hashes,
    from_binary_array,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from waybill.llm.words import WHITESPACE, isin_bytes, split_words

STATISTIC_NAMES = (
    "word_count",
    "word_length",
    "short_words",
    "words_without_letters",
    "distinct_words",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
    "line_length",
    "capitals",
    "digits",
    "stops_and_commas",
    "exclamations",
    "symbols",
    "white_space",
)

_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "white_space": WHITESPACE,
}


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of features per text, in ``STATISTIC_NAMES`` order. Empty texts get all zeros.

    Sizes are log-transformed and ratios are square-root-transformed so that outliers don't dominate the scale.
    """
    data, offsets = from_binary_array(texts)
    words = split_words(texts)
    lines = split_words(texts, b"\r\n")
    word_hashes = words.hashes()
    row_indices = offsets_to_row_indices(words.bounds)
    is_first_word = run_start_mask(row_indices)
    bigram_hashes = extend_hashes(np.roll(word_hashes, 1) * ~is_first_word, word_hashes)
    trigram_hashes = extend_hashes(
        np.roll(bigram_hashes, 1) * ~is_first_word, word_hashes
    )
    sample_positions = (
        words.starts,
        words.starts + words.lengths // 2,
        words.starts + words.lengths - 1,
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return _row_means(values, words.bounds)

    sizes = {
        "word_count": np.diff(words.bounds),
        "word_length": average_over_words(words.lengths),
        "line_length": _row_means(lines.lengths, lines.bounds),
    }
    ratios = {
        "short_words": average_over_words(words.lengths <= 3),
        "words_without_letters": average_over_words(
            ~np.any(
                [
                    isin_bytes(data[positions], _LETTERS)
                    for positions in sample_positions
                ],
                axis=0,
            )
        ),
        "distinct_words": average_over_words(
            _flag_distinct_per_row(word_hashes, row_indices)
        ),
        "doubled_words": average_over_words(~run_start_mask(row_indices, word_hashes)),
        "repeated_triples": average_over_words(
            ~_flag_distinct_per_row(trigram_hashes, row_indices)
        ),
        "repeated_lines": _row_means(
            ~_flag_distinct_per_row(
                lines.hashes(), offsets_to_row_indices(lines.bounds)
            ),
            lines.bounds,
        ),
    }
    for name, byte_values in _BYTE_CLASSES.items():
        counts = np.diff(
            np.searchsorted(np.flatnonzero(isin_bytes(data, byte_values)), offsets)
        )
        ratios[name] = counts / np.maximum(np.diff(offsets), 1)
    return np.column_stack(
        [
            np.log1p(sizes[name]) if name in sizes else np.sqrt(ratios[name])
            for name in STATISTIC_NAMES
        ]
    )


def _row_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return row_sums(values, offsets) / np.maximum(np.diff(offsets), 1)


def _flag_distinct_per_row(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Return a mask with one true value per distinct hash in each row, in sorted rather than input order."""
    return run_start_mask(np.sort(row_indices.view(np.uint64) << 40 | hashes >> 24))
