"""Shingle sets, MinHash signatures, and near-duplicate matching within a bounded batch of sets."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from waybill.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    extend_hashes,
    mix64,
    concat_ranges,
    row_sums,
    run_start_mask,
)
from waybill.llm.words import split_words

_ROWS_PER_BAND = 5


class ShingleSets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes, stored as a flat array with offsets."""

    shingles: np.ndarray
    bounds: np.ndarray

    def between(self, start: int, end: int) -> ShingleSets:
        """Return the sets in the index range ``[start, end)``."""
        offsets = self.bounds[start : end + 1]
        return ShingleSets(
            self.shingles[offsets[0] : offsets[-1]], offsets - offsets[0]
        )


class MinHasher:
    """MinHash functions and LSH bands for a given Jaccard similarity threshold.

    The band count is chosen so that a pair exactly at the threshold shares no band with probability at most
    ``false_negative_rate``. The full-signature filter rejects such a pair at no more than a tenth of that rate.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        false_negative_rate: float = 1e-6,
    ):
        if not (
            0.5 <= threshold < 1 and shingle_words >= 1 and 0 < false_negative_rate < 1
        ):
            raise ValueError(
                "The threshold lies in [0.5, 1), the miss chance in (0, 1), and a shingle has words"
            )
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.shingle_words = shingle_words
        self.bands = math.ceil(
            math.log(false_negative_rate) / math.log1p(-(threshold**_ROWS_PER_BAND))
        )
        self.size = self.bands * _ROWS_PER_BAND
        self.least_agreement = _binomial_quantile(
            self.size, threshold, false_negative_rate / 10
        )
        self._coefficients = mix64(
            np.arange(1, 2 * self.size + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).reshape(-1, 2)

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Return each text's distinct shingle hashes. A non-blank text shorter than a shingle yields one shingle."""
        words = split_words(texts)
        word_counts = np.diff(words.bounds)
        shingle_counts = np.minimum(
            np.maximum(word_counts - self.shingle_words + 1, 1), word_counts
        )
        # Zero-pad each text so that short texts still fill one shingle.
        padded = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], self.shingle_words), 0
        )
        hashes = padded
        for shift in range(1, self.shingle_words):
            hashes = extend_hashes(hashes[:-1], padded[shift:])
        hashes = hashes[
            concat_ranges(
                lengths_to_offsets(word_counts + self.shingle_words)[:-1],
                shingle_counts,
            )
        ]
        offsets = lengths_to_offsets(shingle_counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_mask = run_start_mask(hashes)
        distinct_mask[offsets[:-1][shingle_counts > 0]] = True
        return ShingleSets(
            hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
        )

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Compute MinHash signatures using multiply-add-shift universal hashing. Empty sets get all zeros."""
        non_empty = np.diff(sets.bounds) > 0
        starts = sets.bounds[:-1][non_empty]
        keys = sets.shingles & 0xFFFFFFFF
        min_hashes = np.zeros((self.size, len(non_empty)), "<u4")
        hashes = np.empty_like(keys)
        for row, (multiplier, addend) in zip(min_hashes, self._coefficients):
            np.multiply(keys, multiplier, out=hashes)
            hashes += addend
            row[non_empty] = np.minimum.reduceat(hashes, starts) >> 32
        return min_hashes.T.copy()

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each band of each signature."""
        keys = mix64(np.arange(self.bands, dtype=np.uint64))
        for row in range(_ROWS_PER_BAND):
            keys = extend_hashes(keys, signatures[:, row::_ROWS_PER_BAND])
        return keys

    def connect(
        self, sets: ShingleSets, signatures: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Merge the components of matching sets, assigning each component its minimum label.

        Pairs that already share a label are skipped, so the first set's component, usually the majority,
        is only compared against other components. Candidates are filtered by set size and signature,
        then verified on the full sets.
        """
        encoded = pa.array(sets.shingles).dictionary_encode()
        shingle_ids = encoded.indices.to_numpy()
        labels = labels.copy()
        sizes = np.diff(sets.bounds)
        max_overlap = row_sums((np.bincount(shingle_ids) > 1)[shingle_ids], sets.bounds)
        unvisited = self._reach_threshold(max_overlap, sizes + max_overlap)
        in_current_set = np.zeros(len(encoded.dictionary), bool)
        for i in np.flatnonzero(unvisited).tolist():
            if i and labels[i] == labels[0]:
                continue
            unvisited[i] = False
            can_match = self._reach_threshold(
                np.minimum(max_overlap, max_overlap[i]), sizes + sizes[i]
            )
            candidates = np.flatnonzero(can_match & unvisited & (labels != labels[i]))
            candidates = candidates[
                (signatures[candidates] == signatures[i]).sum(axis=1)
                >= self.least_agreement
            ]
            if len(candidates):
                current_ids = shingle_ids[sets.bounds[i] : sets.bounds[i + 1]]
                in_current_set[current_ids] = True
                overlap = row_sums(
                    in_current_set[
                        shingle_ids[
                            concat_ranges(sets.bounds[candidates], sizes[candidates])
                        ]
                    ],
                    lengths_to_offsets(sizes[candidates]),
                )
                in_current_set[current_ids] = False
                matches = np.append(
                    candidates[
                        self._reach_threshold(overlap, sizes[candidates] + sizes[i])
                    ],
                    i,
                )
                labels[np.isin(labels, labels[matches])] = labels[matches].min()
        return labels

    def _reach_threshold(
        self, overlap: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        return (
            overlap * self.threshold.denominator
            >= (size_sums - overlap) * self.threshold.numerator
        )


def _binomial_quantile(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the largest ``k`` such that ``P(X < k) <= tail_prob`` for a binomial variable ``X``."""
    log_pmf = (
        math.log(math.comb(trials, k))
        + k * math.log(success_prob)
        + (trials - k) * math.log1p(-success_prob)
        for k in range(trials + 1)
    )
    return sum(cdf <= tail_prob for cdf in accumulate(map(math.exp, log_pmf)))
