"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets of suffixes.

Multikey quicksort orders the suffixes by their leading bytes. Remaining ties have a long common
prefix that quicksort would scan repeatedly, so they are inserted into blind tries, where each
suffix is compared in full with a single leaf.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from waybill.llm.arrays import (
    sliding_uint64_view,
    duplicate_mask,
    run_offsets,
    run_start_mask,
)

SHALLOW_DEPTH = 16


def deep_shallow_sort(
    data: np.ndarray, starts: np.ndarray, heads: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort the suffixes at ``starts`` by their first ``depth`` bytes within each group.

    ``heads`` marks the start of each group. ``depth`` must be at least ``SHALLOW_DEPTH``, and ``data``
    must extend seven bytes past that depth for every suffix. Returns the sort order and a mask
    marking the start of each group of equal suffixes in that order.
    """
    order, heads = _multikey_quicksort(data, starts, heads)
    tied_indices = np.flatnonzero(duplicate_mask(heads))
    tail_length = depth - SHALLOW_DEPTH
    if tail_length and len(tied_indices):
        tails = sliding_window_view(data, tail_length + -tail_length % 8)[
            starts[order[tied_indices]] + SHALLOW_DEPTH
        ]
        tails[:, tail_length:] = 0
        deep_order, heads[tied_indices] = BlindTries(
            tails, heads[tied_indices]
        ).in_order()
        order[tied_indices] = order[tied_indices[deep_order]]
    return order, heads


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, heads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all groups to ``SHALLOW_DEPTH`` by three-way partitioning, comparing eight bytes at a time."""
    words = sliding_uint64_view(data, ">")
    order = np.arange(len(starts))
    heads = heads.copy()
    active_indices = np.flatnonzero(duplicate_mask(heads))
    matched_bytes = np.zeros(len(active_indices), np.int8)
    rng = np.random.default_rng(0)
    while len(active_indices):
        suffix_ids = order[active_indices]
        keys = words[starts[suffix_ids] + matched_bytes].astype(np.uint64)
        offsets = run_offsets(heads[active_indices])
        group_ids = np.cumsum(heads[active_indices]) - 1
        pivots = keys[
            offsets[:-1] + (np.diff(offsets) * rng.random()).astype(np.int64)
        ][group_ids]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        matched_bytes += (keys == pivots) * np.int8(8)
        permutation = np.argsort(partition_ids, kind="stable")
        order[active_indices], matched_bytes = (
            suffix_ids[permutation],
            matched_bytes[permutation],
        )
        heads[active_indices] = is_partition_start = run_start_mask(
            partition_ids[permutation]
        )
        unresolved_indices = np.flatnonzero(
            duplicate_mask(is_partition_start) & (matched_bytes < SHALLOW_DEPTH)
        )
        active_indices = active_indices[unresolved_indices]
        matched_bytes = matched_bytes[unresolved_indices]
    return order, heads


class BlindTries:
    """Binary Patricia tries, one per group of strings, built together with vectorized operations.

    A node stores only the index of the bit on which its subtrees differ. Inserting string ``i`` creates
    leaf ``~i`` and node ``i``, whose children are links ``2i`` and ``2i + 1``. Root links are stored last.
    """

    def __init__(self, strings: np.ndarray, heads: np.ndarray):
        count = len(strings)
        self._strings = strings
        self._tries = np.cumsum(heads) - 1
        self._first_root = 2 * count
        self._links = np.append(np.empty(2 * count, np.int64), ~np.flatnonzero(heads))
        self._bits = np.empty(count, np.int64)
        self._leaves = np.arange(count)
        pending = np.flatnonzero(~heads)
        while len(pending):
            pending = self._insert(pending)

    def in_order(self) -> tuple[np.ndarray, np.ndarray]:
        """Return string indices from an in-order traversal and a mask marking the first string at each leaf."""
        roots = self._links[self._first_root :]
        frontier = roots[roots >= 0]
        while len(nodes := np.flatnonzero(frontier >= 0)):
            left, frontier[nodes] = (
                self._links[2 * frontier[nodes]],
                self._links[2 * frontier[nodes] + 1],
            )
            frontier = np.insert(frontier, nodes, left)
        ranks = np.empty_like(self._leaves)
        ranks[~frontier] = np.arange(len(frontier))
        order = np.arange(len(ranks))
        branching = np.flatnonzero(roots[self._tries] >= 0)
        order[branching] = branching[
            np.argsort(ranks[self._leaves[branching]], kind="stable")
        ]
        return order, run_start_mask(self._leaves[order])

    def _insert(self, pending: np.ndarray) -> np.ndarray:
        """Assign duplicates to existing leaves, insert one new string per link, and return the remaining indices."""
        words = self._strings.view(np.uint64)
        self._leaves[pending] = leaf_ids = ~self._links[self._descend(pending)]
        difference = words.take(pending, axis=0) ^ words.take(leaf_ids, axis=0)
        mismatch_indices = np.flatnonzero(difference.any(axis=1))
        pending = pending[mismatch_indices]
        critical_bits = np.unpackbits(
            difference[mismatch_indices].view(np.uint8), axis=1
        ).argmax(axis=1)
        links, selected_indices = np.unique(
            self._descend(pending, critical_bits), return_index=True
        )
        new_ids = pending[selected_indices]
        self._bits[new_ids], self._leaves[new_ids] = (
            critical_bits[selected_indices],
            new_ids,
        )
        side = self._bit(new_ids, self._bits[new_ids])
        self._links[2 * new_ids + side], self._links[2 * new_ids + 1 - side] = (
            ~new_ids,
            self._links[links],
        )
        self._links[links] = new_ids
        return np.delete(pending, selected_indices)

    def _descend(
        self, string_ids: np.ndarray, stop_bits: np.ndarray | None = None
    ) -> np.ndarray:
        """Traverse each string's trie, testing only the branching bits.

        Returns the link to a leaf or, if ``stop_bits`` is given, to the first node at or past the stop bit.
        """
        links = self._first_root + self._tries[string_ids]
        active_indices = np.arange(len(string_ids))
        while len(active_indices):
            active_indices = active_indices[self._links[links[active_indices]] >= 0]
            if stop_bits is not None:
                active_indices = active_indices[
                    self._bits[self._links[links[active_indices]]]
                    < stop_bits[active_indices]
                ]
            nodes = self._links[links[active_indices]]
            links[active_indices] = 2 * nodes + self._bit(
                string_ids[active_indices], self._bits[nodes]
            )
        return links

    def _bit(self, string_ids: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
        return (
            self._strings[string_ids, bit_indices >> 3] >> (7 - (bit_indices & 7)) & 1
        )
