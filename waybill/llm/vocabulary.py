"""Load byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library and apply their merges."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from waybill.llm.arrays import lengths_to_offsets
from waybill.llm.pre_tokens import PreTokens, split_pre_tokens

# Limit the file size because vocabularies are broadcast. The largest public ones are about half this size.
_MAX_FILE_BYTES = 64 << 20

# Normaliser and pre-tokenizer steps of the two supported tokenizer types, as they appear in the JSON files.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_CLIP_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _CLIP_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

# Strings of up to 64 bytes use the vectorised merge, which packs a pair's position into the bits below its rank.
_POSITION_BITS = 6
_MAX_WIDTH = 1 << _POSITION_BITS


def _bytes_to_unicode() -> list[str]:
    """Map printable non-space Latin-1 bytes to themselves, and other bytes to consecutive code points from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


BYTE_TO_UNICODE = _bytes_to_unicode()


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


class Vocabulary:
    """The tokens and merge rules of a tokenizer file. Rejects tokenizer types it can't reproduce exactly."""

    def __init__(self, path: str):
        if os.path.getsize(path) > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        config = json.loads(Path(path).read_text("utf-8"))
        if not _is_supported(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer of a supported kind"
            )
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.bare_words = _pipeline_steps(config) == _CLIP_STEPS
        self.specials: dict[str, int] = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        unicode_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}
        self.spellings: dict[int, bytes] = {
            token_id: token.removesuffix(suffix)
            .translate(unicode_to_byte)
            .encode("latin-1")
            for token, token_id in vocab.items()
            if token not in self.specials
        }
        self._byte_ids = np.array([vocab[char] for char in BYTE_TO_UNICODE], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in BYTE_TO_UNICODE], np.int32
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._pairs = pd.Index(
            [left << 32 | right for left, right in self._ranks], np.int64
        )
        self._pair_ranks = np.array([*self._ranks.values(), len(merges)], np.int32)

    def split(self, texts: pa.Array) -> PreTokens:
        """Split the texts into pre-tokens."""
        return split_pre_tokens(texts, self.specials, self.bare_words)

    def merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """BPE-encode each row of bytes independently, merging the lowest-ranked pair first (leftmost on ties).

        Returns the concatenated token ids of all rows, and the row offsets.
        """
        lengths = np.diff(offsets)
        tokens = self._byte_ids[data]
        last_positions = offsets[1:][lengths > 0] - 1
        tokens[last_positions] = self._last_byte_ids[data[last_positions]]
        merged = np.full(len(tokens), -1, np.int32)
        for positions, encoded in self._merge_side_by_side(
            tokens, offsets[:-1], lengths
        ):
            merged[positions] = encoded
        for row in np.flatnonzero(lengths > _MAX_WIDTH):
            encoded = self._merge_long(tokens[offsets[row] : offsets[row + 1]].tolist())
            merged[offsets[row] : offsets[row] + len(encoded)] = encoded
        return merged[merged >= 0], lengths_to_offsets(merged >= 0)[offsets]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Unknown pairs get index -1, which holds a sentinel above all real ranks."""
        keys = left.astype(np.int64) << 32 | right
        return self._pair_ranks[self._pairs.get_indexer(keys.ravel())].reshape(
            keys.shape
        )

    def _merge_side_by_side(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """Batch equal-length strings as the columns of a matrix, and merge one pair per column in each iteration.

        Shorter strings are added as the matrix shrinks to their length. Yields the output positions and
        token ids of fully merged strings, which are then removed from the batch.
        """
        no_merge_rank = len(self._merged_ids)
        max_length = int(lengths[lengths <= _MAX_WIDTH].max(initial=0))
        offsets = np.zeros(0, np.int64)
        batch = ranks = np.zeros((max_length, 0), np.int32)
        for width in range(max_length, 0, -1):
            positions = np.arange(width, dtype=np.int32)[:, None]
            new_offsets = starts[lengths == width]
            new_ids = tokens[new_offsets + positions]
            new_ranks = np.vstack(
                [
                    self._ranks_of(new_ids[:-1], new_ids[1:]),
                    np.full_like(new_ids[:1], no_merge_rank),
                ]
            )
            offsets, batch, ranks = (
                np.append(offsets, new_offsets),
                np.hstack([batch, new_ids]),
                np.hstack([ranks, new_ranks]),
            )

            best = (ranks << _POSITION_BITS | positions).min(axis=0)
            can_merge = best >> _POSITION_BITS < no_merge_rank
            done, active = np.flatnonzero(~can_merge), np.flatnonzero(can_merge)
            yield offsets[done] + positions, batch.take(done, axis=1)

            offsets = offsets[active]
            best = best[active]
            columns = np.arange(len(active))
            merge_positions = best & (_MAX_WIDTH - 1)
            batch, ranks = (
                _drop_positions(matrix.take(active, axis=1), merge_positions)
                for matrix in (batch, ranks)
            )
            batch[merge_positions, columns] = self._merged_ids[best >> _POSITION_BITS]
            for left in (merge_positions - 1, merge_positions):
                valid = np.flatnonzero((left >= 0) & (left < width - 2))
                ranks[left[valid], valid] = self._ranks_of(
                    batch[left[valid], valid], batch[left[valid] + 1, valid]
                )

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply merges to a single string in O(n log n) time, using a linked list and a heap."""
        ranks = self._ranks
        tokens = [None, *symbols, None]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = [
            (ranks[pair], pos, pair)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in ranks
        ]
        heapq.heapify(heap)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if (tokens[left], tokens[right]) != pair:
                continue
            tokens[left], tokens[right] = self._merged_ids.item(rank), None
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                pair = tokens[pos], tokens[next_pos[pos]]
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair], pos, pair))
        return [token for token in tokens if token is not None]


def _drop_positions(matrix: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Remove the entry at the given position from each column."""
    return np.where(
        np.arange(len(matrix) - 1, dtype=np.int32)[:, None] < positions,
        matrix[:-1],
        matrix[1:],
    )


def _pipeline_steps(config: dict) -> list[dict]:
    stages = (config["normalizer"], "normalizers"), (
        config["pre_tokenizer"],
        "pretokenizers",
    )
    steps = [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]
    return [
        {name: value for name, value in step.items() if name != "trim_offsets"}
        for step in steps
    ]


def _is_supported(config: dict) -> bool:
    model = config["model"]
    suffix = model.get("end_of_word_suffix") or ""
    unsupported_flags = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    return (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and _pipeline_steps(config) == (_CLIP_STEPS if suffix else _BYTE_LEVEL_STEPS)
        and all(
            char in model["vocab"] and char + suffix in model["vocab"]
            for char in BYTE_TO_UNICODE
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )
