"""Vectorized pre-tokenization: split texts into the pre-tokens within which BPE merges are applied.

The split patterns of both supported tokenizer types depend only on character class (letter, number,
whitespace or other), so they can be applied to whole byte arrays. Each character's class is looked
up in the ``tokenizers`` library on first use and cached, because it depends on the Unicode version
that the library was built with.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Mapping
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import normalizers, pre_tokenizers

from waybill.llm.arrays import to_binary_array, from_binary_array

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_char_class_cache = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)


class PreTokens(NamedTuple):
    """Flattened, dictionary-encoded pre-tokens for a batch of texts; ``positions`` indexes into ``spellings``.

    Special tokens are stored as empty strings, with their indices in ``special_places`` and ids in ``special_ids``.
    """

    positions: np.ndarray
    bounds: np.ndarray
    spellings: pa.Array
    special_places: np.ndarray
    special_ids: np.ndarray


def split_pre_tokens(
    texts: pa.Array, special_tokens: Mapping[str, int], word_level: bool
) -> PreTokens:
    """Split texts into runs of one character class, each including a leading space unless ``word_level`` is set.

    With ``word_level``, text is NFC-normalized and lowercased, whitespace is dropped and each digit is a pre-token.
    """
    segments, segment_ids, text_offsets = _split_at_specials(
        texts, special_tokens, normalize=word_level
    )
    data, segment_offsets = from_binary_array(segments)
    classes = _classify_bytes(data)
    is_segment_boundary = np.zeros(len(data) + 3, bool)
    is_segment_boundary[segment_offsets] = True
    is_split = is_segment_boundary.copy()
    is_split[1 : len(data)] |= classes[1:] != classes[:-1]
    if word_level:
        is_split[: len(data)] |= (classes == _NUMBER) & ~_is_continuation_byte(data)
    else:
        _reassign_trailing_spaces(data, classes, is_segment_boundary, is_split)
    _join_contractions(data, is_segment_boundary, is_split)

    is_special = segment_ids >= 0
    splits = np.flatnonzero(is_split)
    token_offsets = np.searchsorted(splits, segment_offsets)
    splits = np.insert(
        splits, token_offsets[:-1][is_special], segment_offsets[:-1][is_special]
    )
    token_offsets[1:] += np.cumsum(is_special)
    tokens = to_binary_array(data, splits)
    if word_level:
        keep_indices = np.flatnonzero(
            (np.append(classes, _OTHER)[splits[:-1]] != _SPACE) | (np.diff(splits) == 0)
        )
        tokens = tokens.take(keep_indices)
        token_offsets = np.searchsorted(keep_indices, token_offsets)
    encoded = tokens.dictionary_encode()
    indices = encoded.indices.to_numpy()
    special_indices = token_offsets[:-1][is_special]
    return PreTokens(
        indices,
        token_offsets[text_offsets],
        encoded.dictionary,
        special_indices,
        segment_ids[is_special],
    )


def _split_at_specials(
    texts: pa.Array, special_tokens: Mapping[str, int], normalize: bool
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on special tokens and return the segments, their special token ids (or -1), and per-text offsets."""
    alternatives = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    pattern = re.compile(f"({alternatives or '(?!)'})")
    segments, ids, offsets = [], [], [0]
    for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        for i, segment in enumerate(pattern.split(text.decode(errors="replace"))):
            ids.append(special_tokens[segment] if i % 2 else -1)
            segments.append(
                "" if i % 2 else _normalize(segment) if normalize else segment
            )
        offsets.append(len(segments))
    return (
        pa.array(segments, pa.large_string()),
        np.array(ids, np.int64),
        np.array(offsets),
    )


def _normalize(text: str) -> str:
    """NFC-normalize and lowercase, using the much slower ``tokenizers`` only where Python's result could differ."""
    if text.isascii() or (
        all(map(_normalizers_agree, set(text)))
        and unicodedata.is_normalized("NFC", text)
    ):
        return text.lower()
    return _normalize_with_tokenizers(text)


def _normalize_with_tokenizers(text: str) -> str:
    return normalizers.Lowercase().normalize_str(normalizers.NFC().normalize_str(text))


@cache
def _normalizers_agree(character: str) -> bool:
    # After a letter, Python lowercases a capital sigma to its final form, but `tokenizers` does not.
    sample = f"q{character}"
    return unicodedata.category(
        character
    ) != "Cn" and sample.lower() == _normalize_with_tokenizers(sample)


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {"a": _LETTER, "1": _NUMBER, "!": _OTHER}
    for code_point in np.unique(
        code_points[_char_class_cache[code_points] == _UNKNOWN]
    ).tolist():
        matches = (
            char_class
            for probe, char_class in probes.items()
            if len(pre_tokenize(probe + chr(code_point))) == 1
        )
        _char_class_cache[code_point] = next(matches, _SPACE)
    return _char_class_cache[code_points]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each UTF-8 byte, the class of the character it belongs to."""
    classes = np.frombuffer(
        bytearray(data).translate(_classify_code_points(np.arange(256)).tobytes()),
        np.uint8,
    )
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    encoded = data[non_ascii_indices]
    code_points = np.frombuffer(encoded.tobytes().decode().encode("utf-32-le"), "<u4")
    classes[non_ascii_indices] = _classify_code_points(code_points)[
        np.cumsum(~_is_continuation_byte(encoded)) - 1
    ]
    return classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


def _reassign_trailing_spaces(
    data: np.ndarray,
    classes: np.ndarray,
    is_segment_boundary: np.ndarray,
    is_split: np.ndarray,
) -> None:
    """Split off the last whitespace character before text, attaching it to that text if it is an ASCII space."""
    is_space = classes == _SPACE
    last_space_indices = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_segment_boundary[1 : len(data)]
    )
    is_split[last_space_indices + 1] = data[last_space_indices] != ord(" ")
    while (is_continuation := _is_continuation_byte(data[last_space_indices])).any():
        last_space_indices -= is_continuation
    is_split[last_space_indices] = True


def _join_contractions(
    data: np.ndarray, is_segment_boundary: np.ndarray, is_split: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_split[: len(data)])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_segment_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_split[matches + 1] = False
        is_split[matches + 1 + len(suffix)] = True
