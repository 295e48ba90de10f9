"""Encode text to BPE token IDs and decode it back.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Such a pair is always
a token boundary, so pre-tokens are split there into fragments that are encoded independently.
Merging takes superlinear time, so this helps most with long pre-tokens, as in scripts without spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    chunk_row_ranges,
)
from waybill.llm.documents import select_id_and_text
from waybill.llm.tasks import Columns, map_batches, map_texts, share
from waybill.llm.vocabulary import Vocabulary

_ID_TYPE = "<u4"
_IDS_PER_CHUNK = 1 << 20


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize documents in one pass without a shuffle, returning ``doc_id`` and ``token_ids``.

    Token IDs match the ``tokenizers`` library with no added special tokens, truncation or padding.
    Special tokens in the text are encoded as their own IDs. Null or empty text produces no tokens.
    Each row is encoded independently, regardless of its ID, length or other columns.
    """
    codec = share(docs.sparkSession, Codec(Vocabulary(tokenizer_file)))
    return map_texts(
        select_id_and_text(docs),
        lambda texts: [to_list_array(*codec.value.encode(texts))],
        "token_ids array<int>",
    )


def decode_texts(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null and unknown token IDs are skipped, a null array decodes to an empty string, and invalid UTF-8
    is replaced with U+FFFD.
    """
    codec = share(encoded_df.sparkSession, Codec(Vocabulary(tokenizer_file)))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            offsets = lengths_to_offsets(
                pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            )
            for start, end in chunk_row_ranges(offsets, _IDS_PER_CHUNK):
                ids = batch["token_ids"][start:end].flatten().fill_null(-1).to_numpy()
                yield batch["doc_id"][start:end], codec.value.decode(
                    ids, offsets[start : end + 1] - offsets[start]
                )

    tokens_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return map_batches(tokens_df, decode_batches, "doc_id long, text string")


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode as in :func:`encode_texts` and decode in the same pass, to show what a round trip preserves.

    Returns ``doc_id``, ``n_tokens``, ``decoded`` and ``packed_ids``. The packed IDs are little-endian
    uint32 values, the format used in training shards.
    """
    codec = share(docs.sparkSession, Codec(Vocabulary(tokenizer_file)))

    def round_trip(texts: pa.Array) -> Columns:
        ids, offsets = codec.value.encode(texts)
        return (
            np.diff(offsets),
            to_binary_array(ids, offsets),
            codec.value.decode(ids, offsets),
        )

    return map_texts(
        select_id_and_text(docs),
        round_trip,
        "n_tokens long, packed_ids binary, decoded string",
    )


class Codec:
    """Vectorized BPE encoder and decoder for batches of text."""

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.bare_words:
            raise ValueError(
                "This tokenizer drops case and white space, so its ids can't be decoded"
            )
        self._vocabulary = vocabulary
        self._forces_cut = np.ones((256, 256), bool)
        for left, right in {
            pair for token in vocabulary.spellings.values() for pair in pairwise(token)
        }:
            self._forces_cut[left, right] = False
        tokens = vocabulary.spellings | {
            token_id: token.encode() for token, token_id in vocabulary.specials.items()
        }
        self._unknown = max(tokens) + 1
        token_bytes = [
            tokens.get(token_id, b"") for token_id in range(self._unknown + 1)
        ]
        self._token_bytes = pa.array(token_bytes, pa.large_binary())

    def fragment_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return fragment offsets, splitting rows at every byte pair that does not occur in any token."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._forces_cut[data[:-1], data[1:]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token IDs and its row offsets."""
        pre_tokens = self._vocabulary.split(texts)
        data, offsets = from_binary_array(pre_tokens.spellings)
        fragment_offsets = self.fragment_bounds(data, offsets)
        ids, id_offsets = self._vocabulary.merge(data, fragment_offsets)
        ids_by_pre_token = to_binary_array(
            ids.astype(_ID_TYPE), id_offsets[np.searchsorted(fragment_offsets, offsets)]
        )
        ids, id_offsets = from_binary_array(
            ids_by_pre_token.take(pre_tokens.positions), _ID_TYPE
        )
        num_specials_before = np.searchsorted(
            pre_tokens.special_places, pre_tokens.bounds
        )
        ids = np.insert(
            ids, id_offsets[pre_tokens.special_places], pre_tokens.special_ids
        )
        return ids, id_offsets[pre_tokens.bounds] + num_specials_before

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of token IDs into a string."""
        lookup_ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        data, token_offsets = from_binary_array(self._token_bytes.take(lookup_ids))
        texts = to_binary_array(data, token_offsets[offsets])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.large_string(),
            )
