"""Token counting with a fast path for pre-tokens that encode to a single token.

A pre-token in the vocabulary doesn't always encode to one token, because higher-priority merges may
split it differently. Before the job starts, each vocabulary string is therefore encoded on its own
to find those that do. Tasks count these pre-tokens with a set lookup and run BPE merges only on the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from waybill.llm.arrays import from_binary_array, row_sums
from waybill.llm.documents import select_id_and_text
from waybill.llm.tasks import map_texts, share
from waybill.llm.vocabulary import Vocabulary


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row, in one pass without a shuffle.

    Counts match the ``tokenizers`` library without added special tokens, truncation or padding.
    A special token in the text counts as one token. Null and empty texts have zero bytes and tokens.
    Each row is counted independently, regardless of its id, length or other columns.
    """
    broadcast_counter = share(
        docs.sparkSession, TokenCounter(Vocabulary(tokenizer_file))
    )
    return map_texts(
        select_id_and_text(docs),
        lambda texts: [pc.binary_length(texts), broadcast_counter.value.count(texts)],
        "n_bytes long, n_tokens long",
    )


def find_single_token_strings(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that encode to a single token when used as pre-tokens."""
    strings = pa.array(sorted(set(vocabulary.spellings.values())), pa.large_binary())
    _, offsets = vocabulary.merge(*from_binary_array(strings))
    return strings.filter(np.diff(offsets) == 1)


class TokenCounter:
    """Counts tokens for batches of texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._whole_tokens = find_single_token_strings(vocabulary)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens = self._vocabulary.split(texts)
        counts = np.ones(len(pre_tokens.spellings), np.int64)
        needs_merge = ~pc.is_in(pre_tokens.spellings, self._whole_tokens).to_numpy(
            zero_copy_only=False
        )
        _, offsets = self._vocabulary.merge(
            *from_binary_array(pre_tokens.spellings.filter(needs_merge))
        )
        counts[needs_merge] = np.diff(offsets)
        counts = counts[pre_tokens.positions]
        counts[pre_tokens.special_places] = 1
        return row_sums(counts, pre_tokens.bounds)
