"""Tests for token counting, encoding and decoding, using the tokenizers library as the reference."""

import json
import random
import struct
import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import sha256_hex, edge_case_documents
from tests.support.compare import assert_same_rows
from waybill.llm import queries
from waybill.llm.arrays import to_list_array, from_binary_array
from waybill.llm.bpe import Codec, decode_texts, encode_texts
from waybill.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from waybill.llm.vocabulary import BYTE_TO_UNICODE, Vocabulary, tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *"aZ19.!' \n\t\r\x0b\x1c\x00\x85\u00a0\u180e\u2003\u2028\u3000\ufeffΣςİßẞǅÅé\u0301\u0323漢か하½٣🙂",
    *("  ", "'s", "'T", "'re", "'ll", "'l", "'ve", "the", "ing", "</w>", "<|", "|>"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]


@pytest.fixture(scope="module")
def word_file():
    return tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def byte_file():
    return tokenizer_path(queries.ENCODING_TOKENIZER)


@pytest.fixture(scope="module")
def tricky_texts():
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(20_000)
    ]
    code_points = [
        *range(0x3100),
        *range(0xA600, 0xAC00),
        *range(0xF900, 0x20000, 3),
        *range(0x20000, sys.maxunicode, 997),
    ]
    return [
        *random_texts,
        *(f"a{chr(cp)} {chr(cp)}1" for cp in code_points),
        "a" * 5000,
        "ab" * 40,
        " " * 70,
        "漢字" * 90,
    ]


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_token_counts_match_reference_on_edge_case_texts(
    word_file, byte_file, tricky_texts
):
    for path in (word_file, byte_file):
        counts = TokenCounter(Vocabulary(path)).count(pa.array(tricky_texts))
        expected_counts = map(len, reference_token_ids(path, tricky_texts))
        assert [
            text
            for text, actual, expected in zip(tricky_texts, counts, expected_counts)
            if actual != expected
        ] == []


def test_token_ids_match_reference_and_round_trip_on_edge_case_texts(
    byte_file, tricky_texts
):
    codec = Codec(Vocabulary(byte_file))
    for texts in (tricky_texts, [""], ["<|endoftext|>"], [" "]):
        encoded = codec.encode(pa.array(texts))
        comparisons = zip(
            texts,
            to_list_array(*encoded).to_pylist(),
            reference_token_ids(byte_file, texts),
        )
        assert [
            text for text, actual, expected in comparisons if actual != expected
        ] == []
        assert codec.decode(*encoded).to_pylist() == texts


def write_small_tokenizer(folder, template_path, merges, **overrides):
    with open(template_path, encoding="utf-8") as file:
        config = json.load(file)
    tokens = [*BYTE_TO_UNICODE, *(left + right for left, right in merges)]
    model = {
        **config["model"],
        "vocab": {token: idx for idx, token in enumerate(tokens)},
        "merges": merges,
        **overrides,
    }
    path = folder / "tokenizer.json"
    path.write_text(json.dumps({**config, "added_tokens": [], "model": model}), "utf-8")
    return str(path)


def test_single_token_fast_path_excludes_tokens_unreachable_by_merges(
    tmp_path, byte_file
):
    vocabulary = Vocabulary(
        write_small_tokenizer(
            tmp_path, byte_file, [["b", "c"], ["a", "b"], ["ab", "c"]]
        )
    )

    assert [
        token
        for token in find_single_token_strings(vocabulary).to_pylist()
        if len(token) > 1
    ] == [b"ab", b"bc"]
    assert TokenCounter(vocabulary).count(pa.array(["abc", "ab"])).tolist() == [2, 1]


def test_fragments_split_at_byte_pairs_absent_from_all_tokens(tmp_path, byte_file):
    codec = Codec(
        Vocabulary(
            write_small_tokenizer(tmp_path, byte_file, [["a", "b"], ["ab", "c"]])
        )
    )
    assert np.array_equal(
        codec.fragment_bounds(*from_binary_array(pa.array(["abcabxa", "b"]))),
        [0, 3, 5, 6, 7, 8],
    )


def test_rejects_unsupported_tokenizers(tmp_path, byte_file, word_file):
    with pytest.raises(ValueError, match="supported kind"):
        Vocabulary(write_small_tokenizer(tmp_path, byte_file, [], dropout=0.1))
    with pytest.raises(ValueError, match="decoded"):
        Codec(Vocabulary(word_file))


def test_counts_tokens_in_edge_case_documents(documents, word_file):
    rows = edge_case_documents()
    id_lists = reference_token_ids(word_file, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, id_lists)
    ]
    assert_same_rows(count_tokens(documents(rows), word_file), expected)


def test_encodes_and_decodes_edge_case_documents(documents, byte_file):
    rows = edge_case_documents()
    doc_ids, texts = zip(*rows)

    encoded_df = encode_texts(documents(rows), byte_file)

    assert_same_rows(encoded_df, zip(doc_ids, reference_token_ids(byte_file, texts)))
    assert_same_rows(
        decode_texts(encoded_df, byte_file),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decoding_malformed_id_lists_matches_reference(table, byte_file):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(300) for _ in range(6)] + [50256, 60_000] for _ in range(200)
    ]
    expected = Tokenizer.from_file(byte_file).decode_batch(
        id_lists, skip_special_tokens=False
    )
    rows = [*enumerate(id_lists), (-1, None), (-2, []), (None, [64, None, -5, 65])]

    decoded_df = decode_texts(
        table(rows, doc_id="int64", token_ids=pa.list_(pa.int32())), byte_file
    )

    assert_same_rows(
        decoded_df, [*enumerate(expected), (-1, ""), (-2, ""), (None, "ab")]
    )


def test_empty_input_returns_no_rows(documents, word_file, byte_file):
    assert count_tokens(documents([]), word_file).collect() == []
    assert (
        decode_texts(encode_texts(documents([]), byte_file), byte_file).collect() == []
    )


def test_queries_match_reference_on_sample_documents(
    spark, small_dir, sample_documents, word_file, byte_file
):
    doc_ids, texts = zip(*sample_documents)
    counts = map(len, reference_token_ids(word_file, texts))
    encoded = zip(doc_ids, texts, reference_token_ids(byte_file, texts))

    assert_same_rows(
        queries.token_counts(spark, small_dir),
        [
            (doc_id, len(text.encode()), count, count > 2048)
            for doc_id, text, count in zip(doc_ids, texts, counts)
        ],
    )
    assert_same_rows(
        queries.bpe_round_trip(spark, small_dir),
        [
            (
                doc_id,
                len(ids),
                sha256_hex(struct.pack(f"<{len(ids)}I", *ids)),
                sha256_hex(text),
            )
            for doc_id, text, ids in encoded
        ],
    )
