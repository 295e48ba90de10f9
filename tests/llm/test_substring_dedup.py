"""Tests for suffix sorting and removal of substrings that appear in earlier documents."""

import random

import numpy as np
import pytest

from tests.llm.corpus import sha256_hex, edge_case_documents, generate_text
from tests.support.compare import assert_same_rows
from waybill.llm import queries
from waybill.llm.substring_dedup import remove_repeated_substrings
from waybill.llm.suffix_runs import (
    AnchorOrder,
    anchor_hashes,
    bucket_hashes,
    concat_with_padding,
)
from waybill.llm.suffix_sort import deep_shallow_sort


def reference_substring_dedup(rows, min_bytes=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - min_bytes + 1):
            first_doc_ids.setdefault(text[start : start + min_bytes], doc_id)
    for doc_id, text in texts:
        spans = []
        for start in range(len(text) - min_bytes + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + min_bytes]] < doc_id
            ):
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + min_bytes,
                    )
                )
        bounds = [0, *(offset for span in spans for offset in span), len(text)]
        yield doc_id, len(text), spans, b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )


def generate_overlapping_texts(seed, count):
    """Generate texts from fragments of a few sources, some periodic, to cover all kinds of overlapping matches."""
    rng = random.Random(seed)
    sources = [
        generate_text(seed, 60),
        "a" * 200,
        "xyz" * 70,
        "".join(rng.choices("ab", k=300)),
    ]

    def sample_fragment():
        source = rng.choice(sources)
        start = rng.randrange(100)
        return source[start : start + rng.randint(1, 110)]

    return [
        (
            rng.randrange(count),
            "".join(sample_fragment() for _ in range(rng.randint(0, 6))),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("depth", [16, 17, 50])
def test_deep_shallow_sort_matches_stable_sort(depth):
    text = "".join(text for _, text in generate_overlapping_texts(1, 40)).encode()
    starts = np.arange(len(text) - depth + 1)

    order, is_group_start = deep_shallow_sort(
        concat_with_padding([text], depth), starts, starts == 0, depth
    )

    assert order.tolist() == sorted(
        starts.tolist(), key=lambda start: text[start : start + depth]
    )
    prefixes = [text[start : start + depth] for start in order]
    assert is_group_start.tolist() == [
        prefix != previous for prefix, previous in zip(prefixes, [None, *prefixes])
    ]


def test_avoiding_frequent_anchors_reduces_bucket_skew():
    common = b"a line that all texts share"
    texts = [
        generate_text(seed, 20).encode() + common + generate_text(-seed, 20).encode()
        for seed in range(1, 200)
    ]
    data = concat_with_padding(texts, 50)
    bounds = np.cumsum([0, *map(len, texts)])

    def get_max_bucket_size(frequent_hashes):
        runs = AnchorOrder(frequent_hashes).cut(data, bounds, 50)
        return np.unique(bucket_hashes(data, runs), return_counts=True)[1].max()

    assert get_max_bucket_size(np.zeros(0, np.uint64)) > 30
    assert (
        get_max_bucket_size(
            anchor_hashes(
                concat_with_padding([b"." + common], 50), np.arange(len(common) - 14)
            )
        )
        < 30
    )


def test_dedup_matches_reference_on_edge_case_documents(documents):
    rows = edge_case_documents()
    assert_same_rows(
        remove_repeated_substrings(documents(rows), waves=1),
        reference_substring_dedup(rows),
    )


def test_removes_overlapping_matches_with_small_buckets_and_batches(documents):
    rows = generate_overlapping_texts(2, 300)
    result_df = remove_repeated_substrings(
        documents(rows), min_bytes=23, bucket_bytes=8000, batch_bytes=300
    )
    assert_same_rows(result_df, reference_substring_dedup(rows, 23))


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_substrings(documents([]), waves=1).collect() == []


def test_query_matches_reference_on_sample_documents(
    spark, small_dir, sample_documents
):
    expected = [
        (doc_id, size, size - len(deduped_text), len(spans), sha256_hex(deduped_text))
        for doc_id, size, spans, deduped_text in reference_substring_dedup(
            sample_documents
        )
    ]
    assert_same_rows(queries.substring_dedup(spark, small_dir), expected)
