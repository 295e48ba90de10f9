"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

import re
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import edge_case_documents, generate_text
from tests.support.compare import assert_same_rows
from waybill.llm.decontamination import drop_contaminated, find_contamination
from waybill.llm.wu_manber import WuManberMatcher

BENCHMARK_ITEMS = [
    (2, generate_text(1, 70).upper().replace(" ", ", ")),
    (10, generate_text(1, 30)),
    (10, generate_text(1, 30)),
    (10, generate_text(7, 15)),
    (None, generate_text(9, 11)),
    (3, "one!"),
    (4, "漢字かな 🙂🙂"),
    (5, None),
    (6, " ?! "),
    (7, "split over two"),
]


def words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, tokens in ((item_id, words(text)) for item_id, text in items):
        for start in range(max(len(tokens) - 9, 1) if tokens else 0):
            item_ids_by_ngram[tuple(tokens[start : start + 10])].update(
                [] if item_id is None else [str(item_id)]
            )
    for doc_id, tokens in ((doc_id, words(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - length + 1):
                if (
                    ngram := tuple(tokens[start : start + length])
                ) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(tokens), sorted(matched_positions), sorted(matched_item_ids)


@pytest.fixture
def benchmark(table):
    return lambda items: table(items, item_id="int64", text="string")


@pytest.mark.parametrize("length", [1, 2, 4, 10])
def test_matcher_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    text = rng.integers(3, size=20_000, dtype=np.uint32)
    patterns = list(
        {
            tuple(text[start : start + length]): start for start in range(0, 400, 7)
        }.items()
    )[:-1]
    pattern_ids = {pattern: i for i, (pattern, _) in enumerate(patterns)}

    matches = WuManberMatcher(
        text, np.array([start for _, start in patterns]), length
    ).search(text)

    windows = (
        (start, tuple(text[start : start + length])) for start in range(len(text))
    )
    assert sorted(zip(*matches)) == [
        (start, pattern_ids[window])
        for start, window in windows
        if window in pattern_ids
    ]


def test_matcher_skips_most_positions_in_unrelated_text():
    symbols = np.random.default_rng(1).integers(5000, size=101_000, dtype=np.uint32)
    assert (
        len(WuManberMatcher(symbols, np.arange(990), 10).candidates(symbols[1000:]))
        < 500
    )


@pytest.mark.parametrize("shard_bytes", [500, 1 << 20])
def test_edge_cases_match_reference_across_shard_sizes(
    documents, benchmark, shard_bytes
):
    rows = [
        *edge_case_documents(),
        (20, "ends with split"),
        (21, None),
        (22, None),
        (23, "over two begins"),
    ]
    expected = list(reference_contamination(rows, BENCHMARK_ITEMS))

    assert_same_rows(
        find_contamination(
            documents(rows), benchmark(BENCHMARK_ITEMS), shard_bytes=shard_bytes
        ),
        expected,
    )
    assert_same_rows(
        drop_contaminated(
            documents(rows), benchmark(BENCHMARK_ITEMS), shard_bytes=shard_bytes
        ),
        documents(
            [
                row
                for row, (_, _, matched_positions, _) in zip(rows, expected)
                if not matched_positions
            ]
        ),
    )


def test_empty_tables(documents, benchmark):
    assert find_contamination(documents([]), benchmark(BENCHMARK_ITEMS)).collect() == []
    result_df = find_contamination(documents([(1, "a b"), (2, None)]), benchmark([]))
    assert_same_rows(result_df, [(1, 2, [], []), (2, 0, [], [])])
