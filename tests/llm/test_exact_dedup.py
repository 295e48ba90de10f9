"""Tests for exact deduplication with the extendible hash index."""

import re
from collections import defaultdict

import pytest

from tests.llm.corpus import sha256_hex, id_order, edge_case_documents, generate_text
from tests.support.compare import assert_same_rows
from waybill.llm.exact_dedup import drop_exact_duplicates, find_exact_copies
from waybill.llm.hash_directory import grow_directory


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), id_order(row[0]))
    ):
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text))
    return groups


def reference_exact_dedup(rows):
    return [
        (doc_id, group[0][0], len(group), rank == 0, sha256_hex(normalized_text))
        for normalized_text, group in reference_duplicate_groups(rows).items()
        for rank, (doc_id, _) in enumerate(group)
    ]


def skewed_documents():
    duplicates = [(100 + i, generate_text(20, 30) + " " * (i % 7)) for i in range(150)]
    return (
        duplicates
        + [(5, generate_text(21, 30))] * 60
        + [(1000 + i, generate_text(100 + i, 30)) for i in range(150)]
    )


def test_edge_cases_match_reference(documents):
    rows = edge_case_documents()
    assert_same_rows(find_exact_copies(documents(rows)), reference_exact_dedup(rows))


@pytest.mark.parametrize("key_bits", [2, 64])
def test_overflow_pages_and_hash_collisions_do_not_affect_results(documents, key_bits):
    rows = skewed_documents()
    assert_same_rows(
        find_exact_copies(documents(rows), page_bytes=9000, key_bits=key_bits),
        reference_exact_dedup(rows),
    )


def test_dedup_keeps_one_unmodified_row_per_group(documents):
    rows = skewed_documents() + [row for row in edge_case_documents() if row[0] != 17]
    docs = documents(rows)

    deduped_df = drop_exact_duplicates(docs, page_bytes=15_000)

    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df,
        documents([group[0] for group in reference_duplicate_groups(rows).values()]),
    )


def test_directory_doubles_and_splits_only_overflowing_buckets():
    directory = grow_directory([1, 1, 1, 1, 4, 4, 35, 2], capacity=10)

    assert directory.depth == 3
    assert [bucket.depth for bucket in directory.slots] == [1, 1, 1, 1, 2, 2, 3, 3]
    assert list(directory.pages.values()) == [1, 1, 4, 1]
    assert grow_directory([1] * 8, capacity=4).depth == 1


def test_empty_input_returns_no_rows(documents):
    assert find_exact_copies(documents([])).collect() == []
    assert drop_exact_duplicates(documents([])).collect() == []
