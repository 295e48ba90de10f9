"""Tests for sliding-window line deduplication."""

import pytest

from tests.llm.corpus import id_order, edge_case_documents
from tests.support.compare import assert_same_rows
from waybill.llm.line_dedup import remove_repeated_lines


def reference_line_dedup(rows, window_lines=3):
    seen, results = set(), {}
    for doc_id, text in sorted(
        {(doc_id, text or "") for doc_id, text in rows},
        key=lambda row: id_order(row[0]),
    ):
        lines = text.split("\n") if text else []
        nonblank = [
            (line_no, stripped)
            for line_no, line in enumerate(lines)
            if (stripped := line.strip(" \t\x0b\x0c\r"))
        ]
        duplicate_indices = set()
        for i in range(len(nonblank) - window_lines + 1):
            window = tuple(line for _, line in nonblank[i : i + window_lines])
            if window in seen:
                duplicate_indices.update(range(i, i + window_lines))
            seen.add(window)
        removed_line_nos = {nonblank[i][0] for i in duplicate_indices}
        removed_line_nos.update(
            *(
                range(nonblank[i][0], nonblank[i + 1][0])
                for i in duplicate_indices
                if i + 1 in duplicate_indices
            )
        )
        retained_lines = [
            line
            for line_no, line in enumerate(lines)
            if line_no not in removed_line_nos
        ]
        results[doc_id, text] = (
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(removed_line_nos),
        )
    return [results[doc_id, text or ""] for doc_id, text in rows]


def test_removes_later_duplicate_windows_and_merges_overlaps(documents):
    rows = [
        (2, "x\na\nb\n\n c\r\nd\ny\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb"),
        (4, "z\nz\nz\nz\nz"),
    ]

    assert sorted(map(tuple, remove_repeated_lines(documents(rows)).collect())) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\ny", 10, 8, [(1, 6), (7, 10)]),
        (3, "a\nb", 2, 0, []),
        (4, "z", 5, 4, [(1, 5)]),
    ]


@pytest.mark.parametrize("window_lines", [1, 3])
def test_edge_cases_match_reference(documents, many_partitions, window_lines):
    rows = edge_case_documents()
    assert_same_rows(
        remove_repeated_lines(documents(rows), window_lines).drop("removed"),
        reference_line_dedup(rows, window_lines),
    )


def test_handles_long_document_with_many_removed_spans(documents):
    rows = [(1, "\n".join(f"a\nb\nc\n{i}" for i in range(40_000)))]
    assert_same_rows(
        remove_repeated_lines(documents(rows)).drop("removed"),
        reference_line_dedup(rows),
    )


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_lines(documents([])).collect() == []
