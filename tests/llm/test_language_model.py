"""Tests for the n-gram count Bloom filter, and for scoring against an exact-count reference model."""

import math
import zlib
from collections import Counter
from dataclasses import replace
from unittest.mock import MagicMock

import numpy as np

from tests.llm.corpus import edge_case_documents, generate_text
from tests.support.compare import assert_same_rows
from waybill.llm import language_model, queries
from waybill.llm.arrays import mix64
from waybill.llm.count_filter import NgramCounts, build_filter_cells
from waybill.llm.language_model import score_texts, train_language_model
from waybill.llm.shuffles import stored


def ngrams(text):
    """Return the n-grams of up to three tokens that end at each token."""
    tokens = [b"", *(text or "").encode().lower().split(), b""]
    return [
        [tuple(tokens[end - n : end]) for n in range(1, min(end, 3) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def reference_scores(rows, train_rows):
    counts = Counter(
        gram for _, text in train_rows for grams in ngrams(text) for gram in grams
    )
    smoothed_total = (
        sum(count + 1 for gram, count in counts.items() if len(gram) == 1) + 1
    )
    for doc_id, text in rows:
        token_ngrams, base_score, score = ngrams(text), 0.0, 0.0
        for unigram, *higher_order in token_ngrams:
            probability = (counts[unigram] + 1) / smoothed_total
            base_score += math.log10(probability)
            for gram in higher_order:
                context_count, count = max(counts[gram[:-1]] - 1, 0), max(
                    counts[gram] - 1, 0
                )
                probability += (
                    0.3 * (count - context_count * probability) / (context_count + 2)
                )
            score += math.log10(probability)
        yield doc_id, len(token_ngrams), sum(
            grams[0] in counts for grams in token_ngrams
        ), base_score, score


def test_filter_never_underestimates_and_rarely_overestimates_quantized_counts():
    keys = mix64(np.arange(40_000, dtype=np.uint64))
    counts = np.tile([0, 0, 1, 2, 3, 4, 100, 70_000], 5000)
    cells = build_filter_cells(keys, counts)

    estimates = NgramCounts(
        1, 0, cells, np.array([0, len(cells)]), keys[:0], keys[:0]
    ).of_ngrams(keys)

    bin_midpoints = np.tile([0, 0, 1, 2.5, 2.5, 5.5, 95.5, 98_303.5], 5000)
    assert (estimates >= bin_midpoints).all()
    assert (estimates > bin_midpoints).mean() < 0.015


def test_broadcast_and_shuffle_scores_match_on_edge_cases(documents):
    rows = [*edge_case_documents(), (30, generate_text(50, 40) + " unseen")]
    model = train_language_model(documents(rows[:-1]), segment_bytes=200_000)

    broadcast_scores = score_texts(documents(rows), model).collect()

    assert model.segments > 3
    assert_same_rows(
        [row[:4] for row in broadcast_scores],
        [row[:4] for row in reference_scores(rows, rows[:-1])],
    )
    assert_same_rows(
        score_texts(documents(rows), model, most_broadcast_bytes=0), broadcast_scores
    )


def test_large_model_uses_sharded_lookups_with_bounded_row_size(documents, monkeypatch):
    docs = documents(
        [(i, generate_text(i % 150, 200)) for i in range(200)]
    ).repartition(12)
    model = train_language_model(docs, segment_bytes=40_000)
    broadcast_scores = score_texts(docs, model).collect()
    materialized_dfs = []
    monkeypatch.setattr(
        language_model,
        "stored",
        lambda df: materialized_dfs.append(stored(df)) or materialized_dfs[-1],
    )
    monkeypatch.setattr(
        language_model,
        "share",
        MagicMock(side_effect=AssertionError("The model was broadcast")),
    )
    monkeypatch.setattr(language_model, "_SHARD_BYTES", 48 << 20, raising=False)
    monkeypatch.setattr(language_model, "_BUNDLES_PER_TASK", 1, raising=False)
    fake_64mb_model = replace(model, cells=8 << 20)

    assert_same_rows(score_texts(docs, fake_64mb_model), broadcast_scores)
    assert max(len(str(row)) for df in materialized_dfs for row in df.collect()) < 4000
    assert score_texts(documents([]), fake_64mb_model).collect() == []


def test_empty_tables(documents):
    model = train_language_model(documents([]))

    assert score_texts(documents([]), model).collect() == []
    assert_same_rows(
        score_texts(documents([(1, "a b"), (2, None)]), model),
        [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)],
    )


def test_query_approximates_reference_and_beats_unigram_baseline_on_held_out_data(
    spark, small_dir, sample_documents
):
    train_rows = [
        row for row in sample_documents if zlib.crc32(str(row[0]).encode()) % 7 != 2
    ]
    expected = sorted(reference_scores(sample_documents, train_rows))

    rows = sorted(queries.language_model_scores(spark, small_dir).collect())

    exact_columns = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in rows
    ]
    assert_same_rows(exact_columns, [row[:4] for row in expected])
    assert {row.train_tokens for row in rows} == {
        sum(len(ngrams(text)) for _, text in train_rows)
    }
    assert [row.doc_id for row in rows if not row.held_out] == sorted(
        doc_id for doc_id, _ in train_rows
    )
    assert (
        np.mean(
            [
                abs(row.score / expected_row[4] - 1)
                for row, expected_row in zip(rows, expected)
            ]
        )
        < 0.01
    )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.8
