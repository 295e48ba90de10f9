"""Tests for the quality classifier and its components."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import edge_case_documents, generate_text
from waybill.llm import queries
from waybill.llm.quality import (
    FourierFeatures,
    compute_document_statistics,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from waybill.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics


@pytest.fixture
def labels(table):
    return lambda rows: table(rows, doc_id="int64", quality="int32")


def low_quality_text(seed):
    # Synthetic text, deliberately corrupted.
    text = generate_text(seed, 60 + seed % 50)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        "buy " * (60 + seed % 50),
    ][seed % 3]


def test_statistics_match_hand_computed_values():
    stats = dict(
        zip(
            STATISTIC_NAMES,
            compute_text_statistics(pa.array(["Go go 42!\nGo go 42!"]))[0],
        )
    )

    assert np.expm1([stats["word_count"], stats["line_length"]]) == pytest.approx(
        [6, 9]
    )
    ratios = [
        stats[name] ** 2
        for name in (
            "distinct_words",
            "doubled_words",
            "repeated_lines",
            "capitals",
            "digits",
        )
    ]
    assert ratios == pytest.approx([2 / 6, 2 / 6, 1 / 2, 2 / 19, 4 / 19])


def test_statistics_are_independent_of_batching():
    texts = [text for _, text in edge_case_documents()]
    unbatched_stats = [
        compute_text_statistics(pa.array([text], "string"))[0] for text in texts
    ]
    assert np.array_equal(compute_text_statistics(pa.array(texts)), unbatched_stats)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000)(points)[:, :-1]

    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_regression_pools_violators_by_weight():
    points, means = fit_isotonic_curve(
        np.arange(5.0), np.array([1, 1, 0, 3, 2.0]), np.array([0, 1, 0, 0, 2.0])
    )
    assert (points.tolist(), means.tolist()) == ([0, 1, 3, 4], [0, 0.25, 0.25, 1])


def test_drops_unlabelled_low_quality_rows_and_scores_edge_cases(documents, labels):
    rows = [
        (
            100 + seed,
            generate_text(seed, 60 + seed % 50) if seed % 4 else low_quality_text(seed),
        )
        for seed in range(240)
    ]
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in rows[:160]] + [
        (101, 1),
        (None, 0),
        (5, None),
        (-7, 0),
    ]
    docs = documents(rows + edge_case_documents())
    stats_df = compute_document_statistics(docs)

    model = fit_quality_model(stats_df, labels(label_rows), features=128)

    scores = score_quality(stats_df, model).collect()
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    filtered_df = drop_low_quality(documents(rows[160:]), model, 0.3)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id, _ in rows[160:] if doc_id % 4
    ]


@pytest.mark.parametrize("known, score", [([], 0.5), ([(1, 1)], 1.0)])
def test_score_is_constant_with_too_few_labels(documents, labels, known, score):
    stats_df = compute_document_statistics(documents([(1, "some text"), (2, None)]))
    model = fit_quality_model(stats_df, labels(known), features=16)
    assert [row.score for row in score_quality(stats_df, model).collect()] == [
        score,
        score,
    ]


def test_empty_input_returns_no_rows(documents, labels):
    stats_df = compute_document_statistics(documents([]))
    assert (
        score_quality(stats_df, fit_quality_model(stats_df, labels([(1, 1)]))).collect()
        == []
    )


def test_query_is_accurate_on_held_out_data(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{large_dir}/labels.parquet").to_pylist()
    }

    rows = queries.quality_scores(spark, large_dir).collect()

    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.95 * len(predictions)
