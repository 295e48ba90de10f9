"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import id_order, edge_case_documents, generate_text
from tests.support.compare import assert_same_rows
from waybill.llm import queries, star_search
from waybill.llm.minhash import MinHasher
from waybill.llm.near_dedup import drop_near_duplicates, find_near_copies


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_near_dedup(rows, threshold_pct):
    shingle_sets = [shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= threshold_pct * (
                len(left) + len(right) - intersection_size
            ):
                for member in (merged := clusters[i] | clusters[j]):
                    clusters[member] = merged
    min_ids = [
        min((rows[member][0] for member in cluster), key=id_order)
        for cluster in clusters
    ]
    return [
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def near_duplicate_documents():
    """Return variants of a text above and below the threshold, a chain of overlaps, and a pair at exactly 0.8 Jaccard."""
    rng = random.Random(1)
    base_words = generate_text(30, 120).split()
    variants = [
        [f"x{i}" if i in positions else word for i, word in enumerate(base_words)]
        for positions in _random_edit_positions(rng)
    ]
    chain_words = generate_text(31, 300).split()
    pair_words = generate_text(32, 24).split()
    texts = [
        *variants,
        *(chain_words[i : i + 100] for i in range(0, 120, 8)),
        pair_words,
        pair_words[:20],
        pair_words[:16],
    ]
    return list(zip(rng.sample(range(1000, 9000), len(texts)), map(" ".join, texts)))


def _random_edit_positions(rng):
    return [set(rng.sample(range(0, 120, 10), rng.randint(0, 6))) for _ in range(150)]


def test_signatures_estimate_jaccard_similarity():
    hasher = MinHasher(0.8)
    words = generate_text(1, 2000).split()
    texts = [" ".join(words[:1500]), " ".join(words[500:])]

    left_signature, right_signature = hasher.signatures(hasher.sets(pa.array(texts)))

    assert (left_signature == right_signature).mean() == pytest.approx(0.5, abs=0.12)
    assert (1 - 0.8**5) ** hasher.bands <= 1e-6


def test_edge_cases_and_multi_block_stars_match_reference(documents):
    rows = edge_case_documents() + near_duplicate_documents()
    assert_same_rows(
        find_near_copies(documents(rows), block_shingles=8 * 1024),
        reference_near_dedup(rows, 80),
    )


@pytest.fixture
def sets_sent(monkeypatch):
    """Record how many shingle sets each search pass sends to its comparison tiles."""
    counts, original_search = [], star_search._search

    def search_spy(tiles, *args):
        counts.append(tiles.count())
        return original_search(tiles, *args)

    monkeypatch.setattr(star_search, "_search", search_spy)
    return counts


def test_prunes_cross_block_comparisons_for_pages_just_below_threshold(
    documents, sets_sent
):
    template = generate_text(40, 104)
    pages = [
        f"{template} {' '.join(f'own{page}-{i}' for i in range(15))}"
        for page in range(200)
    ]
    rows = list(enumerate([*pages, *(f"{page} more" for page in pages[:100])]))

    assert_same_rows(
        find_near_copies(documents(rows), block_shingles=8 * 1024),
        reference_near_dedup(rows, 80),
    )
    leader_pass_count, cross_block_count = sets_sent
    assert cross_block_count <= leader_pass_count


def test_template_only_document_links_pages_across_blocks(documents):
    template = generate_text(40, 104)
    pages = [
        f"{template} {' '.join(f'own{page}-{i}' for i in range(15 + page % 15))}"
        for page in range(120)
    ]
    # Texts with duplicates become the star leaders, so the template is a member of only one block.
    rows = list(enumerate([*pages, *pages, template]))

    assert_same_rows(
        find_near_copies(documents(rows), block_shingles=8 * 1024),
        reference_near_dedup(rows, 80),
    )


def test_dedup_keeps_one_unmodified_row_per_cluster(documents):
    text = generate_text(1, 100)
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (None, text),
        (None, "alone"),
        (5, None),
        (6, ""),
        (4, "other"),
    ]

    deduped_df = drop_near_duplicates(documents(rows))

    assert_same_rows(
        deduped_df,
        documents([(3, text), (None, "alone"), (5, None), (6, ""), (4, "other")]),
    )


def test_empty_input_returns_no_rows(documents):
    assert find_near_copies(documents([])).collect() == []


def test_query_matches_reference_on_sample_data(spark, small_dir, sample_documents):
    assert_same_rows(
        queries.near_dedup(spark, small_dir), reference_near_dedup(sample_documents, 85)
    )
