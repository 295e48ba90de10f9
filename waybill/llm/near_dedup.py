"""Cluster near-duplicate documents with MinHash LSH, without enumerating the pairs in a cluster.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. The minimum node of each LSH bucket is its leader. A *star* is a leader plus all nodes in the buckets
   it leads, so any two nodes that share a band appear together in at least one star.
3. Each task processes a bounded tile of a star, filters by signature, verifies on the full sets, and emits
   one edge per node. :mod:`waybill.llm.star_search` splits large stars into tiles without losing matches.
4. Large-star and small-star iterations compute connected components from the edges.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import to_binary_array, to_list_array
from waybill.llm.documents import document_key, to_keyed_rows, text_or_empty
from waybill.llm.minhash import MinHasher
from waybill.llm.shuffles import stored
from waybill.llm.star_search import find_star_components
from waybill.llm.tasks import Columns, map_texts
from waybill.operators.joins import skew_join

BLOCK_SHINGLES = 1 << 20


def find_near_copies(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle yields one
    shingle; a null or blank text yields none and never matches. Every match is verified on the full
    sets of 64-bit shingle hashes, and the false negative rate at the threshold is about one in a million.
    Rows with duplicate ids are each evaluated on their own text. ``block_shingles`` bounds per-task memory.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component, null
    only if all its ids are null) and ``kept`` (whether ``doc_id`` equals ``component_id``).
    """
    clustered = _cluster_documents(
        docs, MinHasher(threshold, shingle_words), block_shingles
    )
    result = clustered.select(
        "document.doc_id", "n_shingles", F.col("keeper.doc_id").alias("component_id")
    )
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_copies` cluster, choosing the smallest id, even if ids repeat."""
    clustered = _cluster_documents(
        docs, MinHasher(threshold, shingle_words), block_shingles
    )
    # A null row is a tombstone for its document. An anti join would cost an extra shuffle of all texts.
    tombstones = clustered.where("document != keeper").selectExpr(
        "document", "NULL AS row"
    )
    agg_exprs = F.first("row").alias("row"), F.bool_and(F.col("row").isNotNull()).alias(
        "stays"
    )
    return (
        to_keyed_rows(docs)
        .union(tombstones)
        .groupBy("document")
        .agg(*agg_exprs)
        .where("stays")
        .select("row.*")
    )


def _cluster_documents(
    docs: DataFrame, hasher: MinHasher, block_shingles: int
) -> DataFrame:
    """Return each row's ``document``, ``n_shingles`` and ``keeper`` (the minimum document key in its component)."""
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    sketches = stored(
        map_texts(
            texts,
            partial(_compute_sketches, hasher),
            "n_shingles long, digest binary, bands array<long>",
        )
    )
    nodes = stored(_assign_node_ids(sketches))
    stars = stored(_build_candidate_stars(nodes))
    sets = stored(_compute_member_shingles(texts, nodes, stars, hasher))
    roots = find_star_components(stars, sets, hasher, block_shingles)
    components = nodes.join(roots, "node", "left").select(
        "digest", "document", F.coalesce("root", "node").alias("root")
    )
    canonical_docs = skew_join(
        components,
        components.groupBy("root").agg(F.min("document").alias("keeper")),
        "root",
    )
    return skew_join(
        sketches, canonical_docs.select("digest", "keeper"), "digest", "left"
    ).select("document", "n_shingles", F.coalesce("keeper", "document").alias("keeper"))


def _compute_sketches(hasher: MinHasher, texts: pa.Array) -> Columns:
    sets = hasher.sets(texts)
    digests = [
        xxhash.xxh3_128_digest(shingles)
        for shingles in np.split(sets.shingles, sets.bounds[1:-1])
    ]
    keys = hasher.band_keys(hasher.signatures(sets)).view(np.int64)
    return (
        np.diff(sets.bounds),
        digests,
        to_list_array(keys.ravel(), np.arange(len(keys) + 1) * hasher.bands),
    )


def _assign_node_ids(sketches: DataFrame) -> DataFrame:
    """Assign a node id to each distinct non-empty shingle set.

    A heavily duplicated set is likely the original of its variants, so it gets a lower id to make it their leader.
    """
    frequency_rank = 63 - F.floor(F.log2("copies"))
    return (
        sketches.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("document").alias("document"),
            F.first("bands").alias("bands"),
            F.count("*").alias("copies"),
        )
        .withColumn(
            "node", F.shiftleft(frequency_rank, 57) + F.monotonically_increasing_id()
        )
    )


def _build_candidate_stars(nodes: DataFrame) -> DataFrame:
    """Pair each ``leader`` with every other ``node`` in the buckets it leads, including that node's ``n_shingles``."""
    node_bands = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    buckets = (
        node_bands.groupBy("band")
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
        .where("size > 1")
    )
    members = skew_join(node_bands, buckets, "band").where("node != leader")
    return members.select("leader", "node", "n_shingles").distinct()


def _compute_member_shingles(
    texts: DataFrame, nodes: DataFrame, stars: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Recompute shingle sets and signatures for star members only, since full sets are larger than their texts."""

    def compute_sets_and_signatures(texts: pa.Array) -> Columns:
        sets = hasher.sets(texts)
        return to_binary_array(*sets), to_binary_array(
            hasher.signatures(sets).ravel(), np.arange(len(texts) + 1) * hasher.size
        )

    members = stars.select(
        F.explode(F.array("leader", "node")).alias("node")
    ).distinct()
    member_docs = nodes.join(members, "node", "semi").select("document", "node")
    member_texts = (
        skew_join(texts, member_docs, "document")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return map_texts(
        member_texts, compute_sets_and_signatures, "shingles binary, signature binary"
    )
