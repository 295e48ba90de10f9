"""Find connected components of near-duplicates within candidate stars, one bounded tile at a time.

A star is a ``leader`` plus every ``node`` in the LSH buckets it leads. Each block of a star is first
searched together with the leader. This fully resolves a single-block star, and usually merges a large
one into one component. Otherwise, two members from different blocks are compared only if an edge
between them would be both new and possible:

- *New*: at least one of them is outside the star's largest component (``_LOOSE``).
- *Possible*: at least one of them has few enough exclusive shingles to match a node with equally many
  (``_CLOSE``). A node's exclusive shingles (counted in ``private``) occur in no other component, so they
  lower the similarity of every new edge. Pages that share only a template fail this check and are
  never compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    from_binary_array,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    run_start_mask,
)
from waybill.llm.minhash import MinHasher, ShingleSets
from waybill.llm.shuffles import stored
from waybill.llm.tasks import (
    Columns,
    map_batches,
    iter_chunk_ranges,
    iter_group_batches,
)
from waybill.operators.components import connected_components
from waybill.operators.joins import skew_join

# Each node counts as at least this many shingles, which also bounds the number of nodes per block.
_MIN_NODE_WEIGHT = 1024
_CHUNK_BYTES = 8 << 20
# Bit flags for the `kind` column; see the module docstring.
_LOOSE, _CLOSE = 1, 2


def find_star_components(
    stars: DataFrame, sets: DataFrame, hasher: MinHasher, block_shingles: int
) -> DataFrame:
    """Return the component ``root`` of each ``node`` connected to a smaller node by edges within stars.

    ``stars`` has ``leader``, ``node`` and ``n_shingles``, and ``sets`` has ``node``, ``shingles`` and ``signature``.
    """
    block_counts = stars.groupBy("leader").agg(_block_count(block_shingles))
    roots = connected_components(
        _search(_build_leader_tiles(stars, block_counts), sets, hasher)
    )
    multi_block_stars = block_counts.where("blocks > 1")
    if multi_block_stars.isEmpty():
        return roots
    members = _find_split_star_members(
        skew_join(stars, multi_block_stars, "leader", "semi"), roots
    )
    if members.isEmpty():
        return roots
    tiles = _build_cross_block_tiles(
        _filter_link_candidates(members, sets, hasher.threshold), block_shingles
    )
    return connected_components(roots.union(_search(tiles, sets, hasher)))


def _block_count(block_shingles: int) -> Column:
    return F.ceil(
        F.sum(F.greatest("n_shingles", F.lit(_MIN_NODE_WEIGHT))) / block_shingles
    ).alias("blocks")


def _block() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("blocks"))


def _build_leader_tiles(stars: DataFrame, block_counts: DataFrame) -> DataFrame:
    members = skew_join(stars, block_counts, "leader").select(
        "leader", "node", _block().alias("tile")
    )
    leaders = block_counts.selectExpr(
        "leader", "leader AS node", "explode(sequence(0, blocks - 1))"
    )
    return members.union(leaders).selectExpr(
        "*", "node AS label", "node != leader AS is_loose"
    )


def _find_split_star_members(stars: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of stars that span multiple components, with their component ``label`` and ``is_loose`` flag."""
    with_roots = stars.join(roots, "node", "left")
    members = stored(
        with_roots.select(*stars.columns, F.coalesce("root", "node").alias("label"))
    )
    component_sizes = members.groupBy("leader", "label").count().groupBy("leader")
    star_stats = component_sizes.agg(
        F.max(F.struct("count", "label"))["label"].alias("largest"),
        F.count("*").alias("parts"),
    )
    split_members = skew_join(members, star_stats.where("parts > 1"), "leader")
    return stored(
        split_members.selectExpr(*members.columns, "label != largest AS is_loose")
    )


def _filter_link_candidates(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep members with few enough exclusive shingles to form a new edge in their star, and add ``kind`` flags."""

    def can_reach_threshold(other_exclusive_col: str) -> Column:
        max_overlap = F.col("n_shingles") - F.col("private")
        min_union = F.col("n_shingles") + F.col(other_exclusive_col)
        return max_overlap * threshold.denominator >= min_union * threshold.numerator

    exclusive_counts = _count_exclusive_shingles(
        sets.select("node", "shingles").join(
            members.select("node", "label").distinct(), "node"
        )
    )
    with_counts = stored(
        members.join(exclusive_counts, "node", "left").fillna({"private": 0})
    )
    min_counts = with_counts.groupBy("leader").agg(F.min("private").alias("fewest"))
    flags = _LOOSE * F.col("is_loose").cast("int") + _CLOSE * can_reach_threshold(
        "private"
    ).cast("int")
    return (
        skew_join(with_counts, min_counts, "leader")
        .where(can_reach_threshold("fewest"))
        .withColumn("kind", flags)
    )


def _count_exclusive_shingles(labelled_sets: DataFrame) -> DataFrame:
    """Count the shingles of each ``node`` that occur under no other ``label``, omitting nodes with none."""
    occurrences = map_batches(
        labelled_sets,
        _emit_shingle_occurrences,
        "shingle long, node long, label long, is_shared boolean",
    )
    is_shared = F.bool_or("is_shared") | (F.min("label") != F.max("label"))
    shared_shingles = (
        occurrences.groupBy("shingle")
        .agg(is_shared.alias("is_shared"))
        .where("is_shared")
    )
    exclusive_shingles = skew_join(
        occurrences.where("NOT is_shared"), shared_shingles, "shingle", "anti"
    )
    return exclusive_shingles.groupBy("node").agg(F.count("*").alias("private"))


def _emit_shingle_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Emit one row per shingle per set, collapsing shingles with multiple labels in a chunk to a single row."""
    for batch in batches:
        for start, end in iter_chunk_ranges(batch["shingles"], _CHUNK_BYTES):
            shingles, offsets = from_binary_array(
                batch["shingles"][start:end], np.int64
            )
            order = np.argsort(shingles)
            shingles, row_indices = (
                shingles[order],
                start + offsets_to_row_indices(offsets)[order],
            )
            nodes, labels = (
                batch[name].to_numpy()[row_indices] for name in ("node", "label")
            )
            is_run_start = run_start_mask(shingles)
            is_shared = (
                row_sums(run_start_mask(shingles, labels), run_offsets(is_run_start))
                > 1
            )[np.cumsum(is_run_start) - 1]
            emit_mask = is_run_start | ~is_shared
            yield [column[emit_mask] for column in (shingles, nodes, labels, is_shared)]


def _build_cross_block_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Split each star into blocks by ``kind``, and pair blocks whose combined flags are ``_LOOSE | _CLOSE``."""
    block_counts = members.groupBy("leader", "kind").agg(_block_count(block_shingles))
    other_counts = block_counts.selectExpr(
        "leader", "kind AS other_kind", "blocks AS other_blocks"
    )
    kind_pairs = stored(
        block_counts.join(other_counts, "leader").where(
            f"(kind | other_kind) = {_LOOSE | _CLOSE}"
        )
    )
    paired = skew_join(members, kind_pairs, ["leader", "kind"])
    paired = paired.selectExpr(
        "*", "explode(sequence(0, other_blocks - 1)) AS other_block"
    )
    block_key = F.shiftleft(_block(), 2) + F.col("kind")
    other_key = F.shiftleft("other_block", 2) + F.col("other_kind")
    return paired.withColumn(
        "tile",
        F.shiftleft(F.least(block_key, other_key), 32)
        + F.greatest(block_key, other_key),
    )


def _search(tiles: DataFrame, sets: DataFrame, hasher: MinHasher) -> DataFrame:
    """Co-locate and match each tile's shingle sets, returning each relabelled ``node`` with its smaller ``label``."""

    def merge_tile_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, offsets in iter_group_batches(batches, ["leader", "tile"]):
            batch_sets = ShingleSets(*from_binary_array(rows["shingles"], np.uint64))
            signatures = from_binary_array(rows["signature"], "<u4")[0].reshape(
                len(rows), hasher.size
            )
            old_labels = rows["label"].to_numpy()
            labels = old_labels.copy()
            for start, end in pairwise(offsets):
                labels[start:end] = hasher.connect(
                    batch_sets.between(start, end),
                    signatures[start:end],
                    old_labels[start:end],
                )
            changed = labels != old_labels
            yield rows["node"].to_numpy()[changed], labels[changed]

    tiles_with_sets = skew_join(
        tiles.select("leader", "tile", "is_loose", "node", "label"), sets, "node"
    )
    sorted_tiles = tiles_with_sets.repartition("leader", "tile").sortWithinPartitions(
        "leader", "tile", "is_loose", "label", "node"
    )
    return stored(
        map_batches(sorted_tiles, merge_tile_components, "node long, label long")
    )
