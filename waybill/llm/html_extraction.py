"""Extract the main text of web pages by detecting and removing each host's template.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings shared
by distinct pages. Blocks covered by these substrings are dropped as template; unique blocks are kept.

Repetition alone gives both false negatives and false positives: ads and comments differ on every page,
and articles quote each other. Markup is therefore used as a second signal. Blocks marked as boilerplate
are dropped even if unique, and article blocks are dropped only if nearly every page of the host repeats
them. Without article markup, runs of unique blocks are kept if they share the longest run's DOM subtree.

Large hosts are hash-partitioned into shards of bounded size, each a representative sample of the template.
The task count scales with the measured HTML size, so the data per task does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    duplicate_mask,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from waybill.llm.documents import text_or_empty
from waybill.llm.html_blocks import Zone, extract_blocks
from waybill.llm.shuffles import repartition_by_hash, stored
from waybill.llm.tasks import Columns, map_batches, map_texts, iter_group_batches
from waybill.llm.words import split_words
from waybill.operators.joins import skew_join

# Per zone, the minimum (count, fraction) of a shard's pages that must contain a substring for it to be template.
_TEMPLATE_THRESHOLDS = {
    Zone.FURNITURE: (2, 0.0),
    Zone.UNMARKED: (2, 0.5),
    Zone.MAIN: (3, 0.6),
    Zone.ARTICLE: (8, 0.9),
}
_COVERAGE_THRESHOLD = 0.8
# A page with less than this fraction of unique content is treated as a near-duplicate.
_UNIQUE_RATIO_THRESHOLD = 0.1
_MAX_BROADCAST_HOSTS = 1_000_000
_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"


def extract_main_text(
    pages: DataFrame,
    min_repeat_tokens: int = 8,
    shard_pages: int = 256,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``page_id``, ``url`` and ``html``.

    Blocks are joined with a blank line; null, empty and contentless pages yield an empty string. A repeated
    substring must span at least ``min_repeat_tokens`` words and tags. Pages with identical content count
    once in template detection, and a page whose content is almost all repeated is a near-duplicate and
    keeps that content. Pages without a host are processed individually. IDs may be null or duplicated,
    and other columns are ignored. A shard holds about ``shard_pages`` pages or ``shard_bytes`` of HTML,
    whichever limit is reached first; an oversized page is still processed in full.
    """
    if min_repeat_tokens < 1:
        raise ValueError("A repeat needs at least one token")
    hostname = F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    page_hash = F.xxhash64("page_id", "url", "text")
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").alias("text"),
    )
    df = df.withColumns(
        {
            "host": F.when(hostname != "", F.xxhash64(hostname)).otherwise(page_hash),
            "page_hash": page_hash,
        }
    )

    shard_fraction = F.greatest(
        F.octet_length("text") / shard_bytes, F.lit(1 / shard_pages)
    )
    size_aggs = F.ceil(F.sum(shard_fraction)).alias("shards"), F.sum(
        F.octet_length("text")
    ).alias("n_bytes")
    host_stats_df = stored(df.groupBy("host").agg(*size_aggs))
    n_large_hosts, n_bytes = host_stats_df.agg(
        F.count_if(F.col("shards") > 1), F.sum("n_bytes")
    ).first()
    large_hosts_df = host_stats_df.where("shards > 1").select("host", "shards")
    if n_large_hosts <= _MAX_BROADCAST_HOSTS:
        large_hosts_df = F.broadcast(large_hosts_df)
    parsed_df = map_texts(
        df,
        _parse_pages,
        "blocks array<string>, tags array<string>, paths array<string>, zones array<byte>",
    )
    shard_id = F.pmod("page_hash", F.coalesce("shards", F.lit(1)))
    sharded_df = (
        skew_join(parsed_df, large_hosts_df, "host", "left")
        .withColumn("shard", shard_id)
        .drop("page_hash", "shards")
    )

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, offsets in iter_group_batches(batches, ["host", "shard"]):
            texts = [
                text
                for start, end in pairwise(offsets)
                for text in _extract_shard_texts(batch[start:end], min_repeat_tokens)
            ]
            yield batch["page_id"], batch["url"], texts

    partitioned_df = repartition_by_hash(
        sharded_df, ["host", "shard"], (n_bytes or 0) // shard_bytes
    ).sortWithinPartitions("host", "shard")
    return map_batches(
        partitioned_df, extract_texts, "page_id long, url string, text string"
    )


def _parse_pages(pages: pa.Array) -> Columns:
    parsed = [
        extract_blocks(page.decode("utf-8-sig", "replace"))
        for page in pages.cast(pa.large_binary()).to_pylist()
    ]
    blocks = [block for page in parsed for block in page]
    offsets = lengths_to_offsets(list(map(len, parsed)))
    dtypes = pa.string(), pa.string(), pa.string(), pa.int8()
    return [
        to_list_array(pa.array([block[i] for block in blocks], dtype), offsets)
        for i, dtype in enumerate(dtypes)
    ]


def _extract_shard_texts(shard: pa.RecordBatch, min_repeat_tokens: int) -> list[str]:
    """Return the text of each page in a shard, with template and boilerplate blocks removed."""
    blocks, tags, paths, zones = (
        shard[name].flatten() for name in ("blocks", "tags", "paths", "zones")
    )
    page_offsets = lengths_to_offsets(shard["blocks"].value_lengths().to_numpy())
    texts = blocks.to_numpy(zero_copy_only=False)
    zones = zones.to_numpy()
    is_content = zones != Zone.FURNITURE
    block_to_page = offsets_to_row_indices(page_offsets)

    def join_blocks(mask: np.ndarray) -> list[str]:
        return [
            "\n\n".join(compress(texts[start:end], mask[start:end]))
            for start, end in pairwise(page_offsets)
        ]

    content_to_id: dict[str, int] = {}
    content_ids = np.array(
        [
            content_to_id.setdefault(content, len(content_to_id))
            for content in join_blocks(is_content)
        ]
    )
    tokens = split_words(pc.binary_join_element_wise(tags, blocks, " "))
    support = repeat_support(
        tokens.hashes(), tokens.bounds[page_offsets], content_ids, min_repeat_tokens
    )

    min_support = np.array(
        [
            max(count, fraction * len(content_to_id))
            for count, fraction in map(_TEMPLATE_THRESHOLDS.get, Zone)
        ]
    )
    word_counts = np.diff(tokens.bounds - split_words(tags).bounds)
    covered_cumsum = lengths_to_offsets(
        support >= min_support[zones][offsets_to_row_indices(tokens.bounds)]
    )
    is_template = (
        covered_cumsum[tokens.bounds[1:]]
        - covered_cumsum[tokens.bounds[1:] - word_counts]
        >= _COVERAGE_THRESHOLD * word_counts
    )
    is_unique = is_content & ~is_template
    is_near_duplicate = row_sums(
        word_counts * is_unique, page_offsets
    ) < _UNIQUE_RATIO_THRESHOLD * row_sums(word_counts * is_content, page_offsets)
    keep_mask = np.where(is_near_duplicate[block_to_page], is_content, is_unique)

    for page_idx in np.unique(block_to_page[keep_mask & (zones != Zone.ARTICLE)]):
        span = slice(*page_offsets[page_idx : page_idx + 2])
        keep_mask[span] &= _main_content_mask(
            keep_mask[span],
            word_counts[span],
            tags[span].to_pylist(),
            paths[span].to_pylist(),
        )
    return join_blocks(keep_mask)


def _main_content_mask(
    keep_mask: np.ndarray, word_counts: np.ndarray, tags: list[str], paths: list[str]
) -> list[bool]:
    """Flag the blocks under the DOM path of the page's longest run of kept blocks, or of any run with an ``<h1>``."""
    keep_indices = np.flatnonzero(keep_mask)
    runs = np.split(keep_indices, np.flatnonzero(np.diff(keep_indices) > 1) + 1)
    longest_run = max(runs, key=lambda run: word_counts[run].sum())
    main_runs = (
        run for run in runs if run is longest_run or any("<h1>" in tags[i] for i in run)
    )
    container_paths = tuple(
        "".join(commonprefix([paths[i] for i in run]).rpartition("/")[:2])
        for run in main_runs
    )
    return [path.startswith(container_paths) for path in paths]


def repeat_support(
    tokens: np.ndarray, offsets: np.ndarray, content_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return, for each token, the highest document frequency of any ``ngram_size``-token substring covering it.

    ``content_ids`` assigns an ID to each page; pages that share an ID count as one document.
    """
    suffixes, is_group_start = suffix_array(tokens, ngram_size)
    page_indices = offsets_to_row_indices(offsets)[suffixes]
    repeat_indices = np.flatnonzero(
        duplicate_mask(is_group_start)
        & (suffixes + ngram_size <= offsets[page_indices + 1])
    )
    suffixes = suffixes[repeat_indices]
    ngram_ids = np.cumsum(is_group_start)[repeat_indices]
    occurrences = np.sort(ngram_ids << 32 | content_ids[page_indices[repeat_indices]])
    doc_freqs = np.bincount(occurrences[run_start_mask(occurrences)] >> 32)[ngram_ids]
    support = np.zeros(len(tokens), np.int64)
    for shift in range(ngram_size):
        support[suffixes + shift] = np.maximum(support[suffixes + shift], doc_freqs)
    return support


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling.

    Returns the sorted suffix positions and a mask marking the start of each group with the same prefix.
    """
    keys, sorted_depth = tokens, 1
    while True:
        suffixes = np.argsort(keys)
        is_group_start = run_start_mask(keys[suffixes])
        step = min(sorted_depth, depth - sorted_depth)
        if not step:
            return suffixes, is_group_start
        ranks = np.zeros(len(tokens) + step, np.int64)
        ranks[suffixes] = np.cumsum(is_group_start)
        keys = ranks[:-step] << 32 | ranks[step:]
        sorted_depth = sorted_depth + step
