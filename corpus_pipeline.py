"""Pipeline that filters, deduplicates and tokenizes raw documents into a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All
but the last return a subset of the rows of ``docs``, preserving any extra columns. Every stage treats
null text as empty, never truncates text, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waybill.llm.bpe import encode_texts
from waybill.llm.decontamination import drop_contaminated
from waybill.llm.exact_dedup import drop_exact_duplicates
from waybill.llm.near_dedup import drop_near_duplicates
from waybill.llm.quality import (
    compute_document_statistics,
    drop_low_quality,
    fit_quality_model,
)
from waybill.llm.queries import ENCODING_TOKENIZER, MIN_QUALITY_SCORE
from waybill.llm.shuffles import stored
from waybill.llm.tables import read_corpus_table, read_training_labels
from waybill.llm.vocabulary import tokenizer_path
from waybill.session import build_session, session_settings, shuffle_settings
from waybill.sources.files import HadoopFileSystem
from waybill.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the classifier on labelled documents and drop low-quality rows. Keep all rows if there are no labels."""
    model = fit_quality_model(
        compute_document_statistics(docs), read_training_labels(spark, sf_dir)
    )
    return drop_low_quality(docs, model, MIN_QUALITY_SCORE)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (smallest id, nulls last). Texts with no words are not clustered."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row. ``waybill.llm.bpe.decode_texts`` restores the text."""
    return encode_texts(docs, tokenizer_path(ENCODING_TOKENIZER))


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("minhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training corpus."
    )
    parser.add_argument(
        "corpus", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder for the table of doc_id and token_ids"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session("waybill-corpus")
    input_bytes = HadoopFileSystem(spark).total_size(
        table_path(args.corpus, "documents")
    )
    with session_settings(spark, shuffle_settings(spark, input_bytes)):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
