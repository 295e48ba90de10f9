"""Queries that run each operator on the tables in a data directory, using production settings."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.bpe import encode_and_decode
from waybill.llm.decontamination import find_contamination
from waybill.llm.documents import in_fold
from waybill.llm.exact_dedup import find_exact_copies
from waybill.llm.html_extraction import extract_main_text
from waybill.llm.language_model import score_texts, train_language_model
from waybill.llm.line_dedup import remove_repeated_lines
from waybill.llm.near_dedup import find_near_copies
from waybill.llm.quality import (
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from waybill.llm.substring_dedup import remove_repeated_substrings
from waybill.llm.tables import (
    has_held_out_label,
    read_corpus_table,
    read_training_labels,
)
from waybill.llm.token_counts import count_tokens
from waybill.llm.vocabulary import tokenizer_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
MIN_QUALITY_SCORE = 0.3


def reference_sql() -> dict[str, str]:
    """Return DuckDB reference SQL by query name, where available. It defines results and is not built to scale."""
    sql_files = (files("waybill.llm") / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), window_lines=3
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents; return removal counts and a hash of the remainder."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed a 2,048-token context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a fifth of the labels from training."""
    statistics = compute_document_statistics(
        read_corpus_table(spark, data_dir, "documents")
    )
    model = fit_quality_model(statistics, read_training_labels(spark, data_dir))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(statistics, model).select(
        "doc_id", has_held_out_label().alias("held_out"), "score", predicted
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return find_exact_copies(read_corpus_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 hashes of the token ids and the decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_and_decode(
        docs, tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.85."""
    return find_near_copies(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85, shingle_words=5
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained with one of seven folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_language_model(docs.where(~held_out), order=3)
    train_tokens = F.lit(model.smoothing.tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
