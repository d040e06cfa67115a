"""Queries that run the operators on the ``documents``, ``labels``, ``benchmark`` and ``conversations`` tables.

Each query takes a Spark session and the folder containing the tables, and returns one row per document or
conversation. Queries that train on labels hold out a fixed split, so the result can also be used for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.chat import format_reply_trees
from closebook.llm.decontamination import contamination_report, find_leaks
from closebook.llm.language import fit_language_model, identify_languages
from closebook.llm.near_duplicates import near_duplicate_groups
from closebook.llm.odd_sketch import Similarity
from closebook.llm.pieces import PieceModel, encode_texts
from closebook.llm.pii import find_personal_data, fit_pii_model
from closebook.llm.pii_candidates import BASE_KINDS
from closebook.llm.pii_examples import generate_synthetic_examples
from closebook.llm.quality_classifier import fit_quality_model, score_quality
from closebook.llm.quality_rules import (
    compute_adaptive_limits,
    apply_quality_limits,
    compute_text_stats,
    sketch_signals,
)
from closebook.llm.reply_trees import link_turns
from closebook.llm.sharding import assign_shards, shard_of
from closebook.llm.toxicity import fit_toxicity_model, score_toxicity
from closebook.sources.scratch import materialize

SHARDS = 40
RECORD_HEADER_BYTES = 16
GOOD_SCORE_THRESHOLD = 0.3
TOXIC_SCORE_THRESHOLD = 0.7
NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=3, threshold=0.85)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of the base spans, and all spans as ``kind:start:end``."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return find_personal_data(
        docs, fit_pii_model(generate_synthetic_examples(docs))
    ).select(
        "doc_id",
        *(count_spans(base_spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(base_spans)).cast("long").alias("n_added"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains at least 80% of a benchmark item's five-word shingles, and which item."""
    docs = read_table(spark, folder, "documents")
    return contamination_report(
        docs, find_leaks(docs, read_table(spark, folder, "benchmark"))
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document and its spans, training on 75% of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as one training text, with a loss mask over the assistant's messages."""
    chats = format_reply_trees(link_turns(read_table(spark, folder, "conversations")))
    return chats.select(F.col("tree_id").alias("conv_id"), "formatted", "loss_mask")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's text statistics and check them against the limits for its language and source."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "lang", "source", "text"
    )
    text_stats = materialize(compute_text_stats(docs).drop("text"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = apply_quality_limits(
        text_stats, compute_adaptive_limits(sketch_signals(text_stats))
    )
    return results.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on the labels of 80% of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted_label(GOOD_SCORE_THRESHOLD),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents"), NEAR_DUPLICATE_SIMILARITY
    )
    return groups.select(
        F.col("document.id").alias("doc_id"), "n_shingles", "component_id", "kept"
    )


def sentence_pieces(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether decoding restores the original text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, PieceModel.load(model_path)).drop("text")


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's record size, checksum, shard and slot, and its shard after adding one more shard."""
    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = assign_shards(records, SHARDS, ties=("text_crc32", "size"))
    new_shard = shard_of("doc_id", SHARDS + 1)
    return sharded_df.select(
        *records.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        new_shard.alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic sentences, training on two thirds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _in_fold(1, of=3)
    scored_docs = score_toxicity(
        docs,
        fit_toxicity_model(docs, read_table(spark, folder, "labels").filter(~held_out)),
    )
    return scored_docs.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted_label(TOXIC_SCORE_THRESHOLD),
        "offending",
    )


def _in_fold(fold: int, *, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
