"""Pipeline that converts raw documents to token ids for language model training.

Each stage takes a session, the previous stage's output, and the directory of input tables.
All but the last return the columns of ``documents``. Results are materialized as Parquet,
so losing an executor never triggers recomputation of an earlier stage.

The first stage drops texts that are null or contain no letters. Null ids, duplicate rows and extra
columns pass through as documented by each operator, and an empty table produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.llm.decontamination import drop_contaminated, find_leaks
from closebook.llm.language import fit_language_model, filter_by_language
from closebook.llm.near_duplicates import drop_near_duplicates
from closebook.llm.pieces import PieceModel, encode_texts
from closebook.llm.pii import fit_pii_model, redact_personal_data
from closebook.llm.pii_examples import generate_synthetic_examples
from closebook.llm.queries import read_table
from closebook.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents that are mostly in one of the corpus's languages, and set ``lang`` to it."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (0.8 similarity threshold on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return redact_personal_data(
        docs, fit_pii_model(generate_synthetic_examples(docs))
    ).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ``ids``, with a token count and a flag for lossless decoding."""
    return encode_texts(docs, PieceModel.load()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
