"""Bounded, deterministic sampling of training data, and calibration of model margins to probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.arrays import sigmoid
from closebook.llm.frames import sanitize_text
from closebook.sources.scratch import staged

_SAMPLE_HASH_RANGE = 1 << 62


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with distinct keys, taking the smallest key hashes. Add the hash as ``draw``.

    Rows are prefiltered by a hash threshold, so the final sort processes only a small multiple of
    ``max_rows`` regardless of the number of partitions.
    """
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    candidates_df = df.withColumn(
        "draw", F.pmod(F.xxhash64(key), F.lit(_SAMPLE_HASH_RANGE))
    ).filter(F.col("draw") < int(fraction * _SAMPLE_HASH_RANGE))
    return candidates_df.dropDuplicates(["draw"]).orderBy("draw").limit(max_rows)


@contextmanager
def within_bytes(sample: DataFrame, max_bytes: int) -> Iterator[DataFrame]:
    """Yield the first rows of a ``bounded_sample`` whose untruncated ``text`` fits ``max_bytes``, staged until exit."""
    text_bytes = F.octet_length("text")
    n_partitions = sample.sparkSession.sparkContext.defaultParallelism
    with staged(
        sample.filter(text_bytes <= max_bytes).repartition(n_partitions)
    ) as staged_df:
        sizes = (
            staged_df.select("draw", text_bytes.alias("size")).toArrow().sort_by("draw")
        )
        selected_hashes = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) <= max_bytes
        ]
        yield staged_df.filter(F.col("draw") <= int(selected_hashes.max(initial=-1)))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str,
    text_column: str,
    max_rows: int,
) -> DataFrame:
    """Return a ``bounded_sample`` of documents with ``text`` and ``label``. Only the sampled ids are broadcast.

    Labels other than 0 and 1, labels for null or unknown ids, and ids with conflicting labels are ignored.
    If an id has multiple texts, the lexicographically smallest is used.
    """
    key = F.col(id_column).alias("id")
    label = F.col(label_column).try_cast("double")
    consistent_labels_df = (
        labels.filter(label.isin(0, 1))
        .groupBy(key)
        .agg(
            F.min(label).cast("int").alias("label"),
            (F.min(label) == F.max(label)).alias("agreed"),
        )
        .filter("agreed")
    )
    matched_labels_df = consistent_labels_df.join(
        docs.select(key).distinct(), "id", "left_semi"
    )
    sampled_labels_df = F.broadcast(
        bounded_sample(matched_labels_df, F.col("id"), max_rows)
    )
    texts_df = docs.select(key, sanitize_text(text_column).alias("text"))
    return (
        texts_df.join(sampled_labels_df, "id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic mapping from margin to probability (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit the calibration to the margins of held-out examples using damped Newton steps."""
        n_positive = int(labels.sum())
        n_negative = len(labels) - n_positive
        parameters = np.array([0.0, np.log((n_positive + 1) / (n_negative + 1))])
        if not n_positive or not n_negative:
            return cls(*parameters)

        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([margins, np.ones(len(margins))])

        def loss(candidate: np.ndarray) -> float:
            logits = inputs @ candidate
            return np.sum(np.logaddexp(0, logits) - targets * logits)

        for _ in range(50):
            predicted = sigmoid(inputs @ parameters)
            hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + 1e-9 * np.eye(
                2
            )
            step = np.linalg.solve(hessian, inputs.T @ (predicted - targets))
            while loss(parameters - step) > loss(parameters):
                step /= 2
            parameters -= step
            if np.abs(step).max() < 1e-7:
                break
        return cls(*parameters)

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each margin."""
        return sigmoid(self.slope * margins + self.intercept)
