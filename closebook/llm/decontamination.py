"""Detect benchmark contamination in documents using only DataFrame functions.

A document contains an item if it has a given fraction of the item's word shingles. Standard MinHash
LSH cannot detect containment: a 15-word question in a 20,000-word text has a Jaccard similarity of
0.0005. Items are therefore partitioned by size, with asymmetric sketches tuned per partition:

* An item's sketch is its ``k`` smallest shingle hashes (bottom-k MinHash). ``k`` is slightly more
  than the number of shingles that may be missing from a match of the partition's largest item.
* A document's sketch is all its hashes up to the maximum in those sketches, so it grows with the
  document. Partitions whose items are too large to fit in the document are ignored.

A document that contains an item is missing a bounded number of its shingles, and the same bound holds
for its sketch. Pairs that share the remaining hashes are candidates, so there are no false negatives.
Only candidate documents are read again, to verify containment on the actual shingles.
"""

from __future__ import annotations

from contextlib import ExitStack
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.frames import (
    bloom_filter_rows,
    row_key,
    split_by_bloom_filter,
    unique_column_name,
    sanitize_text,
)
from closebook.sources.scratch import materialize, staged

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
EXTRA_SKETCH_HASHES = 2
"""Hashes in a sketch beyond those that may be missing, so that one chance match does not produce a candidate."""


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one materialized row for each benchmark item (``item_id``, ``text``) found in each document.

    The columns are ``document`` (its ``row_key``), ``item_id``, ``item_shingles``, ``shared_shingles``
    and their ratio ``containment``, which is at least ``min_containment`` (inclusive). Words are
    lowercased runs of letters and digits, so punctuation and whitespace do not affect matching.

    A null or empty text, or one with fewer than ``shingle_words`` words, has no shingles and never
    matches. Texts are not truncated. Ids may be null or duplicated: each distinct (id, text) counts once.
    """
    if shingle_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "shingle_words must be positive, and min_containment above 0 and at most 1"
        )
    threshold = Fraction(min_containment).limit_denominator(10**6)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    with ExitStack() as stack:
        items = stack.enter_context(
            staged(_item_shingles(benchmark, shingle_words, threshold))
        )
        candidates = stack.enter_context(
            staged(
                _find_candidate_pairs(texts, items.filter("in_sketch"), shingle_words)
            )
        )
        return materialize(_verify_candidates(texts, items, candidates, shingle_words))


def contamination_report(
    docs: DataFrame,
    leaks: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``contaminated``, ``n_items`` and best-matching item for each row of ``docs``.

    ``item_id`` is the item with the highest ``containment`` (lowest id on ties). Both are null for a clean document.
    """
    top_match = F.min(F.struct((-F.col("containment")).alias("negated"), "item_id"))
    leak_summary = leaks.groupBy("document").agg(
        F.count("*").alias("n_items"), top_match.alias("worst")
    )
    return (
        docs.select(row_key(id_column, text_column).alias("document"))
        .join(materialize(leak_summary), "document", "left")
        .select(
            F.col("document.id").alias(id_column),
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "worst.item_id",
            (-F.col("worst.negated")).alias("containment"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    leaks: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that are not in ``leaks``, unchanged. Only Bloom filter matches are shuffled."""
    candidates, clean_docs = split_by_bloom_filter(
        docs, F.xxhash64(id_column), leaks.select(F.xxhash64("document.id"))
    )
    key_column = unique_column_name(docs, "leaked")
    leaked_keys = leaks.select(F.col("document").alias(key_column))
    return clean_docs.union(
        candidates.join(
            leaked_keys,
            row_key(id_column, text_column) == F.col(key_column),
            "left_anti",
        )
    )


def _shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Explode texts into shingle rows: ``owner``, ``places`` (the text's shingle count), ``hash`` and ``shingle``.

    The rows exist only inside the scan's generated code, and the shingle string is built only where it is used.
    """
    words = F.regexp_extract_all(F.lower(sanitize_text("text")), F.lit(WORD_PATTERN), 0)
    n_shingles = F.size("words") - (shingle_words - 1)
    window = [
        F.col("words")[F.col("start") + offset] for offset in range(shingle_words)
    ]
    return (
        texts.select(row_key("id", "text").alias("owner"), words.alias("words"))
        .withColumn(
            "start",
            F.explode(F.when(n_shingles > 0, F.sequence(F.lit(0), n_shingles - 1))),
        )
        .withColumns(
            {
                "places": n_shingles,
                "hash": F.xxhash64(*window),
                "shingle": F.concat_ws(" ", *window),
            }
        )
        .drop("words", "start")
    )


def _item_shingles(
    benchmark: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each item's distinct shingles, with its size, its size partition and a sketch membership flag.

    Shingles shared by many items, such as a common instruction, are ranked last, so a document that
    contains only that instruction does not become a candidate for all those items.
    """

    def min_overlap(size: Column) -> Column:
        return F.call_function(
            "div",
            size * threshold.numerator + threshold.denominator - 1,
            F.lit(threshold.denominator),
        )

    texts = benchmark.select(F.col("item_id").alias("id"), "text")
    shingles = (
        _shingles(texts, shingle_words)
        .select(F.col("owner").alias("item"), "hash", "shingle")
        .distinct()
    )
    hash_counts = shingles.groupBy("hash").agg(F.count("*").alias("sharing"))
    item_window = Window.partitionBy("item")
    max_size = F.pow(2, "partition").cast("long")
    return (
        shingles.join(hash_counts, "hash")
        .withColumn("size", F.count("*").over(item_window))
        .withColumn(
            "rank",
            F.row_number().over(item_window.orderBy("sharing", "hash", "shingle")),
        )
        .withColumns(
            {"needed": min_overlap(F.col("size")), "partition": F.ceil(F.log2("size"))}
        )
        .withColumn(
            "sketch_size",
            F.least(max_size - min_overlap(max_size) + EXTRA_SKETCH_HASHES, "size"),
        )
        .withColumn("in_sketch", F.col("rank") <= F.col("sketch_size"))
        .withColumn(
            "needed_hits", F.col("sketch_size") - (F.col("size") - F.col("needed"))
        )
    )


def _find_candidate_pairs(
    texts: DataFrame, sketches: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the (``document``, ``item``) pairs whose sketches share enough hashes."""
    # Safe to collect: sizes double from one partition to the next, so there are at most 32.
    partitions = (
        sketches.groupBy("partition").agg(F.min("needed"), F.max("hash")).collect()
    )
    conditions = [
        (F.col("places") >= min_overlap) & (F.col("hash") <= max_hash)
        for _, min_overlap, max_hash in partitions
    ]
    in_sketch = reduce(or_, conditions, F.lit(False))

    doc_sketches = bloom_filter_rows(
        _shingles(texts, shingle_words).filter(in_sketch),
        F.col("hash"),
        sketches.select("hash"),
    )
    return (
        doc_sketches.select(F.col("owner").alias("document"), "hash")
        .distinct()
        .join(sketches.select("hash", "item", "needed_hits"), "hash")
        .groupBy("document", "item", "needed_hits")
        .count()
        .filter("count >= needed_hits")
        .select("document", "item")
    )


def _verify_candidates(
    texts: DataFrame, items: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    candidate_texts = bloom_filter_rows(
        texts, F.xxhash64("id"), candidates.select(F.xxhash64("document.id"))
    )
    shingles = bloom_filter_rows(
        _shingles(candidate_texts, shingle_words), F.col("hash"), items.select("hash")
    )
    doc_shingles = shingles.select(
        F.col("owner").alias("document"), "shingle"
    ).distinct()
    return (
        candidates.join(items.select("item", "size", "needed", "shingle"), "item")
        .join(doc_shingles, ["document", "shingle"])
        .groupBy("document", "item", "size", "needed")
        .count()
        .filter("count >= needed")
        .selectExpr(
            "document",
            "item.id AS item_id",
            "size AS item_shingles",
            "count AS shared_shingles",
        )
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
    )
