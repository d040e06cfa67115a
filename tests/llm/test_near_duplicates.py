"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closebook.llm import expected, queries
from closebook.llm.near_duplicates import (
    _filter_candidate_nodes,
    drop_near_duplicates,
    near_duplicate_groups,
)
from closebook.llm.odd_sketch import SKETCH_WORDS, Similarity, estimated_similarity
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import assert_same_rows, bag, create_dataframe, get_physical_plan


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_clusters(texts, similarity):
    shingle_sets = [shingle_set(text, similarity.shingle_words) for text in texts]
    clusters = [{doc_id} for doc_id in range(len(texts))]
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            str(similarity.threshold)
        ):
            merged = clusters[left_id] | clusters[right_id]
            for member in merged:
                clusters[member] = merged
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), min(cluster), doc_id == min(cluster))
        for doc_id, cluster in enumerate(clusters)
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_clusters_match_brute_force_for_chained_edits_across_tiles(spark):
    rng = random.Random(1)
    variants = [generate_text("family", 100)]
    for _ in range(250):
        variants.append(
            apply_random_edits(rng.choice(variants), rng.randint(0, 4), rng)
        )
    rng.shuffle(variants)
    words = generate_text("tie", 22).split()
    long_text = generate_text("long", 200_000)
    at_threshold = [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    texts = [
        *variants,
        *at_threshold,
        *EDGE_CASE_TEXTS,
        "Same\tROW",
        "É",
        "é",
        long_text,
        apply_random_edits(long_text, 50, rng),
    ]

    clusters_df = near_duplicate_groups(
        documents(spark, texts), queries.NEAR_DUPLICATE_SIMILARITY, tile_shingles=2000
    )
    assert bag(
        clusters_df, "document.id", "n_shingles", "component_id", "kept"
    ) == brute_force_clusters(texts, queries.NEAR_DUPLICATE_SIMILARITY)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    unrelated_text = generate_text(2, 200)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (8, unrelated_text),
        (9, None),
        (10, None),
    ]
    docs = with_clashing_columns(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows), "kept", "_document", "id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert bag(deduplicated_df, "doc_id", "kept") == Counter(
        (doc_id, "theirs") for doc_id in (3, None, 8, 9, 10)
    )


def test_candidate_filter_joins_on_flat_columns_and_returns_rows_unchanged(spark):
    schema = """bucket long, row long, column long, is_row boolean, component long,
        summary struct<n_shingles: long, sketch: array<long>>, earlier_bands array<long>"""

    def make_node(
        component,
        is_row=False,
        n_shingles=100,
        sketch=range(SKETCH_WORDS),
        earlier_band=2,
    ):
        return (
            1,
            0,
            0,
            is_row,
            component,
            {"n_shingles": n_shingles, "sketch": list(sketch)},
            [earlier_band],
        )

    candidates = [make_node(1, is_row=True, earlier_band=1), make_node(2), make_node(2)]
    non_candidates = [
        make_node(1),
        make_node(3, earlier_band=1),
        make_node(4, n_shingles=10),
        make_node(5, sketch=[-1] * SKETCH_WORDS),
    ]
    filtered_df = _filter_candidate_nodes(
        create_dataframe(spark, schema, candidates + non_candidates), Similarity()
    )
    (join,) = (
        line
        for line in get_physical_plan(filtered_df).splitlines()
        if "SortMergeJoin" in line
    )
    assert "bit_count" in join and "sketch" not in join
    assert sorted(filtered_df.collect()) == sorted(
        create_dataframe(spark, schema, candidates).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_odd_sketches_estimate_high_jaccard_similarity_within_tolerance(spark):
    rng = random.Random(2)
    original = generate_text("sketch", 1000)
    variants = [
        apply_random_edits(original, num_edits, rng) for num_edits in (0, 2, 5, 10, 20)
    ]
    original_sketch, *variant_sketches = (
        Similarity().sketch(pa.array([original, *variants]))["sketch"].to_pylist()
    )
    pairs_df = create_dataframe(
        spark,
        "one array<long>, other array<long>",
        [(original_sketch, sketch) for sketch in variant_sketches],
    )
    estimates = [
        value
        for (value,) in pairs_df.select(
            estimated_similarity(F.col("one"), F.col("other"))
        ).collect()
    ]
    original_set = shingle_set(original, 5)
    variant_sets = [shingle_set(variant, 5) for variant in variants]
    assert estimates == pytest.approx(
        [
            len(original_set & shingles) / len(original_set | shingles)
            for shingles in variant_sets
        ],
        abs=0.05,
    )


@pytest.mark.parametrize("width", [1, 3, 5, 6, 13])
def test_shingle_counts_are_exact_and_sketches_are_independent_of_batching(width):
    distinct_text = " ".join(f"word{i}" for i in range(5000))
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        "a b " * 40,
        distinct_text,
        f"{distinct_text} {distinct_text}",
        "",
    ]
    similarity = Similarity(shingle_words=width)
    batched = pa.table(similarity.sketch(pa.array(texts)))
    assert batched["n_shingles"].to_pylist() == [
        len(shingle_set(text, width)) for text in texts
    ]
    assert batched == pa.concat_tables(
        pa.table(similarity.sketch(pa.array([text]))) for text in texts
    )


def test_short_shingles_are_counted_without_renumbering():
    with patch("closebook.llm.words.numbered", side_effect=AssertionError):
        assert queries.NEAR_DUPLICATE_SIMILARITY.sketch(pa.array(["a b c a b c", ""]))[
            "n_shingles"
        ].tolist() == [3, 0]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.99])
def test_lsh_banding_bounds_false_negative_rate(threshold):
    bands, rows_per_band = Similarity(threshold=threshold).banding
    assert (1 - threshold**rows_per_band) ** bands <= 1e-6


def test_query_matches_reference_sql(spark, data_dir):
    folder = data_dir / "sf0.01"
    result = queries.near_duplicates(spark, str(folder))
    assert_same_rows(
        result.toArrow(), run_duckdb_query(folder, expected.NEAR_DUPLICATES_SQL)
    )
