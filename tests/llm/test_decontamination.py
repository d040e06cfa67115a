"""Test benchmark leak detection against brute-force pairwise containment."""

from __future__ import annotations

import random
import re
from collections import Counter

from closebook.llm import expected, queries
from closebook.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import assert_same_rows, bag, create_dataframe

ITEMS_SCHEMA = "item_id long, text string"


def shingle_set(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_finds_exactly_the_pairs_at_or_above_threshold(spark):
    rng = random.Random(4)
    instruction = generate_text("instruction", 8)
    items = [generate_text(size, size) for size in (4, 5, 6, 9, 14, 20, 21, 54, 300)]
    items += [f"{instruction} {generate_text(-i, 12)}" for i in range(5)] + [
        None,
        "",
        items[4],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        instruction,
        f"{generate_text('a', 100_000)} {items[4].upper().replace(' ', '!! ')} {generate_text('b', 50)}",
    ]
    for i in range(300):
        words = rng.choice(items[:14]).split()
        num_trimmed = rng.randint(0, len(words) // 3)
        texts.append(
            " ".join(
                [
                    generate_text(f"pad{i}", 30),
                    *rng.choice(
                        [words[num_trimmed:], words[: len(words) - num_trimmed]]
                    ),
                ]
            )
        )

    shingles_by_item = list(map(shingle_set, items))
    shingles_by_doc = list(map(shingle_set, texts))
    all_pairs = (
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in enumerate(shingles_by_doc)
        for item_id, item_shingles in enumerate(shingles_by_item)
    )
    expected_pairs = [
        pair for pair in all_pairs if pair[2] and 5 * pair[3] >= 4 * pair[2]
    ]
    assert any(5 * num_shared == 4 * size for *_, size, num_shared in expected_pairs)

    leaks_df = find_leaks(
        documents(spark, texts),
        create_dataframe(spark, ITEMS_SCHEMA, list(enumerate(items))),
    )
    assert bag(
        leaks_df, "document.id", "item_id", "item_shingles", "shared_shingles"
    ) == Counter(expected_pairs)


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    item_text = generate_text("item", 20)
    clean_text = generate_text("clean", 20)
    rows = [
        (1, item_text),
        (1, item_text),
        (1, clean_text),
        (None, item_text),
        (None, clean_text),
        (2, None),
    ]
    docs = with_clashing_columns(
        create_dataframe(spark, DOCUMENTS_SCHEMA, rows),
        "_leaked",
        "item_id",
        "document",
        "id",
        "hash",
    )
    leaks_df = find_leaks(
        docs,
        create_dataframe(
            spark, ITEMS_SCHEMA, [(7, item_text), (7, item_text), (6, item_text)]
        ),
    )
    assert bag(contamination_report(docs, leaks_df)) == Counter(
        (
            (doc_id, True, 2, 6, 1.0)
            if text == item_text
            else (doc_id, False, 0, None, None)
        )
        for doc_id, text in rows
    )
    assert bag(drop_contaminated(docs, leaks_df)) == bag(
        docs.filter(~docs.text.eqNullSafe(item_text))
    )


def test_empty_tables_yield_no_leaks(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_leaks(
            create_dataframe(spark, DOCUMENTS_SCHEMA, rows),
            create_dataframe(spark, ITEMS_SCHEMA, []),
        ).count()
        == 0
    )
    assert (
        find_leaks(
            create_dataframe(spark, DOCUMENTS_SCHEMA, []),
            create_dataframe(spark, ITEMS_SCHEMA, rows),
        ).count()
        == 0
    )


def test_benchmark_leaks_query_matches_reference_sql(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    result_df = queries.benchmark_leaks(spark, str(sf_dir))
    assert_same_rows(
        result_df.toArrow(), run_duckdb_query(sf_dir, expected.BENCHMARK_LEAKS_SQL)
    )
