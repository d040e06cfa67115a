"""Tests for jump consistent hashing against the published algorithm, and for contiguous slot assignment."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from closebook.llm import queries
from closebook.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    shard_of,
    write_shards,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered,
    with_clashing_columns,
)
from tests.support import bag, create_dataframe, get_physical_plan


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 40, 1000, 2**31 - 1])
def test_jump_hash_matches_reference(spark, shards):
    rng = random.Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    assigned_df = create_dataframe(spark, "key long", [(key,) for key in keys]).select(
        "key", jump_hash(F.col("key"), shards)
    )
    assert dict(assigned_df.collect()) == {
        key: reference_jump_hash(key, shards) for key in keys
    }


def test_adding_shards_moves_proportional_share_to_new_shards_only(spark):
    reassigned_counts = bag(
        find_reassigned_rows(spark.range(20_000), 40, 50, key_column="id"), "new_shard"
    )
    assert set(reassigned_counts) == {(shard,) for shard in range(40, 50)}
    assert reassigned_counts.total() == pytest.approx(4000, rel=0.05)


def test_slots_are_contiguous_and_deterministic_with_skewed_keys(shuffling):
    key_expr = (
        "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN 7 WHEN 2 THEN 7 ELSE id END AS doc_id"
    )
    skewed_df = with_clashing_columns(
        shuffling.range(3000).selectExpr(key_expr), "shard", "slot", "_task", "first"
    )
    assignments, repartitioned_assignments = (
        bag(assign_shards(df, 5), "shard", "slot", "doc_id")
        for df in (skewed_df, skewed_df.repartition(3))
    )
    shard_sizes = Counter(shard for shard, *_ in assignments)
    assert assignments == repartitioned_assignments and assignments.total() == 3000
    assert sorted(row[:2] for row in assignments) == [
        (shard, slot) for shard in range(5) for slot in range(shard_sizes[shard])
    ]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_dataframe(spark, DOCUMENTS_SCHEMA, []), 3).count() == 0


def test_writes_rows_to_assigned_shards(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_TEXTS)
    write_shards(docs, str(tmp_path / "shards"), 3)
    assert bag(spark.read.parquet(str(tmp_path / "shards"))) == bag(
        docs.withColumn("shard", shard_of("doc_id", 3))
    )


def test_manifest_counts_utf8_bytes_without_python_udfs(spark, tmp_path):
    documents(spark, [None, "", "123456789", "é" * 1_000_000]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest = queries.shard_manifest(spark, str(tmp_path))
    assert collect_ordered(manifest, "size") == [16, 16, 25, 2_000_016]
    assert collect_ordered(manifest, "text_crc32")[:3] == [0, 0, 0xCBF43926]
    assert manifest.filter(
        "grown_shard NOT IN (shard, 40)"
    ).isEmpty() and "Python" not in get_physical_plan(manifest)
