"""Tests that broadcast and shuffle joins return the same rows and handle skewed keys."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from closebook.operators.joins import exclude, lookup, restrict
from tests.support import bag, create_dataframe, get_physical_plan

FACT_ROW_COUNT = 60_000


def create_skewed_facts(session):
    """Create a fact DataFrame where a third of the rows have key 7 and another third have a null key."""
    facts_df = session.range(FACT_ROW_COUNT, numPartitions=8)
    return facts_df.selectExpr(
        "md5(string(id)) AS id",
        "string(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END) AS key",
    )


def create_dimension(session):
    """Create a dimension by aggregation, so it is already partitioned by the join key."""
    return (
        session.range(1, FACT_ROW_COUNT, 2)
        .groupBy(F.expr("string(id) AS key"))
        .agg(F.expr("sum(id * 10) AS value"))
    )


def test_lookup_matches_left_join(any_session):
    facts_df = create_skewed_facts(any_session)
    dimension_df = create_dimension(any_session)
    assert bag(lookup(facts_df, dimension_df, "key")) == bag(
        facts_df.join(dimension_df, "key", "left")
    )


@pytest.mark.parametrize("operator", [lookup, restrict, exclude])
def test_skewed_and_null_keys_are_distributed_across_partitions(shuffling, operator):
    # Scale the AQE thresholds for splitting skewed partitions down to the size of the test data.
    shuffling.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "200k"
    )
    shuffling.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    joined_df = operator(
        create_skewed_facts(shuffling), create_dimension(shuffling), "key"
    )
    rows_per_partition = Counter(
        partition
        for _, partition in joined_df.select("id", F.spark_partition_id()).collect()
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert max(rows_per_partition.values()) < FACT_ROW_COUNT / 4


@pytest.mark.parametrize("operator", [lookup, restrict, exclude])
def test_joins_are_lazily_evaluated(shuffling, operator):
    failing_df = shuffling.range(FACT_ROW_COUNT).selectExpr(
        "IF(id >= 0, raise_error('computed early'), '') AS key"
    )
    assert "key" in operator(failing_df, failing_df, "key").columns


@pytest.mark.parametrize("operator", [restrict, exclude])
def test_join_keys_are_deduplicated_before_broadcast(spark, tmp_path, operator):
    spark.range(5_000_000).selectExpr("'7' AS key").write.parquet(
        str(tmp_path / "copies")
    )
    joined_df = operator(
        create_skewed_facts(spark), spark.read.parquet(str(tmp_path / "copies")), "key"
    )
    assert re.search(
        r"BroadcastExchange .*\n.*HashAggregate\(keys=\[_key",
        get_physical_plan(joined_df),
    )
    assert joined_df.filter("key = '7'").count() == (
        FACT_ROW_COUNT // 3 + 1 if operator is restrict else 0
    )


@pytest.mark.parametrize(
    ("operator", "kept"), [(restrict, ["a", "a"]), (exclude, ["b", None])]
)
def test_semi_and_anti_joins_do_not_duplicate_rows_or_match_nulls(
    any_session, operator, kept
):
    df = create_dataframe(any_session, "key string", [("a",), ("a",), ("b",), (None,)])
    keys_df = create_dataframe(
        any_session, "key string", [("a",), ("a",), ("c",), (None,)]
    )
    assert bag(operator(df, keys_df, "key")) == Counter((key,) for key in kept)
