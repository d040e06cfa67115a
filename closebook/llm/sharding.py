"""Shard rows by jump consistent hashing (Lamping and Veach, 2014) using only DataFrame functions.

A row's shard depends only on its key and the number of shards, so no hash ring or lookup table is needed.
Scaling from ``n`` to ``m`` shards moves a fraction ``1 - n / m`` of the rows, all into the new shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.frames import unique_column_name
from closebook.sources.scratch import materialize

MULTIPLIER = 2862933555777941757
"""Multiplier of the published algorithm's 64-bit linear congruential generator, whose increment is one."""

MAX_JUMPS = 100
"""Iteration limit. A key averages about ln(num_shards) jumps, at most 22; the probability of 100 is below 1e-33."""

_HALF = 1 << 32


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``num_shards - 1``, exactly matching the published algorithm."""
    if not 1 <= num_shards < 1 << 31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    def build_state(seed: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            seed.alias("seed"),
            shard.cast("long").alias("shard"),
            target.cast("long").alias("target"),
        )

    def jump(state: Column, _: Column) -> Column:
        jump_factor = float(1 << 31) / (F.shiftrightunsigned(state["seed"], 33) + 1)
        next_state = build_state(
            _next_seed(state["seed"]),
            state["target"],
            (state["target"] + 1) * jump_factor,
        )
        return F.when(state["target"] < num_shards, next_state).otherwise(state)

    def get_final_shard(state: Column) -> Column:
        return F.when(
            state["target"] < num_shards, F.raise_error("a key is still jumping")
        ).otherwise(state["shard"])

    initial_state = build_state(_next_seed(key.cast("long")), F.lit(0), F.lit(0))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(num_shards, MAX_JUMPS))),
        initial_state,
        jump,
        get_final_shard,
    ).cast("int")


def shard_of(key_column: str, num_shards: int) -> Column:
    """Return a key's shard from the XXH64 of its string form, so 7 and "7" share a shard. Null is a valid key."""
    return jump_hash(_key_hash(key_column), num_shards)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key_column: str = "doc_id",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by key hash, giving each shard a deterministic pseudorandom order. Rows with the same
    key, including null, share a shard and are ordered by the tiebreaker columns ``ties``; each gets its own slot.

    To avoid numbering a whole shard in one task, rows are range-partitioned evenly, even within a single
    key, and each partition's indices are offset by the shard's row count in the preceding partitions.
    """
    (
        hash_column,
        source_partition_column,
        row_id_column,
        partition_column,
        offset_column,
    ) = (
        unique_column_name(df, name)
        for name in ("order", "origin", "number", "task", "shift")
    )
    sharded_df = df.withColumns(
        {
            "shard": shard_of(key_column, num_shards),
            hash_column: _key_hash(key_column),
            source_partition_column: F.spark_partition_id(),
        }
    )
    sort_columns = ["shard", hash_column, key_column, *ties, source_partition_column]
    sorted_df = (
        materialize(sharded_df)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                row_id_column: F.monotonically_increasing_id(),
                partition_column: F.spark_partition_id(),
            }
        )
    )

    # Range partitions do not interleave, so there are fewer (shard, partition) pairs than partitions plus shards.
    partition_stats = indexed_df.groupBy("shard", partition_column).agg(
        F.count("*").alias("rows"), F.min(row_id_column).alias("first")
    )
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy(partition_column)
    )
    offsets = partition_stats.select(
        "shard",
        partition_column,
        (cumulative_rows - F.col("rows") - F.col("first")).alias(offset_column),
    )
    result_df = indexed_df.join(
        F.broadcast(offsets), ["shard", partition_column]
    ).withColumn("slot", F.col(row_id_column) + F.col(offset_column))
    return result_df.drop(
        hash_column,
        source_partition_column,
        row_id_column,
        partition_column,
        offset_column,
    )


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, *, key_column: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with ``shard`` and ``new_shard``. Requires no shuffle."""
    sharded_df = df.withColumns(
        {
            "shard": shard_of(key_column, num_shards),
            "new_shard": shard_of(key_column, new_num_shards),
        }
    )
    return sharded_df.filter("shard <> new_shard")


def write_shards(
    df: DataFrame, folder: str, num_shards: int, *, key_column: str = "doc_id"
) -> None:
    """Write Parquet partitioned by ``shard`` to a new ``folder``. Spark splits large shards across tasks and files."""
    sharded_df = df.withColumn("shard", shard_of(key_column, num_shards))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def _key_hash(key_column: str) -> Column:
    return F.xxhash64(F.col(key_column).cast("string"))


def _next_seed(seed: Column) -> Column:
    """Compute ``seed * MULTIPLIER + 1`` modulo 2 ** 64, using 32-bit halves to avoid overflow in ANSI mode."""
    multiplier_high = MULTIPLIER // _HALF + 1
    multiplier_low = MULTIPLIER % _HALF - _HALF
    seed_high = F.shiftrightunsigned(seed, 32)
    seed_low = seed.bitwiseAND(_HALF - 1)
    result_low = seed_low * multiplier_low + 1
    result_high = (
        F.shiftright(result_low, 32)
        + (seed_high * multiplier_low).bitwiseAND(_HALF - 1)
        + seed_low * multiplier_high
    )
    return F.shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(_HALF - 1))
