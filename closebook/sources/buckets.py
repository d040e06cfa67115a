"""Parquet storage hash-partitioned by id, so that point lookups avoid a full table scan.

The bucket count scales with the measured table size, which keeps the bucket size and the cost of
looking up one id roughly constant as the table grows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.layout import SchemaSpec, column_types
from closebook.sources.files import read_parquet

BUCKET = "id_bucket"
BUCKET_BYTES_SETTING = "spark.closebook.bucketBytes"
DEFAULT_BUCKET_BYTES = 64 << 20

MAX_BUCKETS = 1 << 16
"""Caps a table's partition count and the bucket ids a lookup collects. Past this limit, buckets grow in size."""


def calculate_bucket_count(spark: SparkSession, table_bytes: int) -> int:
    """Return the number of buckets for a table of the given size."""
    bucket_bytes = int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))
    return min(max(math.ceil(table_bytes / bucket_bytes), 1), MAX_BUCKETS)


def write_buckets(df: DataFrame, folder: str, id_column: str, buckets: int) -> None:
    """Write one partition per bucket. Spark splits buckets skewed by a hot or null id across tasks."""
    bucketed_df = df.withColumn(BUCKET, _hash_bucket(id_column, buckets))
    bucketed_df.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)


def read_buckets(
    folder: str, layout: SchemaSpec, wanted: DataFrame, buckets: int
) -> DataFrame:
    """Read the buckets for the ids in the single-column DataFrame ``wanted``. All other partitions are pruned."""
    bucket_ids = (
        wanted.toDF("id")
        .filter("id IS NOT NULL")
        .select(_hash_bucket("id", buckets))
        .distinct()
        .collect()
    )
    df = read_parquet(
        wanted.sparkSession, [folder], column_types(layout) | {BUCKET: "int"}
    )
    return df.filter(
        F.col(BUCKET).isin([bucket_id for (bucket_id,) in bucket_ids])
    ).drop(BUCKET)


def _hash_bucket(id_column: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(id_column).cast("string")), F.lit(buckets)).cast(
        "int"
    )
