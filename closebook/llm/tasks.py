"""Run NumPy code over texts inside Spark tasks, a few megabytes at a time.

A text is never split across slices. Task memory therefore scales with the slice size or the longest
text, whichever is larger, rather than with partition size. ``BATCH_BYTES_SETTING`` is set on the
session unless already configured, so that Spark also sends rows to Python in small batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.llm.frames import flatten_struct, unique_column_name

SLICE_BYTES = 1 << 20
ROW_BYTES = 256
"""Per-row overhead added to the text size, so that slices of very short texts are also bounded."""

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES
"""Arrow batch size limit. Each batch is buffered off-heap several times on its way from the executor to Python."""

Columns = Mapping[str, Any]
"""Mapping of column names to equal-length lists, NumPy arrays or Arrow arrays."""


def add_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema``, computing them for each value of ``source``."""
    limit_arrow_batch_size(df)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _with_memory_release(batches):
            for row_slice in _iter_slices([values], slice_bytes):
                yield _build_record_batch(
                    compute(values[row_slice]), arrow_schema
                ).to_struct_array()

    # Wrap the UDF in explode so Catalyst cannot inline it into a downstream filter and evaluate it twice.
    udf_result = F.explode(F.array(F.arrow_udf(compute_batches, spark_schema)(source)))
    result_column = unique_column_name(df, "annotation")
    return flatten_struct(df.withColumn(result_column, udf_result), result_column)


def map_slices(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``compute`` to each slice of rows, producing any number of rows with ``schema``."""
    limit_arrow_batch_size(df)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield _build_record_batch(compute(batch), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches in the DataFrame's session to about ``BATCH_BYTES``, unless a limit is already set."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of about ``SLICE_BYTES``."""
    return (
        batch[row_slice]
        for batch in _with_memory_release(batches)
        for row_slice in _iter_slices(batch.columns, SLICE_BYTES)
    )


def build_list_array(offsets: np.ndarray, values: np.ndarray | Columns) -> pa.ListArray:
    """Build an Arrow list array of scalars or structs, with one list per pair of adjacent offsets."""
    if isinstance(values, Mapping):
        values = pa.record_batch(dict(values)).to_struct_array()
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _with_memory_release[T](batches: Iterator[T]) -> Iterator[T]:
    """Yield a task's batches, releasing unused memory to the operating system before and after iterating.

    Workers are reused across tasks, so the Arrow and NumPy memory pools would otherwise each retain their peak size.
    """

    def release_memory() -> None:
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    release_memory()
    yield from batches
    release_memory()


def _iter_slices(columns: list[pa.Array], slice_bytes: int) -> Iterator[slice]:
    row_sizes = np.full(len(columns[0]), ROW_BYTES)
    for column in columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes += pc.list_value_length(column).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff((np.cumsum(row_sizes) - row_sizes) // slice_bytes)) + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(row_sizes)])
        if stop > start
    )


def _build_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )
