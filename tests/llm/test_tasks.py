"""Tests for the Arrow batch size limit."""

from __future__ import annotations

import pyarrow as pa

from closebook.llm.tasks import BATCH_BYTES, BATCH_BYTES_SETTING, limit_arrow_batch_size


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})

    texts_df = (
        spark.newSession()
        .range(300, numPartitions=1)
        .selectExpr("lpad(string(id), 100000, 'x') AS text")
    )
    limit_arrow_batch_size(texts_df)
    row_counts, byte_sizes = zip(
        *texts_df.mapInArrow(measure_batches, "rows long, size long").collect(),
        strict=True,
    )
    assert sum(row_counts) == 300 and max(byte_sizes) < BATCH_BYTES + 200_000


def test_preserves_explicit_session_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1234567")
    limit_arrow_batch_size(session.range(1))
    assert session.conf.get(BATCH_BYTES_SETTING) == "1234567"
