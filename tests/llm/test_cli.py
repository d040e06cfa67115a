"""Tests for the corpus jobs CLI."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from closebook.llm.cli import main
from tests.llm.corpus import documents
from tests.support import create_dataframe


def test_job_writes_complete_output(spark, tmp_path):
    # Synthetic conversation turns.
    turns = [(4, 1, "assistant", "Hello."), (4, 0, "user", "Hi")]
    create_dataframe(
        spark, "conv_id long, turn int, role string, text string", turns
    ).write.parquet(str(tmp_path / "conversations.parquet"))
    main(["formatted_chats", str(tmp_path), str(tmp_path / "chats")], spark)
    ((conv_id, formatted, (span,)),) = spark.read.parquet(
        str(tmp_path / "chats")
    ).collect()
    assert (conv_id, formatted) == (4, "<|user|>\nHi</s>\n<|assistant|>\nHello.</s>\n")
    assert formatted[span.start : span.end] == "Hello."


def test_does_not_overwrite_existing_directory(spark, tmp_path):
    table_path = str(tmp_path / "documents.parquet")
    documents(spark, ["one text"]).write.parquet(table_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["sentence_pieces", str(tmp_path), table_path], spark)
    assert spark.read.parquet(table_path).first().text == "one text"
