"""End-to-end pipeline tests on a corpus with one synthetic case per stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from closebook.llm.pieces import PieceModel, decode_ids
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import bag, create_dataframe

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 20)


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows):
        docs = create_dataframe(
            spark,
            CORPUS_SCHEMA,
            [(doc_id, text, lang, None, None) for doc_id, text, lang in rows],
        )
        with_clashing_columns(docs, "score", "kept", "ids").write.parquet(
            str(tmp_path / "documents.parquet")
        )
        create_dataframe(
            spark, "item_id long, text string", [(0, BENCHMARK_ITEM)]
        ).write.parquet(str(tmp_path / "benchmark.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_applies_every_stage_and_keeps_clean_documents(run):
    clean_rows = [
        (doc_id, generate_text(doc_id, 150, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 10)
    ]
    clean_rows += [
        (None, generate_text("no id", 50), "en"),
        (20, generate_text("long", 100_000), "en"),
    ]
    non_alpha_rows = [(30, None, "en"), (31, "", None), (32, "123 456", "de")]
    duplicate_rows = [
        clean_rows[0],
        (40, clean_rows[0][1], "en"),
        (41, f"{clean_rows[1][1]} einung", "de"),
    ]
    contaminated_row = (50, f"{generate_text('before', 300)} {BENCHMARK_ITEM}", "en")
    pii_row = (60, f"{generate_text('private', 40)} kim@example.test", None)

    result = decode_ids(
        run([*clean_rows, *non_alpha_rows, *duplicate_rows, contaminated_row, pii_row]),
        PieceModel.load(),
    )
    expected = [*clean_rows, (60, f"{generate_text('private', 40)} [EMAIL]", "en")]
    actual = bag(result, "doc_id", "decoded", "lang", "n_chars", "score")
    assert actual == {(*row, len(row[1]), "theirs"): 1 for row in expected}


def test_empty_corpus_returns_no_rows(run):
    assert run([]).count() == 0
