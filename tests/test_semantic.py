"""Tests for the learned judge on holdout reviews, the hosted judge with a stub model, and the advisory checks job."""

from __future__ import annotations

import io
import json
from unittest.mock import Mock
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from closebook.jobs.semantic import (
    SemanticSettings,
    flag_rows,
    run_semantic_checks,
    evaluate_samples,
)
from closebook.operators.merge import update_where
from closebook.plans.book import Book
from closebook.queries import semantic
from closebook.run import Run
from closebook.semantic import hosted
from closebook.semantic.checks import (
    CAUSE_AND_LINE,
    CHECKS,
    DESCRIPTION_AND_CAUSE,
    LEGAL_NAME,
    TEXT_ID,
)
from closebook.semantic.hosted import ChatEndpoint, HostedJudge
from closebook.semantic.learned import IS_HOLDOUT, LearnedJudge
from closebook.sources import schemas
from closebook.sources.scratch import materialize
from tests.support import bag, create_dataframe, values


def test_learned_judge_agrees_with_holdout_reviews(spark, data_dir):
    agreement = semantic.semantic_judge_agreement(
        spark, str(data_dir / "sf0.1")
    ).collect()
    assert len(agreement) == len(CHECKS)
    for metrics in agreement:
        assert min(metrics.bad_records, metrics.good_records) >= 50
        assert (metrics.bad_flagged_share + metrics.good_passed_share) / 2 >= 0.93


@pytest.mark.parametrize("check", CHECKS, ids=lambda check: check.name)
def test_verdicts_depend_on_text_not_holdout_labels_or_row_order(
    spark, warehouse, data_dir, check
):
    folder = str(data_dir / "sf0.01")
    subjects = materialize(check.subjects(Book(spark, folder).clean))
    reviews = schemas.read_steward_reviews(spark, folder)

    def get_verdicts(df, labels):
        evaluated = flag_rows(
            warehouse, check, LearnedJudge(labels), df, df, Run.start()
        )
        return bag(evaluated, *check.text_columns, "verdict")

    baseline = get_verdicts(subjects, reviews)
    assert baseline == get_verdicts(
        subjects.repartition(3),
        update_where(reviews, IS_HOLDOUT, {"is_ok": "NOT is_ok"}),
    )
    assert len({row[:-1] for row in baseline}) == len(baseline)


@pytest.mark.parametrize(
    ("query", "check"),
    [
        (semantic.semantic_legal_name, LEGAL_NAME),
        (semantic.semantic_cause_line, CAUSE_AND_LINE),
        (semantic.semantic_description_cause, DESCRIPTION_AND_CAUSE),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_keeps_all_edge_case_rows_and_flags_blank_text_without_reviews(
    spark, odd_extracts, query, check
):
    flags_by_key = dict(
        query(spark, odd_extracts).select(check.key, "flagged").collect()
    )
    subjects = check.subjects(Book(spark, odd_extracts).clean).collect()
    assert sorted(flags_by_key) == sorted(row[check.key] for row in subjects)
    blank_text_keys = [
        row[check.key]
        for row in subjects
        if not all(row[column] for column in check.text_columns)
    ]
    assert blank_text_keys and all(flags_by_key[key] for key in blank_text_keys)


def test_long_description_is_not_truncated(spark, warehouse):
    padding = " ".join(f"filler{n}" for n in range(3000))
    causes = {"flames": "Fire", "thieves": "Theft"}
    training_rows = [
        (f"{cause}{n}", word, cause)
        for word, cause in causes.items()
        for n in range(40)
    ]
    fnol_rows = [
        *training_rows,
        ("fits", f"{padding} flames", "Fire"),
        ("differs", f"{padding} thieves", "Fire"),
    ]
    fnol_rows += [
        (f"thread{n}", padding, cause) for n, cause in enumerate(["Theft"] * 2)
    ]
    df = create_dataframe(
        spark, "fnol_id string, description string, cause_of_loss string", fnol_rows
    )
    judge_without_reviews = LearnedJudge(
        create_dataframe(spark, schemas.STEWARD_REVIEW_SCHEMA, [])
    )
    evaluated = flag_rows(
        warehouse, DESCRIPTION_AND_CAUSE, judge_without_reviews, df, df, Run.start()
    )
    verdicts = dict(evaluated.select("fnol_id", "verdict").collect())
    assert (verdicts["fits"], verdicts["differs"]) == (True, False)


class StubJudge:
    """Stub that returns a fixed verdict, records input row counts and raises TimeoutError for the claim check."""

    name = "fixed"

    def __init__(self, verdict):
        self.verdict, self.shown = verdict, []

    def verdicts(self, check, texts, population):
        if check is CAUSE_AND_LINE:
            raise TimeoutError
        self.shown.append(texts.count())
        return texts.select(
            TEXT_ID,
            F.lit(self.verdict).cast("boolean").alias("verdict"),
            F.lit("").alias("issue"),
        )


def test_semantic_run_limits_sample_skips_failed_check_and_overwrites_flagged_rows(
    spark, warehouse
):
    def make_texts(check):
        return spark.range(10).selectExpr(
            *(f"string(id) AS {name}" for name in (check.key, *check.text_columns))
        )

    null_judge = StubJudge(None)
    skipped = run_semantic_checks(
        warehouse,
        make_texts,
        SemanticSettings(null_judge, sample_rows=3),
        Run.start("one"),
    )
    assert skipped == [CAUSE_AND_LINE.name] and null_judge.shown == [3, 3]
    assert warehouse.flagged(schemas.PARTY).read().count() == 3

    always_pass_settings = SemanticSettings(
        StubJudge(True), sample_rows=3, checks=[LEGAL_NAME]
    )
    run_semantic_checks(warehouse, make_texts, always_pass_settings, Run.start("two"))
    assert warehouse.flagged(schemas.PARTY).read().isEmpty()
    logged = bag(warehouse.semantic_log.read(), "run_id", "rows_evaluated", "flag_rate")
    assert logged == {("one", 3, 1.0): 2, ("two", 3, 0.0): 1}


def test_semantic_checks_can_be_disabled(warehouse):
    assert (
        run_semantic_checks(
            warehouse, Mock(side_effect=AssertionError), None, Run.start()
        )
        == []
    )
    assert not warehouse.semantic_log.exists()


def test_evaluates_200_rows_per_check_by_default(spark, data_dir):
    log = semantic.semantic_check_run(spark, str(data_dir / "sf0.01"))
    assert set(bag(log, "entity", "severity", "text_columns", "rows_evaluated")) == {
        ("party", "MEDIUM", "legal_name", 200),
        ("claim", "MEDIUM", "cause_of_loss,line_of_business", 200),
        ("fnol", "LOW", "description,cause_of_loss", 200),
    }
    assert all(
        0 < flagged < 60 and rate == flagged / 200
        for flagged, rate in bag(log, "rows_flagged", "flag_rate")
    )


def test_hosted_verdicts_require_endpoint(spark, small_extracts):
    with pytest.raises(ValueError, match=hosted.URL_SETTING):
        semantic.semantic_model_verdicts(spark, small_extracts)


def test_learned_verdicts_include_specific_reason_per_flagged_row(spark, data_dir):
    book = Book(spark, str(data_dir / "sf0.01"))
    verdicts = semantic.semantic_learned_verdicts(spark, book.folder)
    records = {
        (check.name, key): 1
        for check in CHECKS
        for key in values(check.subjects(book.clean), check.key)
    }
    assert bag(verdicts, "check_name", "record_id") == records
    assert bag(verdicts, "judge", "flagged = (issue IS NOT NULL)") == {
        ("learned", True): len(records)
    }
    assert all(
        "above all" in issue
        for issue in values(verdicts.filter("NOT verdict"), "issue")
    )
    assert len(bag(verdicts, "issue")) > 10


def test_hosted_requests_run_in_multiple_tasks_and_only_failed_request_gets_null_verdict(
    spark,
):
    def stub_model(prompt):
        # Fail for one input; otherwise return the partition ID of the calling task.
        if '"13"' in prompt:
            raise ConnectionRefusedError
        return json.dumps({"ok": False, "issue": str(TaskContext.get().partitionId())})

    texts = spark.range(100, numPartitions=1).selectExpr(
        "string(id) AS legal_name", f"string(id) AS {TEXT_ID}"
    )
    verdicts = (
        HostedJudge(stub_model, tasks=3).verdicts(LEGAL_NAME, texts, texts).collect()
    )
    assert [row[TEXT_ID] for row in verdicts if row.verdict is None] == ["13"]
    assert {row.issue for row in verdicts} == {None, "0", "1", "2"}


def test_hosted_model_is_called_once_per_distinct_text_without_record_ids(
    spark, warehouse, tmp_path
):
    prompt_log = tmp_path / "prompts.jsonl"

    def stub_model(prompt):
        # Return canned responses instead of calling a language model.
        with prompt_log.open("a") as log_file:
            log_file.write(json.dumps(prompt) + "\n")
        if "asdf" in prompt:
            return 'Here you are: ```json\n{"ok": false, "issue": "keyboard mash"}\n```'
        return '{"ok": true, "issue": ""}' if "Alder" in prompt else "I cannot say."

    rows = [("PTY1", "Alder Ltd"), ("PTY2", "asdf"), ("PTY3", "asdf"), ("PTY4", "?")]
    parties = create_dataframe(spark, "party_id string, legal_name string", rows)
    settings = SemanticSettings(HostedJudge(stub_model), checks=[LEGAL_NAME])
    verdicts = evaluate_samples(warehouse, lambda _: parties, settings, Run.start())
    assert set(bag(verdicts, "record_id", "flagged", "issue")) == {
        ("PTY1", False, None),
        ("PTY2", True, "keyboard mash"),
        ("PTY3", True, "keyboard mash"),
        ("PTY4", True, "no verdict could be given"),
    }
    assert set(values(verdicts, "judge")) == {"hosted"}
    assert (
        len(prompt_log.read_text().splitlines()) == 3
        and "PTY" not in prompt_log.read_text()
    )


def make_http_error(status):
    return HTTPError(
        "https://judge.example.test", status, "made up for the test", None, None
    )


def test_configured_endpoint_sends_model_token_and_prompt_and_retries_transient_errors(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set(hosted.URL_SETTING, "https://judge.example.test")
    session.conf.set(hosted.MODEL_SETTING, "some-model")
    session.conf.set(hosted.TOKEN_VARIABLE_SETTING, "JUDGE_TOKEN")
    # The token and response are dummy test values.
    monkeypatch.setenv("JUDGE_TOKEN", "made-up")
    response = io.BytesIO(
        json.dumps({"choices": [{"message": {"content": "fine"}}]}).encode()
    )
    mock_urlopen = Mock(side_effect=[make_http_error(429), TimeoutError(), response])
    monkeypatch.setattr(hosted, "urlopen", mock_urlopen)
    monkeypatch.setattr(hosted, "sleep", Mock())

    assert HostedJudge.configured(session).ask("question") == "fine"
    request = mock_urlopen.call_args.args[0]
    body = json.loads(request.data)
    assert (body["model"], body["messages"][0]["content"]) == ("some-model", "question")
    assert request.get_header("Authorization") == "Bearer made-up"


def test_unauthorized_request_is_not_retried(monkeypatch):
    monkeypatch.setattr(hosted, "urlopen", Mock(side_effect=[make_http_error(401)]))
    with pytest.raises(HTTPError):
        ChatEndpoint("https://judge.example.test", "some-model")("question")
