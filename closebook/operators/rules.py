"""Declarative data quality rules, single-pass row validation, and rule failure counts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import combinations, islice

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from closebook.functions.ratios import ratio
from closebook.functions.sql import literal, is_in, sql
from closebook.operators.joins import lookup
from closebook.operators.layout import create_literal_df

HIGH = "HIGH"
MEDIUM = "MEDIUM"
LOW = "LOW"

PASS_CONDITION = "dq_status = 'PASS'"
FAILED = "dq_status = 'FAIL'"

PASS_COUNTERS = 16
"""Maximum number of non-HIGH rule combinations a ``PassCounter`` tracks. Each costs a comparison per row."""


@dataclass(frozen=True)
class Rule:
    """A data quality check on one column. A HIGH violation fails the row; other violations are only recorded.

    ``condition`` is a SQL predicate; null counts as a violation. A referential rule also specifies the
    ``parent`` table and its unique key column.
    """

    rule_id: str
    rule_type: str
    column_name: str
    severity: str
    condition: str
    description: str
    parent: str | None = None
    parent_key: str | None = None

    def __post_init__(self) -> None:
        if "," in self.rule_id:
            raise ValueError(
                f"rule ids are listed with commas and cannot contain one: {self.rule_id}"
            )


def not_null(column: str, rule_id: str | None = None, severity: str = HIGH) -> Rule:
    """Build a rule that requires the column to be non-null."""
    condition = f"{column} IS NOT NULL"
    return Rule(
        rule_id or f"NN_{column}",
        "NOT_NULL",
        column,
        severity,
        condition,
        description=condition,
    )


def in_range(
    column: str,
    low: float | None,
    high: float | None = None,
    rule_id: str | None = None,
    severity: str = HIGH,
) -> Rule:
    """Build a rule that requires the column to be within inclusive bounds; ``None`` means unbounded."""
    bound_checks = [
        f"{column} {op} {bound}"
        for op, bound in ((">=", low), ("<=", high))
        if bound is not None
    ]
    condition = " AND ".join(bound_checks) or f"{column} IS NOT NULL"
    return Rule(
        rule_id or f"RNG_{column}",
        "RANGE",
        column,
        severity,
        condition,
        description=condition,
    )


def in_set(
    column: str,
    allowed: Iterable[object],
    rule_id: str | None = None,
    severity: str = MEDIUM,
) -> Rule:
    """Build a rule that requires the column to be one of the allowed values."""
    condition = is_in(column, allowed)
    return Rule(
        rule_id or f"SET_{column}",
        "IN_SET",
        column,
        severity,
        condition,
        description=condition,
    )


def matches(
    column: str, pattern: str, rule_id: str | None = None, severity: str = MEDIUM
) -> Rule:
    """Build a rule that requires the column to fully match a regular expression."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    condition = f"{column} RLIKE {anchored_pattern}"
    return Rule(
        rule_id or f"RE_{column}",
        "REGEX",
        column,
        severity,
        condition,
        f"{column} matches {pattern}",
    )


def references(
    column: str,
    parent: str,
    rule_id: str | None = None,
    severity: str = HIGH,
    parent_key: str | None = None,
) -> Rule:
    """Build a foreign key rule that allows nulls. ``parent_key`` defaults to the same column name."""
    condition = f"{column} IS NULL OR {_match_flag_name(column, parent)}"
    description = f"{column} is null or names a clean {parent}"
    parent_key = parent_key or column
    return Rule(
        rule_id or f"REF_{column}",
        "REFERENTIAL",
        column,
        severity,
        condition,
        description,
        parent,
        parent_key,
    )


def _match_flag_name(column: str, parent: str) -> str:
    return f"_{column}_in_{parent}"


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``failed_rules`` (ids in rule order, comma-joined) and ``dq_status`` (PASS or FAIL) to each row."""
    columns = [f"`{name}`" for name in df.columns]
    for rule in rules:
        if rule.parent:
            match_flag = _match_flag_name(rule.column_name, rule.parent)
            keys_df = parents[rule.parent].selectExpr(
                f"{rule.parent_key} AS {rule.column_name}", f"true AS {match_flag}"
            )
            df = lookup(df, keys_df, rule.column_name)
    failed_ids_sql = "".join(
        f", IF({rule.condition}, NULL, {literal(rule.rule_id)})" for rule in rules
    )
    is_valid = (
        " AND ".join(f"({rule.condition})" for rule in rules if rule.severity == HIGH)
        or "true"
    )
    return df.selectExpr(
        *columns,
        f"concat_ws(','{failed_ids_sql}) AS failed_rules",
        f"IF({is_valid}, 'PASS', 'FAIL') AS dq_status",
    )


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that pass all HIGH rules, without the validation columns."""
    return validated_df.filter(PASS_CONDITION).drop("failed_rules", "dq_status")


def get_invalid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that fail a HIGH rule, with the ids of all their failed rules."""
    return validated_df.filter(FAILED)


def count_rule_outcomes(validated_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows per ``by`` group and combination of failed rules. Counts are additive across loads."""
    return validated_df.groupBy(*by, "failed_rules", "dq_status").agg(
        F.count("*").alias("row_count")
    )


class PassCounter:
    """Counts passing rows as they are written, to avoid reading them back.

    An observation cannot group, so it uses one counter per combination of non-HIGH rules, shortest first.
    Use ``count_rule_outcomes`` for failing rows and, if ``covers_all`` is false, for the longer combinations.
    """

    def __init__(self, rules: Sequence[Rule]):
        warning_ids = [rule.rule_id for rule in rules if rule.severity != HIGH]
        outcomes = (
            ",".join(ids)
            for size in range(len(warning_ids) + 1)
            for ids in combinations(warning_ids, size)
        )
        self.covers_all = 2 ** len(warning_ids) <= PASS_COUNTERS
        self._verdicts = sorted(set(islice(outcomes, PASS_COUNTERS)))
        self._observation = Observation()

    def watch(self, validated_df: DataFrame) -> DataFrame:
        """Attach counters populated by the first action. Retried tasks count once as long as no shuffle follows."""
        counts = (
            F.count_if(F.expr(f"{PASS_CONDITION} AND failed_rules = {literal(ids)}"))
            for ids in self._verdicts
        )
        return validated_df.observe(self._observation, F.array(*counts).alias("counts"))

    def tallies(self) -> list[dict[str, object]]:
        """Return the counts in ``count_rule_outcomes`` format. Blocks until the observed action completes."""
        counts = zip(self._verdicts, self._observation.get["counts"], strict=True)
        return [
            {"failed_rules": ids, "dq_status": "PASS", "row_count": count}
            for ids, count in counts
            if count
        ]

    def uncounted(self, validated_df: DataFrame) -> DataFrame:
        """Return the rows not counted in ``tallies``."""
        return validated_df.filter(
            f"NOT ({PASS_CONDITION} AND {is_in('failed_rules', self._verdicts)})"
        )


def summarize_rule_results(
    counts_df: DataFrame, rules: Mapping[str, Sequence[Rule]], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per entity, rule and ``by`` group, from outcome counts that have an ``entity`` column.

    Without ``by``, an entity that has no rows still reports each of its rules as passed.
    """
    catalog_df = create_literal_df(
        counts_df.sparkSession,
        [
            {"entity": entity, **asdict(rule)}
            for entity, entity_rules in rules.items()
            for rule in entity_rules
        ],
        "entity string, rule_id string, rule_type string, column_name string, severity string, description string",
    )
    return sql(
        f"""WITH counted AS (
            SELECT {", ".join([*by, *catalog_df.columns])},
                   coalesce(sum(row_count), 0) AS rows_evaluated,
                   sum(IF(find_in_set(rule_id, failed_rules) > 0, row_count, 0)) AS rows_failed
            FROM $catalog {"INNER" if by else "LEFT"} JOIN $tallies USING (entity)
            GROUP BY ALL)
        SELECT *, coalesce({ratio("rows_failed", "rows_evaluated", 6)}, 0) AS fail_rate, rows_failed = 0 AS passed
        FROM counted""",
        catalog=catalog_df,
        tallies=counts_df,
    )
