"""Audit reconciliations that trace every amount from its source extract to the ledger."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.ratios import ratio
from closebook.functions.sql import literal, recode, sql
from closebook.operators.layout import create_literal_df, union_all
from closebook.operators.rules import FAILED, PASS_CONDITION
from closebook.plans.chart import (
    CLAIMS_COST,
    EXPENSES,
    PREMIUM,
    Subledger,
    sum_categories_sql,
)
from closebook.plans.entities import ENTITIES
from closebook.plans.journals import calculate_required_positions

# All foreign keys, as (child entity, column, parent entity).
FOREIGN_KEYS = (
    ("quote", "party_id", "party"),
    ("quote", "producer_id", "producer"),
    ("policy", "quote_id", "quote"),
    ("policy", "party_id", "party"),
    ("policy", "producer_id", "producer"),
    ("policy_fee", "policy_id", "policy"),
    ("billing_transaction", "policy_id", "policy"),
    ("claim", "policy_id", "policy"),
    ("claim", "party_id", "party"),
    ("fnol", "claim_id", "claim"),
    ("reinsurance_contract", "reinsurer_party_id", "party"),
)
CHILD_ENTITIES = tuple(dict.fromkeys(child for child, _, _ in FOREIGN_KEYS))
PARENT_ENTITIES = tuple(dict.fromkeys(parent for _, _, parent in FOREIGN_KEYS))


def referential_integrity(
    children: Mapping[str, DataFrame], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each foreign key's values by outcome: null, matched, quarantined parent or unknown parent.

    ``children`` holds the rows to check and ``parents`` the validated rows, both keyed by entity name. Each
    entity is aggregated separately because a large one would get only a few tasks in a shared stage.
    """
    reference_counts = union_all(
        _count_references(name, df, parents) for name, df in children.items()
    )
    zero_counts = create_literal_df(
        reference_counts.sparkSession,
        [
            {"entity": child, "column_name": column, "row_count": 0}
            for child, column, _ in FOREIGN_KEYS
        ],
        "entity string, column_name string, row_count bigint",
    )
    return sql(
        f"""SELECT entity, column_name, sum(row_count) AS rows_checked,
               sum(IF(is_null, row_count, 0)) AS null_refs,
               sum(IF(is_clean, row_count, 0)) AS matched,
               sum(IF(NOT is_clean, row_count, 0)) AS parent_quarantined,
               sum(IF(NOT is_null AND is_clean IS NULL, row_count, 0)) AS parent_unknown
        FROM $tallies GROUP BY entity, column_name""",
        tallies=union_all([reference_counts, zero_counts]),
    )


def _count_references(
    entity: str, df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count an entity's rows by foreign key, whether its value is null, and the parent's validation status.

    References are pre-aggregated by value, so a parent with many children joins to a single row. The
    aggregation and join share one shuffle, which identifies each foreign key by index rather than by name.
    """
    foreign_keys = dict(
        enumerate(
            (column, parent)
            for child, column, parent in FOREIGN_KEYS
            if child == entity
        )
    )
    columns = {index: column for index, (column, _) in foreign_keys.items()}
    stack_args = ", ".join(f"{index}, {column}" for index, column in columns.items())
    parent_statuses = union_all(
        parents[parent].selectExpr(
            f"{index} AS key_number",
            f"{ENTITIES[parent].key} AS id",
            f"{PASS_CONDITION} AS is_clean",
        )
        for index, (_, parent) in foreign_keys.items()
    )
    return sql(
        f"""WITH counted AS (SELECT key_number, id, count(*) AS row_count FROM $references GROUP BY key_number, id),
        tallied AS (
            SELECT key_number, id IS NULL AS is_null, is_clean, sum(row_count) AS row_count
            FROM counted LEFT JOIN $verdicts USING (key_number, id) GROUP BY ALL)
        SELECT {literal(entity)} AS entity, {recode("key_number", columns)} AS column_name, is_null, is_clean, row_count
        FROM tallied""",
        references=df.selectExpr(
            f"stack({len(foreign_keys)}, {stack_args}) AS (key_number, id)"
        ),
        verdicts=parent_statuses,
    )


def build_control_total_bridge(
    subledger: Subledger, converted_df: DataFrame, validated_df: DataFrame
) -> DataFrame:
    """Split each measure of a subledger into superseded, quarantined, not posted and posted rows.

    ``converted_df`` holds all raw rows. Superseded totals are the raw totals minus the validated totals,
    which avoids grouping old versions and duplicates by id.
    """
    measures = ", ".join(
        f"{literal(p.measure)}, {p.amount}, {p.condition}" for p in subledger.postings
    )
    unpivot_sql = f"LATERAL VIEW stack({len(subledger.postings)}, {measures}) AS measure, value, posts"
    agg_sql = "count(*) AS records, count(value) AS valued, sum(value) AS total"
    return sql(
        f"""WITH outcomes AS (
            SELECT measure, {agg_sql},
                   CASE WHEN {FAILED} THEN 'QUARANTINED' WHEN posts THEN 'POSTED' ELSE 'NOT_POSTED' END AS outcome
            FROM $judged {unpivot_sql} GROUP BY ALL),
        movements AS (
            SELECT measure, 'SUPERSEDED' AS bucket, 1 AS sign, {agg_sql} FROM $converted {unpivot_sql} GROUP BY measure
            UNION ALL
            SELECT measure, stack(2, outcome, 1, 'SUPERSEDED', -1), records, valued, total FROM outcomes)
        SELECT measure, bucket, sum(sign * records) AS row_count,
               CAST(IF(sum(sign * valued) > 0, sum(sign * total), NULL) AS decimal(28,2)) AS amount
        FROM movements GROUP BY measure, bucket HAVING row_count > 0""",
        converted=converted_df,
        judged=validated_df,
    )


def summarize_by_source(lines: DataFrame) -> DataFrame:
    """Aggregate booked amounts by account, period and source extract."""
    by_extract = lines.groupBy(
        "account_code", "posting_period", "source_table", "source_system", "extract_ts"
    )
    return by_extract.agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))


def reconcile_claims(claims: DataFrame, booked_lines: DataFrame) -> DataFrame:
    """Reconcile the claims' current required positions with their booked amounts, by account and origin period."""
    return sql(
        """WITH both_sides AS (
            SELECT claim_id, account_code, origin_period, amount AS required, 0 AS booked FROM $required
            UNION ALL
            SELECT claim_id, account_code, origin_period, 0, coalesce(amount, 0) FROM $booked),
        per_claim AS (
            SELECT account_code, origin_period, sum(required) AS required, sum(booked) AS booked
            FROM both_sides GROUP BY claim_id, account_code, origin_period)
        SELECT account_code, origin_period, sum(required) AS required, sum(booked) AS booked,
               sum(required) - sum(booked) AS difference, count_if(required <> booked) AS mismatched_claims
        FROM per_claim GROUP BY account_code, origin_period""",
        required=calculate_required_positions(claims),
        booked=booked_lines,
    )


def summarize_journals(arrival_log: DataFrame) -> DataFrame:
    """Aggregate claim counts, line counts and adjustments by batch, entry type and late-arrival type."""
    return sql(
        f"""SELECT batch_id, entry_type, late_type, count(DISTINCT claim_id) AS claims, count(*) AS lines,
               sum(adjustment) AS adjustment, {sum_categories_sql("LOSS", amount="adjustment")} AS loss_adjustment,
               {sum_categories_sql("RESERVE", amount="adjustment")} AS reserve_adjustment
        FROM $log GROUP BY batch_id, entry_type, late_type""",
        log=arrival_log,
    )


def period_ratios(balances: DataFrame) -> DataFrame:
    """Calculate booked and restated losses and ratios per period, from balances by posting and origin period."""
    return _aggregate_period_totals(balances).selectExpr(
        "ledger_view",
        "period",
        "losses",
        f"{ratio('losses', 'premium', 4)} AS loss_ratio",
        f"{ratio('losses + expenses', 'premium', 4)} AS combined_ratio",
    )


def calculate_batch_impact(balances: DataFrame) -> DataFrame:
    """Calculate each period's booked and restated losses and ratios before and after each batch that affected it.

    ``balances`` must be grouped by posting period, origin period and batch.
    """
    return sql(
        f"""WITH running AS (
            SELECT batch_id, ledger_view, period, losses AS losses_delta,
                   (sum(losses) OVER so_far) - losses AS losses_before, sum(losses) OVER so_far AS losses_after,
                   sum(premium) OVER so_far AS premium, sum(expenses) OVER so_far AS expenses
            FROM $totals WINDOW so_far AS (PARTITION BY ledger_view, period ORDER BY batch_id NULLS FIRST))
        SELECT batch_id, ledger_view, period, losses_before, losses_after, losses_delta,
               {ratio("losses_before", "premium", 4)} AS loss_ratio_before,
               {ratio("losses_after", "premium", 4)} AS loss_ratio_after,
               {ratio("losses_before + expenses", "premium", 4)} AS combined_ratio_before,
               {ratio("losses_after + expenses", "premium", 4)} AS combined_ratio_after,
               row_number() OVER by_size AS delta_rank
        FROM running WHERE batch_id IS NOT NULL
        WINDOW by_size AS (PARTITION BY batch_id, ledger_view ORDER BY abs(losses_delta) DESC, period)""",
        totals=_aggregate_period_totals(balances, "batch_id"),
    )


def _aggregate_period_totals(balances: DataFrame, *by: str) -> DataFrame:
    unpivot_sql = "stack(2, 'booked', posting_period, 'restated', origin_period) AS (ledger_view, period)"
    return (
        balances.selectExpr("*", unpivot_sql)
        .filter("period IS NOT NULL")
        .groupBy(*by, "ledger_view", "period")
        .agg(
            F.expr(PREMIUM).alias("premium"),
            F.expr(EXPENSES).alias("expenses"),
            F.expr(CLAIMS_COST).alias("losses"),
        )
    )
