"""Streaming job that updates the collected premium per policy as transactions arrive, settle or fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebook.functions.sql import sql
from closebook.operators.joins import restrict
from closebook.operators.merge import DELETE_FLAG
from closebook.operators.rules import PASS_CONDITION
from closebook.plans import conform
from closebook.plans.entities import BILLING
from closebook.plans.policies import COLLECTED
from closebook.run import RUN_METADATA_SCHEMA, Run
from closebook.sources.warehouse import Warehouse
from closebook.streaming.feed import Feed, start_stream, read_before_increment

_CREDIT_TYPE = "struct<policy_id: string, amount: decimal(18,2)>"
_TRANSACTIONS_SCHEMA = (
    f"txn_id string, extract_ts string, credit {_CREDIT_TYPE}, withdrawn {_CREDIT_TYPE}"
)
_TOTALS_SCHEMA = f"policy_id string, transactions bigint, with_amount bigint, collected_premium decimal(28,2), {RUN_METADATA_SCHEMA}"


def start_collected_premium(
    warehouse: Warehouse, feed: Feed, run: Run
) -> StreamingQuery:
    """Start a stream that updates the totals incrementally: a newer transaction version retracts the previous credit.

    A policy's transactions are never re-aggregated, however many it has.
    """
    credits_table = warehouse.table(
        "policy.premium_credits", key="txn_id", found_by="txn_id"
    )
    totals_table = warehouse.collected_premium
    credits_table.create(_TRANSACTIONS_SCHEMA)
    totals_table.create(_TOTALS_SCHEMA)

    def process_batch(batch_df: DataFrame, increment: str) -> None:
        existing_df = restrict(
            read_before_increment(credits_table, increment, batch_df.select("txn_id")),
            batch_df,
            "txn_id",
        )
        changes_df = credits_table.put(
            _get_credit_changes(batch_df, existing_df), [increment]
        )
        policy_ids_df = changes_df.selectExpr(
            "explode(array(credit.policy_id, withdrawn.policy_id))"
        )
        totals_table.put(
            run.stamp(
                _calculate_updated_totals(
                    changes_df,
                    read_before_increment(totals_table, increment, policy_ids_df),
                )
            ),
            [increment],
        )

    return start_stream(
        warehouse, "collected_premium", BILLING.extract, feed, process_batch
    )


def _get_credit_changes(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the credit to apply and the previous credit to retract, if any, for each new or updated transaction."""
    return sql(
        f"""SELECT txn_id, arrived.extract_ts, IF({PASS_CONDITION} AND {COLLECTED}, struct(policy_id, amount), NULL) AS credit,
               known.credit AS withdrawn
        FROM $arrived arrived LEFT JOIN $known known USING (txn_id)
        WHERE known.extract_ts IS NULL OR arrived.extract_ts > known.extract_ts""",
        arrived=conform.validate_rows(
            BILLING, conform.get_latest_records(BILLING, batch_df), {}
        ),
        known=existing_df,
    )


def _calculate_updated_totals(changes_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Return updated totals for the affected policies. A policy with no transactions left is flagged for deletion."""
    deltas_df = sql(
        """SELECT moved.policy_id, sign AS transactions, IF(moved.amount IS NULL, 0, sign) AS with_amount,
               IF(sign > 0, moved.amount, -moved.amount) AS collected_premium
        FROM $changed LATERAL VIEW stack(2, 1, credit, -1, withdrawn) AS sign, moved WHERE moved IS NOT NULL""",
        changed=changes_df,
    )
    return sql(
        f"""SELECT policy_id, sum(transactions) AS transactions, sum(with_amount) AS with_amount,
               CAST(IF(sum(with_amount) > 0, sum(collected_premium), NULL) AS decimal(28,2)) AS collected_premium,
               sum(transactions) = 0 AS {DELETE_FLAG}
        FROM $figures GROUP BY policy_id""",
        figures=deltas_df.unionByName(
            restrict(totals_df, deltas_df, "policy_id"), allowMissingColumns=True
        ),
    )
