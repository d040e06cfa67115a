"""Lazy plans for every table of the book, read directly from a folder of extracts.

Use this for queries that do not need a materialized warehouse: Spark prunes the columns that a query
does not use. The jobs run the same plans and persist each stage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from closebook.operators.joins import exclude, lookup, restrict
from closebook.operators.layout import union_all
from closebook.operators.rules import get_valid_rows
from closebook.operators.versions import first_per_key
from closebook.plans import claims, conform, journals, ledger, policies
from closebook.plans.batches import PRIOR_MONTH, Batch, list_batches
from closebook.plans.chart import CLAIMS, FEES, PREMIUMS
from closebook.plans.entities import (
    CLAIM,
    ENTITIES,
    FNOL,
    LATE_CLAIM,
    PARTY,
    POLICY,
    POLICY_FEE,
    PRODUCER,
    Entity,
)
from closebook.session import run_concurrently


class Book:
    """The extracts in ``folder`` and their derived tables. Each batch closes the months before its booking month."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._raw: dict[Entity, DataFrame] = {}
        self._clean: dict[Entity, DataFrame] = {}

    def raw(self, entity: Entity) -> DataFrame:
        """Return the entity's raw extract."""
        if entity not in self._raw:
            self._raw[entity] = entity.extract.read(self.spark, self.folder)
        return self._raw[entity]

    def parents(self, entity: Entity) -> conform.Parents:
        """Return the clean parent tables used to validate the entity's foreign keys."""
        return {name: self.clean(ENTITIES[name]) for name in entity.parents}

    def judged(self, entity: Entity) -> DataFrame:
        """Return the latest records and the null-key rows, with their validation results."""
        return conform.judge(entity, self.raw(entity), self.parents(entity))

    def clean(self, entity: Entity) -> DataFrame:
        """Return the latest records that pass all HIGH rules."""
        if entity not in self._clean:
            self._clean[entity] = conform.clean(
                entity, self.raw(entity), self.parents(entity)
            )
        return self._clean[entity]

    @cached_property
    def batches(self) -> list[Batch]:
        """The late batches in booking order."""
        return list_batches(self.raw(LATE_CLAIM))

    @property
    def batch_ids(self) -> list[str]:
        """The ids of the late batches in booking order."""
        return [batch.id for batch in self.batches]

    @cached_property
    def current_claims(self) -> DataFrame:
        """The clean claims after all late batches."""
        revised_df = first_per_key(
            self.clean(LATE_CLAIM), "claim_id", "booking_date DESC"
        )
        return exclude(
            self.clean(CLAIM), self.clean(LATE_CLAIM), "claim_id"
        ).unionByName(revised_df.drop("batch_id"))

    @cached_property
    def _newest_notices(self) -> DataFrame:
        return conform.convert_columns(
            FNOL, conform.get_latest_records(FNOL, self.raw(FNOL))
        )

    def notices_with(self, *claim_columns: str) -> DataFrame:
        """Return clean loss notices enriched with claim columns. The same join enforces their referential rule."""
        claim_lookup_df = self.clean(CLAIM).selectExpr(
            "claim_id", *claim_columns, "true AS has_claim"
        )
        joined_df = lookup(self._newest_notices, claim_lookup_df, "claim_id")
        return joined_df.filter("claim_id IS NULL OR has_claim").drop("has_claim")

    @cached_property
    def first_notices(self) -> DataFrame:
        """The earliest loss notice for each claim.

        The referential check is skipped here because any notice that joins to a clean claim satisfies it.
        """
        return claims.first_notices(self._newest_notices)

    @cached_property
    def fact_claim(self) -> DataFrame:
        """The claim fact table for the base load."""
        return claims.fact_claim(
            self.clean(CLAIM), self.first_notices, self.clean(PARTY)
        )

    @cached_property
    def fact_policy(self) -> DataFrame:
        """The policy fact table, enriched with the insured party and producer."""
        return policies.fact_policy(
            self.clean(POLICY), self.clean(PARTY), self.clean(PRODUCER)
        )

    @cached_property
    def fact_policy_fee(self) -> DataFrame:
        """The fee fact table, enriched with the policy's line of business and region."""
        return policies.fact_policy_fee(self.clean(POLICY_FEE), self.clean(POLICY))

    @cached_property
    def base_claim_lines(self) -> DataFrame:
        """The paid loss and reserve lines posted by the base load."""
        return ledger.build_ledger_lines(CLAIMS, self.clean(CLAIM))

    @cached_property
    def base_ledger(self) -> DataFrame:
        """The ledger before any late batch."""
        policy_lines = [
            ledger.build_ledger_lines(PREMIUMS, self.clean(POLICY)),
            ledger.build_ledger_lines(FEES, self.fact_policy_fee),
        ]
        return union_all([*policy_lines, self.base_claim_lines])

    @cached_property
    def revised_claim_lines(self) -> DataFrame:
        """The base load's ledger lines for claims that appear in a late batch."""
        affected_df = conform.get_latest_records(
            CLAIM, restrict(self.raw(CLAIM), self.raw(LATE_CLAIM), "claim_id")
        )
        valid_df = get_valid_rows(
            conform.validate_rows(CLAIM, affected_df, self.parents(CLAIM))
        )
        return journals.claim_lines(ledger.build_ledger_lines(CLAIMS, valid_df))

    @cached_property
    def journals(self) -> DataFrame:
        """The adjustment journals of all late batches."""
        return journals.adjustment_journals(
            self.clean(LATE_CLAIM), self.revised_claim_lines, PRIOR_MONTH
        )

    @cached_property
    def arrival_log(self) -> DataFrame:
        """The late-arrival log of all batches."""
        return journals.arrival_log(self.journals)

    @cached_property
    def ledger(self) -> DataFrame:
        """The ledger after all late batches."""
        return self._with_journals(self.base_ledger)

    @cached_property
    def claim_lines(self) -> DataFrame:
        """All claim ledger lines after the late batches, with their ``claim_id``."""
        return journals.claim_lines(self._with_journals(self.base_claim_lines))

    def _with_journals(self, lines: DataFrame) -> DataFrame:
        # Repartition to compute the journals in a separate stage. In a stage shared with the much larger
        # base ledger, Spark would coalesce their expensive window operations into very few tasks.
        return union_all([lines, self.journals.repartition("record_id")])

    def balances(self, *by: str) -> DataFrame:
        """Union the trial balances of the base ledger and the journals, for reports to aggregate."""
        base_balances, journal_balances = run_concurrently(
            self.spark,
            lambda: ledger.trial_balance(self.base_ledger, *by),
            lambda: ledger.trial_balance(self.journals, *by),
        )
        return base_balances.unionByName(journal_balances)
