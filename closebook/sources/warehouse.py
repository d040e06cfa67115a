"""The warehouse zones and tables that the jobs publish under one root directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from closebook.errors import MissingTablesError
from closebook.run import RUN_METADATA_SCHEMA
from closebook.sources.files import FileSystem
from closebook.sources.landing import LandingArea
from closebook.sources.schemas import Extract
from closebook.sources.scratch import new_scratch_path
from closebook.sources.table import Table

ZONES = (
    "landing",
    "raw",
    "clean",
    "master",
    "underwriting",
    "policy",
    "claims",
    "finance",
    "control",
)

AUDIT_LOG_SCHEMA = """entity string, batch_id string, control_column string, source_systems string, file_count bigint,
    source_row_count bigint, target_row_count bigint, row_variance bigint, source_control_total decimal(38,6),
    target_control_total decimal(38,6), control_total_variance decimal(38,6), rows_balanced boolean,
    control_total_balanced boolean, status string, message string, landing_paths string,
    started_at timestamp, ended_at timestamp, duration_sec double"""
EXCEPTION_LOG_SCHEMA = """entity string, batch_id string, control_name string, severity string, expected string,
    actual string, message string"""
QUALITY_LOG_SCHEMA = """entity string, batch_id string, rule_id string, rule_type string, column_name string,
    severity string, description string, rows_evaluated bigint, rows_failed bigint, fail_rate double, passed boolean"""
SEMANTIC_LOG_SCHEMA = """check_name string, entity string, severity string, text_columns string, judge string,
    sample_rows bigint, rows_evaluated bigint, rows_flagged bigint, flag_rate double"""
LATE_ARRIVAL_LOG_SCHEMA = """batch_id string, claim_id string, account_code string, origin_period string,
    booking_date date, late_type string, gl_category string, line_of_business string, region string,
    posting_period string, entry_type string, previously_booked decimal(18,2), now_required decimal(18,2),
    adjustment decimal(18,2), report_lag_days int"""


class Warehouse:
    """Catalog of all warehouse tables. It is stateless, so a new instance can resume any job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, self.root)
        self.landing = LandingArea(self.files, f"{self.root}/landing")

        self.dim_party = self.table("master.dim_party", found_by="party_id")
        self.dim_producer = self.table("master.dim_producer")
        self.party_kyc_profile = self.table("master.party_kyc_profile")
        self.fact_quote = self.table("underwriting.fact_quote")
        self.risk_appetite_summary = self.table("underwriting.risk_appetite_summary")
        self.fact_policy = self.table("policy.fact_policy")
        self.fact_policy_fee = self.table("policy.fact_policy_fee")
        self.premium_summary = self.table("policy.premium_summary")
        self.collected_premium = self.table(
            "policy.collected_premium", key="policy_id", found_by="policy_id"
        )
        self.earning_schedule = self.table("policy.earning_schedule")
        self.fact_claim = self.table(
            "claims.fact_claim", key="claim_id", found_by="claim_id"
        )
        self.fraud_triage = self.table("claims.fraud_triage", key="claim_id")

        self.gl_detail = self.table("finance.gl_detail", found_by="source_ref")
        self.journal_index = self.table("finance.journal_index", found_by="source_ref")
        self.trial_balance = self.table(
            "finance.trial_balance", key="coalesce(posting_period, '')"
        )
        self.trial_balance_by_origin = self.table(
            "finance.trial_balance_by_origin", key="coalesce(origin_period, '')"
        )
        self.period_register = self.table(
            "finance.period_register", required=("posting_period", "status")
        )
        self.period_closings = self.table(
            "finance.period_closings", required=("booking_date", "closed_through")
        )
        self.late_arrival_log = self.table(
            "finance.late_arrival_log", required=("batch_id", "account_code")
        )
        self.reinsurance_ceded = self.table("finance.reinsurance_ceded")

        self.audit_log = self.table("control.audit_log", required=("entity", "status"))
        self.exception_log = self.table(
            "control.exception_log", required=("entity", "control_name")
        )
        self.quality_log = self.table(
            "control.quality_log", required=("entity", "rule_id")
        )
        self.semantic_log = self.table("control.semantic_log", required=("check_name",))
        self.closed_period_log = self.table(
            "control.closed_period_log", required=("batch_id",)
        )
        self.column_register = self.table(
            "control.column_register", required=("table_name", "column_name", "tag")
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse in the session's shared scratch space."""
        return cls(spark, new_scratch_path(spark))

    def table(
        self,
        name: str,
        key: str | None = None,
        required: Sequence[str] = (),
        found_by: str | None = None,
    ) -> Table:
        """Return the table with the given qualified name (``zone.name``)."""
        return Table(self.files, self.root, name, key, required, found_by)

    def named_tables(self) -> dict[str, Table]:
        """Return the tables keyed by attribute name. Excludes the per-entity staging tables."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def raw(self, extract: Extract) -> Table:
        """Return the table of unmodified landed rows and their lineage columns."""
        return self.table(f"raw.{extract.name}", found_by=extract.key)

    def clean(self, extract: Extract) -> Table:
        """Return the table holding the latest version of each valid record, cast to its target types."""
        return self.table(
            f"clean.{extract.name}", key=extract.key, found_by=extract.key
        )

    def quarantine(self, extract: Extract) -> Table:
        """Return the table of rows rejected by a hard rule. A record has one entry per batch in which it failed."""
        composite_key = f"concat(batch_id, '/', {extract.key})"
        return self.table(
            f"clean.{extract.name}_quarantine", key=composite_key, found_by=extract.key
        )

    def flagged(self, extract: Extract) -> Table:
        """Return the table of clean rows flagged by a semantic check."""
        return self.table(f"clean.{extract.name}_flagged")

    def rule_monitor(self, extract: Extract) -> Table:
        """Return the table of running failure rates for an entity's data quality rules."""
        return self.table(f"control.{extract.name}_rule_monitor")

    def create(self) -> None:
        """Create any missing zones and control log tables."""
        for zone in ZONES:
            self.files.make_folder(f"{self.root}/{zone}")
        for log_table, schema in (
            (self.audit_log, AUDIT_LOG_SCHEMA),
            (self.exception_log, EXCEPTION_LOG_SCHEMA),
            (self.quality_log, QUALITY_LOG_SCHEMA),
            (self.semantic_log, SEMANTIC_LOG_SCHEMA),
        ):
            log_table.create(f"{schema}, {RUN_METADATA_SCHEMA}")


def require_tables(*tables: Table) -> None:
    """Raise ``MissingTablesError`` listing any of the given tables that have not been published."""
    missing = [table.name for table in tables if not table.exists()]
    if missing:
        raise MissingTablesError(
            f"run the base load first; missing: {', '.join(missing)}"
        )
