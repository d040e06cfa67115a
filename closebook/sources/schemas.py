"""Source system extract definitions: schema, business key and control column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Extract:
    """The source extract for one entity. ``control_column`` is the amount whose total must reconcile after loading."""

    name: str
    key: str
    schema: str
    control_column: str | None = None

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read ``raw_<name>.parquet`` (a file or a directory) from the extracts directory."""
        return spark.read.schema(self.schema).parquet(self.path_in(folder))

    def path_in(self, folder: str) -> str:
        """Return the path of this extract within the extracts directory."""
        return f"{folder}/raw_{self.name}.parquet"


_SOURCE_METADATA_SCHEMA = "source_system string, extract_ts string"

PARTY = Extract(
    "party",
    "party_id",
    f"""party_id string, party_type string, party_kind string, legal_name string, tax_id string, email string,
    phone string, date_of_birth string, address_line string, city string, country string, postal_code string,
    kyc_status string, kyc_risk_rating string, sanctions_checked boolean, pep_flag boolean, region string,
    {_SOURCE_METADATA_SCHEMA}""",
)
PRODUCER = Extract(
    "producer",
    "producer_id",
    f"""producer_id string, producer_name string, producer_type string, commission_rate double, country string,
    {_SOURCE_METADATA_SCHEMA}""",
    control_column="commission_rate",
)
QUOTE = Extract(
    "quote",
    "quote_id",
    f"""quote_id string, party_id string, producer_id string, line_of_business string, region string,
    industry_sector string, sum_insured double, requested_limit double, deductible double, risk_score bigint,
    tech_price double, premium_quoted double, quote_status string, quote_date string, underwriter string,
    currency string, {_SOURCE_METADATA_SCHEMA}""",
    control_column="premium_quoted",
)
POLICY = Extract(
    "policy",
    "policy_id",
    f"""policy_id string, quote_id string, party_id string, producer_id string, line_of_business string,
    region string, inception_date string, expiry_date string, sum_insured double, policy_limit double,
    deductible double, gross_written_premium double, net_premium double, currency string, policy_status string,
    {_SOURCE_METADATA_SCHEMA}""",
    control_column="gross_written_premium",
)
POLICY_FEE = Extract(
    "policy_fee",
    "fee_id",
    f"""fee_id string, policy_id string, fee_type string, amount double, currency string, billed_date string,
    paid_flag boolean, {_SOURCE_METADATA_SCHEMA}""",
    control_column="amount",
)
BILLING = Extract(
    "billing_transaction",
    "txn_id",
    f"""txn_id string, policy_id string, txn_type string, amount double, currency string, txn_date string,
    status string, {_SOURCE_METADATA_SCHEMA}""",
    control_column="amount",
)
CLAIM = Extract(
    "claim",
    "claim_id",
    f"""claim_id string, policy_id string, party_id string, line_of_business string, region string,
    loss_date string, report_date string, claim_status string, cause_of_loss string, incurred_amount double,
    paid_amount double, reserve_amount double, currency string, fraud_score double, fraud_flag boolean,
    litigation_flag boolean, {_SOURCE_METADATA_SCHEMA}""",
    control_column="incurred_amount",
)
LATE_CLAIM = Extract(
    "claim_late",
    "claim_id",
    f"{CLAIM.schema}, booking_date date",
    control_column="incurred_amount",
)
FNOL = Extract(
    "fnol",
    "fnol_id",
    f"""fnol_id string, claim_id string, policy_id string, notified_date string, channel string,
    description string, catastrophe_flag boolean, {_SOURCE_METADATA_SCHEMA}""",
)
TREATY = Extract(
    "reinsurance_contract",
    "treaty_id",
    f"""treaty_id string, reinsurer_party_id string, treaty_type string, line_of_business string,
    ceded_share double, attachment_point double, treaty_limit double, ceded_premium double,
    inception_date string, {_SOURCE_METADATA_SCHEMA}""",
    control_column="ceded_premium",
)
PLAN = Extract(
    "plan_forecast",
    "plan_id",
    f"""plan_id string, cost_center string, line_of_business string, period string, metric string,
    planned_amount double, {_SOURCE_METADATA_SCHEMA}""",
    control_column="planned_amount",
)
HEADCOUNT = Extract(
    "headcount",
    "employee_id",
    f"""employee_id string, department string, region string, fte double, annual_cost double, cost_center string,
    {_SOURCE_METADATA_SCHEMA}""",
    control_column="annual_cost",
)
RESERVE_FACTOR = Extract(
    "reserve_factor",
    "factor_id",
    f"""factor_id string, line_of_business string, accident_year bigint, development_period bigint, ldf double,
    ultimate_loss_ratio double, {_SOURCE_METADATA_SCHEMA}""",
)
CONFORMANCE_RULE = Extract(
    "conformance_rule",
    "rule_id",
    f"""rule_id string, dataset string, column_name string, rule_type string, severity string, description string,
    {_SOURCE_METADATA_SCHEMA}""",
)

EXCHANGE_RATE_SCHEMA = (
    "rate_id bigint, currency string, period string, usd_rate double, published_on date"
)
STEWARD_REVIEW_SCHEMA = (
    "review_id bigint, check_name string, record_id string, is_ok boolean"
)


def read_steward_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The data stewards' verdicts on single records, kept as ``steward_review.parquet`` beside the extracts."""
    return spark.read.schema(STEWARD_REVIEW_SCHEMA).parquet(
        f"{folder}/steward_review.parquet"
    )


def read_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published monthly exchange rates, in USD per unit of currency."""
    return spark.read.schema(EXCHANGE_RATE_SCHEMA).parquet(
        f"{folder}/exchange_rate.parquet"
    )
