"""Queries for earned premium, incurred but not reported (IBNR) reserves and reinsurance recoveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closebook.plans import actuarial, analysis
from closebook.plans.book import Book
from closebook.plans.entities import POLICY, TREATY
from closebook.run import Run
from closebook.sources.scratch import materialize
from closebook.sources.warehouse import Warehouse


def earned_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each policy's earning schedule and return written, earned and unearned premium by month."""
    schedule = actuarial.earning_schedule(Book(spark, folder).clean(POLICY))
    return actuarial.aggregate_earned_premium(
        Warehouse.temporary(spark).earning_schedule.replace(Run.start().stamp(schedule))
    )


def ibnr_reserve_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ultimate losses and the IBNR reserve per accident year using the chain-ladder method."""
    return actuarial.project_chain_ladder(
        materialize(analysis.loss_emergence(Book(spark, folder).current_claims))
    )


def reinsurance_recoveries(spark: SparkSession, folder: str) -> DataFrame:
    """Calculate each treaty's expected recoveries on claims in its line and term, including late claims."""
    book = Book(spark, folder)
    return actuarial.calculate_treaty_recoveries(
        book.clean(TREATY), book.current_claims
    )
