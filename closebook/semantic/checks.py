"""Semantic check definitions and the ``Judge`` protocol."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from closebook.operators.joins import lookup
from closebook.operators.rules import LOW, MEDIUM
from closebook.plans.entities import CLAIM, FNOL, PARTY, Entity

CleanTables = Callable[[Entity], DataFrame]
"""A callable that returns the clean rows of an entity."""

TEXT_ID = "text_id"
"""ID column for a distinct combination of a check's text values, shared by all records with those values."""


@dataclass(frozen=True)
class Check:
    """A yes-or-no ``question`` about the text columns of each clean row of an entity.

    ``subjects`` selects the input rows (the entity key and text columns) from the clean tables.
    """

    name: str
    entity: Entity
    severity: str
    text_columns: tuple[str, ...]
    question: str
    subjects: Callable[[CleanTables], DataFrame]

    @property
    def key(self) -> str:
        """The key column of the checked entity."""
        return self.entity.key


class Judge(Protocol):
    """Interface for evaluating semantic checks. ``name`` is recorded in the result log."""

    name: str

    def verdicts(
        self, check: Check, texts_df: DataFrame, population_df: DataFrame
    ) -> DataFrame:
        """Return ``text_id``, ``verdict`` (true if valid) and ``issue`` for each text that can be evaluated.

        ``texts_df`` has one row per distinct combination of the check's text columns. ``population_df``
        has all of the check's input rows, for judges that train on them.
        """


def _select_legal_names(clean: CleanTables) -> DataFrame:
    return clean(PARTY).selectExpr("party_id", "legal_name")


def _select_loss_causes(clean: CleanTables) -> DataFrame:
    return clean(CLAIM).selectExpr("claim_id", "cause_of_loss", "line_of_business")


def _select_descriptions(clean: CleanTables) -> DataFrame:
    fnol_df = clean(FNOL).selectExpr("fnol_id", "claim_id", "description")
    return lookup(
        fnol_df, clean(CLAIM).selectExpr("claim_id", "cause_of_loss"), "claim_id"
    )


LEGAL_NAME = Check(
    "legal_name_validity",
    PARTY,
    MEDIUM,
    ("legal_name",),
    "Could this be the name of a real company or person, rather than a test entry, placeholder or gibberish?",
    _select_legal_names,
)
CAUSE_AND_LINE = Check(
    "cause_lob_plausibility",
    CLAIM,
    MEDIUM,
    ("cause_of_loss", "line_of_business"),
    "Can a loss with this cause occur in this line of commercial insurance?",
    _select_loss_causes,
)
DESCRIPTION_AND_CAUSE = Check(
    "description_cause_consistency",
    FNOL,
    LOW,
    ("description", "cause_of_loss"),
    "Does this notice of loss tell of the cause that is recorded on its claim?",
    _select_descriptions,
)
CHECKS = (LEGAL_NAME, CAUSE_AND_LINE, DESCRIPTION_AND_CAUSE)
