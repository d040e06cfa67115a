"""Masks for sensitive values. Each takes a column name and returns the masked SQL expression."""

from __future__ import annotations

from pyspark.sql import SparkSession


def last_two(text: str) -> str:
    """Mask a PII string as four asterisks plus its last two characters, enough to confirm a known value."""
    return f"concat('****', right(coalesce({text}, ''), 2))"


def no_date(_day: str) -> str:
    """Replace a PII date with null."""
    return "CAST(NULL AS date)"


def restricted(_text: str) -> str:
    """Replace a screening ID with a constant, hiding both its value and its length."""
    return "'RESTRICTED'"


MASKS = {"LAST_TWO": last_two, "NO_DATE": no_date, "RESTRICTED": restricted}


def register_mask_functions(spark: SparkSession) -> None:
    """Register the masks as temporary SQL functions of the form ``mask_...(value, may_read)``."""
    for name, value_type, mask in (
        ("mask_personal_text", "string", last_two),
        ("mask_personal_date", "date", no_date),
        ("mask_screening_id", "string", restricted),
    ):
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}(value {value_type}, may_read boolean)
            RETURNS {value_type} RETURN IF(may_read, value, {mask("value")})""")
