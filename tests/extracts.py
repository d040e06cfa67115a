"""Raw extracts for tests. All rows are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from closebook.plans.entities import BASE_ENTITIES
from closebook.sources import schemas
from closebook.sources.schemas import Extract

Row = dict[str, object]
Book = Mapping[Extract, Sequence[Row]]

BASE_EXTRACTS = [entity.extract for entity in BASE_ENTITIES]
EXTRACTS = [*BASE_EXTRACTS, schemas.LATE_CLAIM]
JANUARY = date(2026, 1, 14)
LATE_JANUARY = date(2026, 1, 29)
FEBRUARY = date(2026, 2, 17)
APRIL = date(2026, 4, 15)
BOOKING_DATES = (JANUARY, LATE_JANUARY, FEBRUARY, APRIL)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}
_SOURCE_METADATA = {"source_system": "north", "extract_ts": "2026-01-01T00:00:00"}
_SEGMENT = {"line_of_business": "Marine", "region": "Europe", "currency": "EUR"}


def make_arrow_table(schema: str, rows: Sequence[Row]) -> pa.Table:
    columns = (column.split() for column in schema.split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def write_book(output_dir: Path, book: Book, reviews: Sequence[Row] = ()) -> str:
    """Write each extract as Parquet. Extracts missing from ``book`` are written as empty tables."""
    output_dir.mkdir(exist_ok=True)
    for extract in {*EXTRACTS, *book}:
        pq.write_table(
            make_arrow_table(extract.schema, book.get(extract, [])),
            extract.path_in(str(output_dir)),
        )
    pq.write_table(
        make_arrow_table(schemas.STEWARD_REVIEW_SCHEMA, reviews),
        output_dir / "steward_review.parquet",
    )
    return str(output_dir)


def make_source_row(**columns: object) -> Row:
    """Build a row with a default source system and extract timestamp."""
    return _SOURCE_METADATA | columns


def policy(policy_id: str | None, **columns: object) -> Row:
    defaults = {
        "party_id": "PTY1",
        "inception_date": "2025-11-01",
        "gross_written_premium": 1000.0,
    }
    return (
        make_source_row(policy_id=policy_id, policy_status="INFORCE")
        | _SEGMENT
        | defaults
        | columns
    )


def claim(
    claim_id: str | None,
    paid: float | None = 100.0,
    reserve: float | None = 50.0,
    **columns: object,
) -> Row:
    defaults = {
        "policy_id": "POL1",
        "party_id": "PTY1",
        "loss_date": "2025-11-10",
        "report_date": "2025-12-01",
    }
    amounts = {"incurred_amount": 150.0, "paid_amount": paid, "reserve_amount": reserve}
    return (
        make_source_row(claim_id=claim_id, claim_status="OPEN")
        | _SEGMENT
        | defaults
        | amounts
        | columns
    )


def make_payment(txn_id: str | None, amount: float | None, **columns: object) -> Row:
    return (
        make_source_row(
            txn_id=txn_id,
            amount=amount,
            policy_id="POL1",
            txn_type="PREMIUM",
            status="SETTLED",
        )
        | columns
    )


def make_small_book() -> dict[Extract, list[Row]]:
    """Build a dataset small enough to verify by hand. POL2 fails a hard rule, cascading to CLM3 and its FNOL."""
    return {
        schemas.PARTY: [
            make_source_row(
                party_id="PTY1",
                legal_name="Alder Ltd",
                tax_id="00-1234",
                email="a@example.test",
                region="Europe",
            ),
        ],
        schemas.PRODUCER: [make_source_row(producer_id="PRD1", commission_rate=0.1)],
        schemas.QUOTE: [
            make_source_row(quote_id="QTE1", party_id="PTY1", premium_quoted=1000.0)
        ],
        schemas.POLICY: [
            policy("POL1"),
            policy("POL2", gross_written_premium=0.0, source_system="south"),
        ],
        schemas.POLICY_FEE: [
            make_source_row(
                fee_id="FEE1",
                policy_id="POL1",
                fee_type="TAX",
                amount=80.0,
                billed_date="2025-11-02",
            ),
        ],
        schemas.BILLING: [make_payment("TXN1", 1000.0)],
        schemas.CLAIM: [
            claim("CLM1", fraud_flag=True),
            claim("CLM2", 30.0, 0.0),
            claim("CLM3", policy_id="POL2"),
        ],
        schemas.FNOL: [
            make_source_row(fnol_id="FNL1", claim_id="CLM1", channel="PHONE"),
            make_source_row(fnol_id="FNL3", claim_id="CLM3"),
        ],
        schemas.TREATY: [
            make_source_row(treaty_id="TRT1", ceded_share=0.5, ceded_premium=10.0)
        ],
        schemas.PLAN: [make_source_row(plan_id="PLN1", planned_amount=900.0)],
        schemas.LATE_CLAIM: [
            claim("CLM1", 140.0, 0.0, booking_date=JANUARY),
            claim(
                "CLM91",
                70.0,
                5.0,
                loss_date="2019-03-03",
                report_date="2026-01-12",
                booking_date=JANUARY,
            ),
            claim(None, booking_date=JANUARY),
            claim("CLM2", 999.0, policy_id="POL2", booking_date=JANUARY),
            claim("CLM1", 140.0, 0.0, loss_date="2025-10-30", booking_date=FEBRUARY),
        ],
    }


_AMOUNTS = [
    None,
    nan,
    inf,
    -inf,
    1e17,
    1e300,
    0.0,
    0.004,
    0.005,
    -0.005,
    -40.0,
    1.005,
    999999.995,
    1e7,
]
_AMOUNTS += [2.675, 100.0, 100.0, 250.5] * 5
_FRACTIONS = [None, nan, -0.1, 0.0, 0.0005, 0.3, 0.55, 0.75, 1.0, 1.0004, 1.0005]
_DIVISORS = [None, nan, 0.0, -8.0, 3.0, 16.0, 0.032, 20000.0, 1e6]
_DATES = [
    None,
    "",
    "2025-02-30",
    "31/07/2024",
    " 2024-01-05",
    "2024-1-5",
    "0000-01-01",
    "2024-01-05\n",
    "0001-01-01",
]
_DATES += [
    "1582-10-10",
    "2023-04-30",
    "2024-02-29",
    "2025-12-31",
    "2026-01-10",
    "2026-02-01",
    "2026-04-20",
] * 3
_TIMESTAMPS = [
    "",
    "2025-12-01T00:00:00",
    "2025-12-01T09:00:00",
    "2026-01-02T00:00:00",
    "9",
    "yesterday",
]
_TEXTS = [
    None,
    "",
    " ",
    "x",
    " Ørsted & Söhne ",
    "火災",
    "it's ${here}",
    "two words 😀",
]
_IDS = [None, "", "a", "A", " A", "é", "😀", "～", "it's", "${x}", "CLM91", "CLM92"]
_IDS += [f"ID{number}" for number in range(30)]
_CHOICES = {
    "source_system": ["north", "North", "a/b c", "", "007", "x=y%*"],
    "line_of_business": [None, "", "Marine", "marine"],
    "region": [None, "Asia", "Europe"],
    "currency": [None, "EUR", "ZAR"],
    "kyc_status": [None, "", " review ", "CLEARED", "pending\t"],
    "kyc_risk_rating": [None, " high", "LOW"],
    "tax_id": [
        None,
        "",
        "000",
        "n/a",
        "1",
        "😀😀😀",
        *(f"{number}-0" for number in range(40)),
        "10",
        "2 0",
    ],
    "email": [
        None,
        "",
        "a@b",
        "a b@c.test",
        " P1@X.test ",
        "É@x.test",
        *(f"p{number}@x.test" for number in range(30)),
    ],
    "quote_status": [None, "bound", "BOUND", " BOUND", "LAPSED"],
    "policy_status": [None, "inforce", "INFORCE ", "CANCELLED", "gemäß"],
    "claim_status": [None, "open", "REOPENED", " OPEN", "CLOSED"],
    "fee_type": [None, "tax", "TAX", "SURCHARGE", "POLICY_FEE", "BROKER_COMMISSION"],
    "txn_type": [None, "REFUND", "PREMIUM", "PREMIUM", "INSTALLMENT"],
    "status": [None, "settled", "SETTLED", "SETTLED", "SETTLED", "FAILED"],
    "metric": [None, "gwp", "GWP", "LOSS", "EXPENSE"],
    "period": [None, "2026-Q1", "2025-12", "2026-01"],
    "risk_score": [None, -3, 0, 1, 55, 100, 101],
    **dict.fromkeys(("commission_rate", "ceded_share", "fraud_score"), _FRACTIONS),
    **dict.fromkeys(("requested_limit", "tech_price"), _DIVISORS),
}


def make_edge_case_book(seed: int = 1) -> dict[Extract, list[Row]]:
    """Populate every extract with random edge-case values, multiple versions per id, and exact duplicates."""
    rng = random.Random(seed)
    return {extract: _make_edge_case_rows(extract, rng) for extract in EXTRACTS}


def _make_edge_case_rows(extract: Extract, rng: random.Random) -> list[Row]:
    columns = [column.split() for column in extract.schema.split(",")]
    versions = {}
    for _ in range(250 if extract is schemas.LATE_CLAIM else 150):
        row = {
            name: rng.choice(_get_candidate_values(name, dtype))
            for name, dtype in columns
        }
        versions[row[extract.key], row["extract_ts"], row.get("booking_date")] = row
    rows = list(versions.values())
    return (
        rows
        + rng.choices(rows, k=30)
        + [row for row in rows if row[extract.key] is None]
    )


def _get_candidate_values(name: str, dtype: str) -> Sequence[object]:
    if name in _CHOICES:
        return _CHOICES[name]
    if dtype != "string":
        return {
            "double": _AMOUNTS,
            "boolean": [None, True, False],
            "date": BOOKING_DATES,
        }[dtype]
    if name.endswith("_id"):
        return _IDS
    return _TIMESTAMPS if name == "extract_ts" else _DATES if "date" in name else _TEXTS
