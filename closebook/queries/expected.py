"""Expected query results, implemented independently in DuckDB SQL over the raw extracts.

``sql/<name>.sql`` computes ``<name>``. A file may select from other files by name and use the
macros below. Tests compare each query with its reference SQL, which is not used by any job.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files("closebook.queries") / "sql"

_DIVIDEND = "(abs({0})::DECIMAL(38,9) * 1000000000)::HUGEINT"
_DIVISOR = "nullif((abs({1})::DECIMAL(38,9) * 1000000000)::HUGEINT, 0)"
_MACROS = {
    "cents": "TRY_CAST(({0})::VARCHAR AS DECIMAL(18,2))",
    "millionths": "TRY_CAST(({0})::VARCHAR AS DECIMAL(38,6))",
    "billionths": "TRY_CAST(({0})::VARCHAR AS DECIMAL(28,9))",
    "finite": "IF(isfinite({0}), {0}, NULL)",
    "iso_day": r"IF(regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d') AND {0} >= '0001', TRY_CAST({0} AS DATE), NULL)",
    "month_of": "left(({0})::VARCHAR, 7)",
    "capitals": "upper(replace({0}, 'ß', 'ss'))",
    "unrounded": "(({0}) * 100)::HUGEINT::DOUBLE / nullif(({1}) * 100, 0)::HUGEINT::DOUBLE",
    # Round to {2} decimal places using integer arithmetic, because DuckDB divides decimals as doubles.
    "quotient": f"""(sign({{0}}) * sign({{1}})
        * ((2 * {_DIVIDEND} * (10 ** {{2}})::HUGEINT + {_DIVISOR}) // (2 * {_DIVISOR})))::DOUBLE / 10 ** {{2}}""",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(((?:[^()]|\([^()]*\))*)\)")


def has_expected_sql(name: str) -> bool:
    """Return whether a query has reference SQL. ML, sampled and approximate results have none."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Return a query's reference SQL as a self-contained SELECT statement."""
    return expand_sql(f"SELECT * FROM {name}")


def expand_sql(query: str) -> str:
    """Prepend the SQL files that ``query`` depends on as CTEs and expand macros."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql_text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_text):
            if name not in ctes and has_expected_sql(name):
                body = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(query)
    cte_definitions = "".join(f"{name} AS (\n{body}),\n" for name, body in ctes.items())
    full_query = f"WITH {cte_definitions}result AS ({query})\nSELECT * FROM result"
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _MACROS[match[1]].format(*match[2].split(", ")), full_query
    )
