"""Jobs: one function per warehouse query, each taking (spark, source_dir).

``expected_sql()`` returns, for the queries whose result plain SQL can state,
an independent DuckDB formulation over the source tables (registered as views
under their table names).  The tests compare each job with it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


# Jobs that estimate; their SQL states the exact value the estimate approaches.
ESTIMATES = {
    "approx_distinct_buyers_per_month": ("buyers_estimate", 0.02),
    "distinct_buyers_in_month_spans": ("buyers_estimate", 0.02),
}


def expected_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its expected result.

    Statements in the folder ``warehouse`` select from the tables that ``warehouse_tables.sql`` states.
    """
    tables = _SQL_DIR / "warehouse_tables.sql"
    whole = {p.stem: p.read_text() for p in _SQL_DIR.glob("*.sql") if p != tables}
    over_tables = {p.stem: f"{tables.read_text()}SELECT * FROM (\n{p.read_text()})" for p in _SQL_DIR.glob("warehouse/*.sql")}
    return dict(sorted((whole | over_tables).items()))


def exact_expected_sql() -> dict[str, str]:
    """Reference SQL of the jobs whose result it states exactly."""
    return {k: v for k, v in expected_sql().items() if k not in ESTIMATES}
