"""Each job that has expected-result SQL returns exactly what the SQL returns in DuckDB."""

import pytest

from starkeep.jobs import ESTIMATES, dimensions, quality, expected_sql, reports, sales, streams, upkeep
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_dir

JOBS = {
    name: fn
    for module in (dimensions, quality, reports, sales, streams, upkeep)
    for name, fn in vars(module).items()
    if name in expected_sql() and getattr(fn, "__module__", None) == module.__name__
}


def test_every_expected_sql_has_a_job():
    assert sorted(JOBS) == sorted(expected_sql())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(expected_sql()))
def test_job_matches_expected_sql(spark, name, scale):
    source = data_dir(scale)
    df = JOBS[name](spark, source)
    expected = duck_rows(expected_sql()[name], source, df.columns)
    if name in ESTIMATES:
        column, tolerance = ESTIMATES[name]
        assert_close_estimates(df, expected, column, tolerance)
    else:
        assert_same_rows(df, expected)


def assert_close_estimates(df, expected, column, tolerance):
    cols = df.columns
    at = cols.index(column)
    want = {tuple(v for i, v in enumerate(r) if i != at): r[at] for r in expected}
    got = {tuple(r[c] for c in cols if c != column): r[column] for r in df.collect()}
    assert set(got) == set(want)
    for key, exact in want.items():
        assert abs(got[key] - exact) <= tolerance * exact, (key, got[key], exact)
