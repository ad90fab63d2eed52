"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("product_extract", "person_extract", "customer_extract", "order_header", "order_detail")


def duck_rows(sql: str, source_dir: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    got = rel.columns
    missing = [c for c in columns if c not in got]
    assert not missing, f"SQL lacks columns {missing}"
    return [tuple(r[got.index(c)] for c in columns) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.000001"))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, expected: list[tuple], columns: list[str] | None = None) -> None:
    columns = columns or spark_df.columns
    got = normalized(tuple(r[c] for c in columns) for r in spark_df.collect())
    want = normalized(expected)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        lacking = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {lacking}"
        )
