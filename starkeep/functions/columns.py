"""Scalar column functions used by the warehouse operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.constants import END, NOT_AVAILABLE


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal that does not depend on the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def end_lit() -> Column:
    """The open-ended ``valid_to`` value, 9999-12-31 00:00:00."""
    return ts_lit(END)


def fill_text_defaults(df: DataFrame, cols: Iterable[str], value: str = NOT_AVAILABLE) -> DataFrame:
    """Replace NULL in ``cols`` by ``value``; empty strings and other columns stay as they are."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def open_validity(
    df: DataFrame,
    as_of: dt.datetime,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Fill a NULL ``valid_from`` with the load time and a NULL ``valid_to`` with END."""
    return df.withColumns(
        {
            valid_from: F.coalesce(F.col(valid_from), ts_lit(as_of)),
            valid_to: F.coalesce(F.col(valid_to), end_lit()),
        }
    )


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``condition`` is true; other rows pass through unchanged.

    A NULL condition counts as false, as in SQL ``UPDATE ... WHERE``.
    """
    return df.withColumns(
        {name: F.when(condition, value).otherwise(F.col(name)) for name, value in assignments.items()}
    )


def date_names(col: Column | str) -> dict[str, Column]:
    """Full English weekday and month names of a date or timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return {"day_name": F.date_format(c, "EEEE"), "month_name": F.date_format(c, "MMMM")}


def shift_days(col: Column | str, n: int) -> Column:
    """Move a timestamp by ``n`` days, keeping its time of day."""
    c = F.col(col) if isinstance(col, str) else col
    return c + F.make_dt_interval(F.lit(n))


def stamp_load_time(df: DataFrame, col: str, as_of: dt.datetime) -> DataFrame:
    """Stamp every row with the one load time of the run."""
    return df.withColumn(col, ts_lit(as_of))


def narrow_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to narrower stored types.

    Decimal to an integral type truncates toward zero (2.7 -> 2, -2.7 -> -2);
    timestamp to date drops the time of day.
    """
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def text_length(col: Column | str) -> Column:
    """Length in Unicode code points after removing trailing spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(F.rtrim(c))


def any_differs(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """True when any pair differs; NULL equals NULL and the comparison is exact."""
    pairs = [~l.eqNullSafe(r) for l, r in zip(left, right, strict=True)]
    out = pairs[0]
    for p in pairs[1:]:
        out = out | p
    return out
