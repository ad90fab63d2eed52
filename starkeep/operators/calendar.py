"""The date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkeep.constants import BROADCAST_ROW_LIMIT
from starkeep.functions.columns import date_lit, date_names

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("dimension_date_id", T.IntegerType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("day_name", T.StringType(), False),
        T.StructField("month_name", T.StringType(), False),
    ]
)


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    The key is the day's serial number counted from ``start`` (``start`` = 1),
    so extending ``end`` later keeps every existing key.  A start after the end
    gives no rows.  The row count is the number of days, which is kept below
    the broadcast limit, so joins may broadcast a calendar without counting it.
    """
    days = (end - start).days + 1
    if days > BROADCAST_ROW_LIMIT:
        raise ValueError(f"a calendar of {days} days is longer than {BROADCAST_ROW_LIMIT} days")
    if days <= 0:
        return spark.createDataFrame([], CALENDAR_SCHEMA)
    serial = spark.range(0, days)
    day = F.date_add(date_lit(start), F.col("id").cast("int"))
    return serial.select(
        (F.col("id") + 1).cast("int").alias("dimension_date_id"), day.alias("date")
    ).withColumns(date_names("date")).select(*CALENDAR_SCHEMA.names)
