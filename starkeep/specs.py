"""Declarative descriptions of the warehouse's dimensions and fact table."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

from starkeep.constants import CUSTOMER_TEXT_LIMITS, DEFAULT_CLOSE_OFFSET, PRODUCT_TEXT_LIMITS


@dataclass(frozen=True)
class DimensionSpec:
    """How one type-2 dimension is keyed, compared and cleansed.

    ``tracked`` columns are compared exactly (NULL equals NULL); a difference
    opens a new version.  When ``source_valid_from``/``source_valid_to`` are
    set, a member's first version takes its validity from those source columns
    (a product's sell period); otherwise it starts at load time.  A closed
    member that comes back unchanged is re-opened unless ``ended_by`` is set in
    the source row (a discontinued product stays closed).  ``close_offset`` is in whole days.
    """

    name: str
    table: str
    key: str
    business_key: str
    tracked: tuple[str, ...]
    text_defaults: tuple[str, ...]
    text_limits: dict[str, int] = field(default_factory=dict)
    source_valid_from: str | None = None
    source_valid_to: str | None = None
    ended_by: str | None = None
    close_offset: dt.timedelta = DEFAULT_CLOSE_OFFSET

    @property
    def columns(self) -> list[str]:
        return [self.key, self.business_key, *self.tracked, "valid_from", "valid_to"]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(self.key, T.LongType()),
                T.StructField(self.business_key, T.LongType()),
                *[T.StructField(c, T.StringType()) for c in self.tracked],
                T.StructField("valid_from", T.TimestampNTZType()),
                T.StructField("valid_to", T.TimestampNTZType()),
            ]
        )

    @property
    def source_columns(self) -> list[str]:
        extra = [c for c in (self.source_valid_from, self.source_valid_to) if c]
        return [self.business_key, *self.tracked, *extra]

    def with_close_offset(self, offset: dt.timedelta) -> DimensionSpec:
        return DimensionSpec(**{**self.__dict__, "close_offset": offset})


PRODUCT = DimensionSpec(
    name="product",
    table="d_product",
    key="dimension_product_id",
    business_key="product_id",
    tracked=("name",),
    text_defaults=("name",),
    text_limits=dict(PRODUCT_TEXT_LIMITS),
    source_valid_from="sell_start_date",
    source_valid_to="sell_end_date",
    ended_by="sell_end_date",
)

CUSTOMER = DimensionSpec(
    name="customer",
    table="d_customer",
    key="dimension_customer_id",
    business_key="customer_id",
    tracked=("title", "first_name", "middle_name", "last_name"),
    text_defaults=("title", "middle_name"),
    text_limits=dict(CUSTOMER_TEXT_LIMITS),
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("sales_id", T.LongType()),
        T.StructField("sales_order_detail_id", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("date_id", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("line_total", T.DecimalType(20, 6)),
    ]
)

FACT_REQUIRED = ("sales_id", "customer_key", "product_key", "date_id", "quantity", "line_total")
