"""Full load of a star without history.

Each dimension holds one row per member of one extract, keyed densely by
business key; facts are every online line as the source stood at load time,
keyed by business key.  Lines that cannot be keyed go to a reject table.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.constants import CALENDAR_END, CALENDAR_START
from starkeep.operators.calendar import date_dimension
from starkeep.operators.extract import extract_sales
from starkeep.operators.joins import partitions_if_large
from starkeep.operators.keys import assign_surrogate_keys
from starkeep.plans.loads import (
    REJECT_COLS,
    UnresolvedSalesError,
    customer_accounts,
    customer_source,
    fact_violations,
    product_source,
    resolve_sales_keys,
)
from starkeep.sources.storage import is_committed, materialize, read_table, write_table
from starkeep.sources.tables import Sources, extract_rows
from starkeep.specs import CUSTOMER, FACT_SCHEMA, PRODUCT


@dataclass
class PlainStar:
    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, os.path.join(self.root, name))

    @property
    def products(self) -> DataFrame:
        return self.table("d_product")

    @property
    def customers(self) -> DataFrame:
        return self.table("d_customer")

    @property
    def calendar(self) -> DataFrame:
        return self.table("d_date")

    @property
    def facts(self) -> DataFrame:
        return self.table("f_sales")

    @property
    def rejects(self) -> DataFrame:
        return self.table("f_sales_rejects")


def load_plain_star(
    spark: SparkSession,
    sources: Sources,
    root: str,
    extract_no: int,
    as_of: dt.datetime,
    calendar_range: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    on_unresolved: str = "reject",
) -> PlainStar:
    """Write the three dimensions, the facts and the rejects of a full load.

    Finished loads (the fact table is committed) are not redone.
    """
    star = PlainStar(spark, root)
    if is_committed(spark, os.path.join(root, "f_sales")):
        return star
    products = assign_surrogate_keys(
        product_source(sources, extract_no).select("product_id", "name"),
        PRODUCT.key, ["product_id"], os.path.join(root, "_work", "product_keys"),
    )
    write_table(products.select(PRODUCT.key, "product_id", "name"), os.path.join(root, "d_product"))
    customers = assign_surrogate_keys(
        customer_source(sources, extract_no), CUSTOMER.key, ["customer_id"],
        os.path.join(root, "_work", "customer_keys"),
    )
    write_table(customers.select(CUSTOMER.key, "customer_id", *CUSTOMER.tracked), os.path.join(root, "d_customer"))
    write_table(date_dimension(spark, *calendar_range), os.path.join(root, "d_date"))

    candidates = extract_sales(
        sources.header,
        sources.detail,
        customer_accounts(sources, extract_no),
        extract_rows(sources.product, extract_no).select("product_id"),
        as_of=as_of,
    )
    staged = materialize(candidates, os.path.join(root, "stage_f_sales"))
    resolved = materialize(
        resolve_sales_keys(staged, star.customers, star.products, star.calendar, current_only=False),
        os.path.join(root, "_work", "resolved"),
    )
    rejects = resolved.filter(F.col("reason").isNotNull()).select(*REJECT_COLS)
    if on_unresolved == "error" and rejects.limit(1).count():
        raise UnresolvedSalesError("plain star: lines without dimension keys")
    write_table(rejects, os.path.join(root, "f_sales_rejects"))
    good = resolved.filter(F.col("reason").isNull())
    keyed = assign_surrogate_keys(
        good, "sales_id", ["sales_order_detail_id"], os.path.join(root, "_work", "fact_keys"),
        num_partitions=partitions_if_large(good),
    ).select(*FACT_SCHEMA.names)
    if fact_violations(keyed, star.customers, star.products, star.calendar).limit(1).count():
        raise UnresolvedSalesError("plain star: fact rows break the table rules")
    write_table(keyed, os.path.join(root, "f_sales"))
    return star
