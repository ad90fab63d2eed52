"""Extract and cleanse source rows for the dimensions and the fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.columns import fill_text_defaults, ts_lit
from starkeep.operators.joins import fits_broadcast, join_small
from starkeep.sources.tables import arrived_by, extract_rows, online, orders_as_of

CUSTOMER_NAME_COLS = ("title", "first_name", "middle_name", "last_name")


def extract_products(product: DataFrame, extract_no: int | None = None) -> DataFrame:
    """Product id and name, with the sell period as validity interval.

    Repeated deliveries of a row count once; NULLs are kept.
    """
    df = product if extract_no is None else extract_rows(product, extract_no)
    return df.select(
        "product_id",
        "name",
        F.col("sell_start_date").alias("valid_from"),
        F.col("sell_end_date").alias("valid_to"),
    ).dropDuplicates()


def extract_customers(customer: DataFrame, person: DataFrame, extract_no: int | None = None) -> DataFrame:
    """Customers with the name parts of their person, as stored.

    Inner join on person_id = business_entity_id within one extract; customers
    without a (matching) person drop out.
    """
    c = customer if extract_no is None else extract_rows(customer, extract_no)
    p = person if extract_no is None else extract_rows(person, extract_no)
    cond = [c["person_id"] == p["business_entity_id"]]
    if extract_no is None:
        cond.append(c["extract_no"] == p["extract_no"])
    cols = [c["customer_id"]] + [p[n] for n in CUSTOMER_NAME_COLS]
    if extract_no is None:
        cols = [c["extract_no"]] + cols
    return c.join(p, cond, "inner").select(*cols)


def cleanse_customers(customers: DataFrame) -> DataFrame:
    """Missing titles and middle names become N/A; everything else stays as stored."""
    return fill_text_defaults(customers, ["title", "middle_name"])


def cleanse_products(products: DataFrame) -> DataFrame:
    """A missing product name becomes N/A."""
    return fill_text_defaults(products, ["name"])


def one_row_per_key(df: DataFrame, key: str, what: str) -> DataFrame:
    """Collapse exact repeats to one row per ``key``; differing repeats fail the job."""
    cols = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in cols])
    g = df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    checked = F.when(
        ~F.col("_lo").eqNullSafe(F.col("_hi")),
        F.raise_error(F.concat(F.lit(f"{what}: differing rows for {key} "), F.col(key).cast("string"))),
    ).otherwise(F.col("_lo"))
    return g.select(key, checked.alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def filter_online_orders(header: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Latest revision of each order that had arrived at ``as_of``, online orders only."""
    orders = orders_as_of(header, as_of)
    return orders.filter(online(orders)).select("sales_order_id", "customer_id", "order_date")


def lines_of_orders(
    detail: DataFrame,
    orders: DataFrame,
    bound: DataFrame,
    as_of: dt.datetime | None = None,
    cols: tuple[str, ...] = ("product_id", "order_qty", "line_total"),
    small_enough: bool | None = None,
) -> DataFrame:
    """Lines that had arrived at ``as_of``, with the columns of their order, which is in ``orders``.

    Lines of other orders go first, so only the wanted ones are de-duplicated: an
    incremental load shuffles what its window holds, not all lines ever received.
    ``bound`` has at least as many rows as ``orders`` and is cheap to count; a caller that
    already counted it passes ``small_enough``.
    """
    arrived = arrived_by(detail, as_of).select("sales_order_detail_id", "sales_order_id", *cols)
    return join_small(arrived, orders, "sales_order_id", bound=bound, small_enough=small_enough).dropDuplicates(
        ["sales_order_id", "sales_order_detail_id"]
    )


def extract_sales(
    header: DataFrame,
    detail: DataFrame,
    customer_keys: DataFrame,
    product_keys: DataFrame,
    as_of: dt.datetime | None = None,
    after: dt.datetime | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Online order lines with business keys, as the source stood at ``as_of``.

    Lines join their order's latest revision; the order must be online and its
    customer and the line's product must be among the given keys.  With
    ``after``/``until`` only orders dated in (after, until] are kept; if they are few, the latest revision is
    sought only among orders with some revision in that window.  Repeated
    deliveries count once; distinct lines that look alike are all kept.
    """

    def wanted(rows: DataFrame) -> DataFrame:
        rows = rows.filter(online(rows))
        if after is not None:
            rows = rows.filter(F.col("order_date") > ts_lit(after))
        return rows if until is None else rows.filter(F.col("order_date") <= ts_lit(until))

    dated = wanted(arrived_by(header, as_of))
    few = fits_broadcast(dated)
    if after is not None and few:
        header = join_small(header, dated.select("sales_order_id").distinct(), "sales_order_id", "left_semi", small_enough=few)
    orders = wanted(orders_as_of(header, as_of))
    orders = join_small(orders, customer_keys.select("customer_id").distinct(), "customer_id", "left_semi",
                        bound=customer_keys, keys_from=dated)
    sales = lines_of_orders(detail, orders, dated, as_of, small_enough=few)
    sales = join_small(sales, product_keys.select("product_id").distinct(), "product_id", "left_semi",
                       bound=product_keys, keys_from=detail)
    return sales.select(
        "sales_order_detail_id",
        "customer_id",
        "product_id",
        "order_date",
        F.col("order_qty").alias("quantity"),
        F.col("line_total").cast("decimal(20,6)").alias("line_total"),
    )


def extract_sales_since(
    header: DataFrame,
    detail: DataFrame,
    customer_keys: DataFrame,
    product_keys: DataFrame,
    last_update: dt.datetime | None,
    as_of: dt.datetime,
) -> DataFrame:
    """Online lines of orders dated after the load mark and up to the load time.

    Only rows that had reached the feed by ``as_of`` are seen; lines that
    arrive later for an already covered date are never picked up.
    """
    return extract_sales(header, detail, customer_keys, product_keys, as_of=as_of,
                         after=last_update, until=as_of)
