"""Rows that break the fact table's rules are found, however their ids repeat."""

from decimal import Decimal

from starkeep.plans.loads import fact_violations
from starkeep.specs import CUSTOMER, FACT_SCHEMA, PRODUCT


def test_repeated_ids_and_unknown_keys(spark):
    def broken(*rows):
        facts = [(sales_id, sales_id, 1, product_key, 1, 1, 1, 1, Decimal(1)) for sales_id, product_key in rows]
        dimensions = [
            spark.createDataFrame([(1,)], f"{key} int") for key in (CUSTOMER.key, PRODUCT.key, "dimension_date_id")
        ]
        found = fact_violations(spark.createDataFrame(facts, FACT_SCHEMA), *dimensions)
        return sorted(row.sales_id for row in found.collect())

    assert broken((1, 1), (2, 1), (2, 1), (3, 9)) == [2, 2, 3]
    assert broken((1, 1), (2, 1)) == []
