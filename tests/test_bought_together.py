"""Pairs of products in the same order, against rows written by hand."""

import pytest

from starkeep.operators.reports import bought_together


def test_pairs_count_orders_and_compare_with_chance(spark):
    """Ten orders: three with products 1 and 2, one with all three, six with product 3 alone."""
    baskets = spark.createDataFrame([([1, 2], 3), ([1, 2, 3], 1), ([3], 6)], "products array<long>, orders long")
    found = {(r.product_a, r.product_b): (r.orders, r.lift) for r in bought_together(baskets).collect()}
    assert found == {
        (1, 2): (4, pytest.approx(4 * 10 / (4 * 4))),
        (1, 3): (1, pytest.approx(1 * 10 / (4 * 7))),
        (2, 3): (1, pytest.approx(1 * 10 / (4 * 7))),
    }


def test_no_orders_give_no_pairs(spark):
    assert bought_together(spark.createDataFrame([], "products array<long>, orders long")).count() == 0
