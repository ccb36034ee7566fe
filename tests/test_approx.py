"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tillroll.operators import approx
from tillroll.plans.tables import Tables


@pytest.fixture(scope="module")
def items(spark):
    return Tables(spark, data_dir("sf0.01")).order_items.cache()


def within(estimate, exact, relative):
    return estimate == exact if exact < 100 else abs(estimate - exact) <= relative * exact


def test_category_estimates(items):
    exact = {
        r.category: r
        for r in items.groupBy("category").agg(
            F.count_distinct("user_id").alias("c"), F.count_distinct("cart_id").alias("o")
        ).collect()
    }
    guess = {r.category: r for r in approx.approx_category_customers(items).collect()}
    assert set(guess) == set(exact)
    for category, row in guess.items():
        assert within(row.approx_customers, exact[category].c, 0.05)
        assert within(row.approx_orders, exact[category].o, 0.05)


def test_quantiles_are_cart_values_of_the_right_rank(items):
    values = sorted(r.cart_value for r in approx.cart_values(items).collect())
    n = len(values)
    for row in approx.approx_cart_value_quantiles(items).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == row.cart_value]
        assert ranks, "an actual cart value"
        assert any(abs(rank - row.quantile * n) <= 0.01 * n for rank in ranks)


def test_top_products_by_units(items):
    units = {
        r.product_id: r.u
        for r in items.where(F.col("quantity").isNotNull()).groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()
    }
    total = sum(units.values())
    got = {r.product_id: r.approx_units for r in approx.approx_top_products(items).collect()}
    assert len(got) == min(10, len(units))
    tenth = sorted(units.values(), reverse=True)[9]
    for pid, estimate in got.items():
        assert abs(estimate - units[pid]) <= 0.001 * total
    assert all(pid in got for pid, u in units.items() if u > tenth + 0.002 * total)
