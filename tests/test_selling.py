"""Selling over time, against hand-worked rows and versions that go through every line or every run."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from helpers import cart, product, raw

from tillroll.operators import marts, selling, staging


def items_of(carts, products):
    return marts.order_items(staging.stg_carts(carts), staging.stg_products(products))


def test_cohorts_have_every_month(spark):
    carts = [
        cart("carts_20240501_000000.json", 1, 7, "2024-01-31", [(1, 1), (2, 1)]),
        cart("carts_20240501_000000.json", 2, 7, "2024-04-01", [(1, -1)]),
        cart("carts_20240501_000000.json", 3, 8, "2024-01-01", [(1, None)]),
        cart("carts_20240501_000000.json", 4, 9, "2024-03-05", [(1, 1)]),
        cart("carts_20240501_000000.json", 5, None, "2024-05-05", [(1, 1)]),
        cart("carts_20240501_000000.json", 6, 9, None, [(1, 1)]),
    ]
    products = [product("products_20240501_000000.json", k) for k in (1, 2)]
    got = selling.customer_cohorts(items_of(raw(spark, "carts", carts), raw(spark, "products", products))).collect()
    january, march = date(2024, 1, 1), date(2024, 3, 1)
    assert sorted(map(tuple, got)) == [
        (january, january, 2, 2, 1.0),
        (january, date(2024, 2, 1), 2, 0, 0.0),
        (january, march, 2, 0, 0.0),
        (january, date(2024, 4, 1), 2, 1, 0.5),
        (march, march, 1, 1, 1.0),
        (march, date(2024, 4, 1), 1, 0, 0.0),
    ]
    assert selling.customer_cohorts(items_of(raw(spark, "carts", []), raw(spark, "products", products))).collect() == []


def cents(total):
    return None if total is None else float(total.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_history_withdraws_buyers_and_waits_for_products(spark):
    files = [f"carts_2024010{d}_000000.json" for d in range(1, 6)]
    carts = [
        cart(files[0], 1, 7, "2024-01-01", [(1, 2), (2, 1)]),
        cart(files[1], 1, 8, "2024-01-01", [(1, 2), (2, 1)]),
        cart(files[3], 1, 8, "2024-01-01", [(1, None), (2, 1)]),
    ]
    products = [product(files[1].replace("carts", "products"), 1, price=5.0), product(files[2].replace("carts", "products"), 1, price=None), product(files[4].replace("carts", "products"), 2, price=3.0)]
    got = selling.reported_kpi_history(raw(spark, "carts", carts), raw(spark, "products", products)).orderBy("run_at").collect()
    assert [tuple(r)[1:] for r in got] == [(0, 0, None, 0), (1, 1, 10.0, 1), (1, 1, None, 1), (1, 1, None, 1), (1, 1, 3.0, 2)]
