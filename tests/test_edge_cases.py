"""Hand-worked edge cases of staging, the marts, the reports and the checks."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import cart, product, raw, user

from tillroll.operators import marts, staging
from tillroll.plans.tables import Tables
from tillroll.schemas import ORDER_ITEMS

D = dt.date
OLD = "products_20240101_000000.json"
NEW = "products_20240102_000000.json"
C_OLD = "carts_20240101_000000.json"
C_NEW = "carts_20240102_000000.json"
U_OLD = "users_20240101_000000.json"


@pytest.fixture(scope="module")
def tables(spark):
    products = raw(
        spark,
        "products",
        [
            product(OLD, 1, "Mug", 10.0, "kitchen"),
            product(NEW, 1, "Mug", 12.0, "kitchen"),  # newer name wins, whatever order rows arrive in
            product(OLD, 2, "Lamp", 5.0, "home"),  # missing from the newer file: still staged
            product(NEW, 3, "Ring", None, "jewelery"),  # no price
            product(NEW, None, "a", 1.0, "x"),
            product(NEW, None, "b", 1.0, "x"),  # two null ids: one staged row
            product(NEW, 4, "Pen", 1.0, "Kitchen"),  # different case is a different category
        ],
    )
    users = raw(
        spark,
        "users",
        [
            user(U_OLD, 7, "Ann", "Lee", "Oslo"),
            user(U_OLD, 8, "Bo", None, "Bergen"),  # half a name
            user(U_OLD, 9, "Cy", "Dee", "Rome"),  # never buys
        ],
    )
    carts = raw(
        spark,
        "carts",
        [
            cart(C_OLD, 100, 7, "2024-01-01T00:00:00.000Z", [(1, 2), (2, 1)]),
            cart(C_NEW, 100, 8, "2024-01-01", [(1, 2)]),  # line for product 2 removed, owner changed
            cart(C_NEW, 101, 7, "2020-03-02T23:30:00.000-05:00", [(4, 2), (4, 5)]),  # product listed twice
            cart(C_NEW, 102, 7, "2024-01-05", []),  # empty
            cart(C_NEW, 103, 7, "2024-01-05", None),  # no products
            cart(C_NEW, 104, 99, "2024-01-06", [(1, 1)]),  # unknown buyer
            cart(C_NEW, 105, 7, "2024-01-06", [(555, 1), (3, 1)]),  # unknown product; product without price
        ],
    )
    t = Tables(spark, "unused", raw={"products": products, "users": users, "carts": carts})
    return {name: t.table(name).cache() for name in ("stg_products", "stg_users", "stg_carts", "order_items",
                                                     "user_purchase_summary", "revenue_by_category", "user_features")}


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def test_latest_file_wins_and_nothing_is_deleted(tables):
    got = {r.product_id: r.price for r in tables["stg_products"].collect()}
    assert got[1] == 12.0
    assert got[2] == 5.0
    assert sum(1 for r in tables["stg_products"].collect() if r.product_id is None) == 1


def test_history_is_repriced(tables):
    lines = {(r.cart_id, r.product_id): r.revenue for r in tables["order_items"].collect()}
    assert lines[(100, 1)] == 24.0


def test_repeated_product_keeps_larger_quantity_and_date_ignores_offset(tables):
    line = [r for r in tables["stg_carts"].collect() if r.cart_id == 101]
    assert [(r.product_id, r.quantity, r.cart_date) for r in line] == [(4, 5, D(2020, 3, 2))]


def test_empty_and_missing_products_give_no_lines(tables):
    assert not [r for r in tables["stg_carts"].collect() if r.cart_id in (102, 103)]


def test_unknown_product_dropped_from_order_items(tables):
    assert [r for r in tables["stg_carts"].collect() if r.product_id == 555]
    assert not [r for r in tables["order_items"].collect() if r.product_id == 555]


def test_unknown_buyer_in_summary_not_in_features(tables):
    summary = {r.user_id: r for r in tables["user_purchase_summary"].collect()}
    assert 99 in summary and summary[99].full_name is None
    assert 99 not in {r.user_id for r in tables["user_features"].collect()}
    assert 9 not in summary


def test_half_a_name_is_null(tables):
    summary = {r.user_id: r for r in tables["user_purchase_summary"].collect()}
    assert summary[8].full_name is None
    assert summary[7].full_name == "Ann Lee"


def test_categories_compare_exact_text(tables):
    categories = {r.category for r in tables["revenue_by_category"].collect()}
    assert {"kitchen", "Kitchen"} <= categories


def items(spark, rows_):
    return spark.createDataFrame(rows_, ORDER_ITEMS)


def test_favourite_by_units_then_smallest_name(spark):
    df = items(
        spark,
        [
            (1, 1, D(2024, 1, 1), 1, "a", "A", 1.0, 3, 3.0),
            (1, 1, D(2024, 1, 1), 2, "b", "B", 100.0, 1, 100.0),
            (2, 2, D(2024, 1, 1), 1, "a", "B", 1.0, 2, 2.0),
            (2, 2, D(2024, 1, 1), 2, "b", "A", 1.0, 2, 2.0),
            (3, 3, D(2024, 1, 1), 2, "b", None, 1.0, 9, 9.0),
            (3, 3, D(2024, 1, 1), 3, "c", "Z", 1.0, 1, 1.0),
        ],
    )
    assert rows(marts.favorite_category(df)) == [(1, "A"), (2, "A"), (3, None)]


def test_rounding_order_and_half_cents(spark):
    df = items(
        spark,
        [
            (1, 1, D(2024, 1, 1), 1, "a", "A", 0.502, 1, 0.502),
            (2, 1, D(2024, 1, 2), 2, "b", "A", 0.503, 1, 0.503),
            (3, 2, D(2024, 1, 1), 1, "a", "A", 1.0, 1, 1.0),
            (4, 2, D(2024, 1, 2), 2, "b", "A", 1.01, 1, 1.01),
        ],
    )
    no_users = spark.createDataFrame([], "user_id long, first_name string, last_name string")
    summary = {r.user_id: r for r in marts.user_purchase_summary(df, no_users).collect()}
    assert (summary[1].total_spend, summary[1].avg_order_value, summary[1].avg_item_spend) == (1.01, 0.51, 0.5)
    assert (summary[2].total_spend, summary[2].avg_order_value) == (2.01, 1.01)


def test_negative_amounts_round_away_from_zero(spark):
    df = items(spark, [(1, 1, D(2024, 1, 1), 1, "a", "A", 0.005, -1, -0.005)])
    totals = marts.user_totals(df).first()
    assert totals.total_spend == -0.01 and totals.avg_item_spend == -0.01


def test_zero_divisor_gives_null(spark):
    df = items(spark, [(1, None, D(2024, 1, 1), 1, "a", "solo", 2.0, 1, 2.0)])
    row = marts.revenue_by_category(df).first()
    assert row.unique_customers == 0 and row.revenue_per_customer is None


def test_latest_per_key_ignores_input_order(spark):
    rows_ = [product(NEW, 5, "b", 2.0), product(NEW, 5, "a", 3.0), product(NEW, 5, None, 9.0)]
    for ordering in (rows_, rows_[::-1]):
        staged = staging.stg_products(raw(spark, "products", ordering)).collect()
        assert [(r.title, r.price) for r in staged] == [("b", 2.0)]
