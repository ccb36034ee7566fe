"""The three worked examples of the table definitions: order lines, category revenue, features."""

from __future__ import annotations

import datetime as dt

from tillroll.operators import marts
from tillroll.schemas import ORDER_ITEMS, STG_CARTS, STG_PRODUCTS, STG_USERS

D = dt.date


def test_order_items_revenue_is_quantity_times_price(spark):
    carts = spark.createDataFrame([(1, 1, D(2024, 1, 1), 10, 3), (1, 1, D(2024, 1, 1), 20, 1)], STG_CARTS)
    products = spark.createDataFrame(
        [(10, "T-shirt", 25.0, "clothing", "", "", 4.5, 100), (20, "Ring", 100.0, "jewelery", "", "", 3.0, 50)],
        STG_PRODUCTS,
    )
    got = sorted(tuple(r) for r in marts.order_items(carts, products).collect())
    assert got == [
        (1, 1, D(2024, 1, 1), 10, "T-shirt", "clothing", 25.0, 3, 75.0),
        (1, 1, D(2024, 1, 1), 20, "Ring", "jewelery", 100.0, 1, 100.0),
    ]


def g2_items(spark):
    return spark.createDataFrame(
        [
            (1, 1, D(2024, 1, 1), 10, "T-shirt", "clothing", 25.0, 3, 75.0),
            (1, 1, D(2024, 1, 1), 20, "Ring", "jewelery", 100.0, 1, 100.0),
            (2, 2, D(2024, 1, 2), 11, "Jacket", "clothing", 50.0, 1, 50.0),
        ],
        ORDER_ITEMS,
    )


def test_revenue_by_category_measures(spark):
    got = sorted(tuple(r) for r in marts.revenue_by_category(g2_items(spark)).collect())
    assert got == [
        ("clothing", 2, 2, 4, 125.0, 37.5, 62.5, 2),
        ("jewelery", 1, 1, 1, 100.0, 100.0, 100.0, 1),
    ]


def test_user_features_join_city(spark):
    summary = spark.createDataFrame(
        [
            (1, None, 3, 7, 250.0, 35.71, 83.33, 2, "electronics", D(2024, 1, 1), D(2024, 3, 15)),
            (2, None, 1, 2, 60.0, 30.0, 60.0, 1, "clothing", D(2024, 2, 10), D(2024, 2, 10)),
        ],
        "user_id long, full_name string, total_orders long, total_items_purchased long, total_spend double, "
        "avg_item_spend double, avg_order_value double, unique_categories_bought long, favorite_category string, "
        "first_order_date date, last_order_date date",
    )
    users = spark.createDataFrame(
        [
            (1, "john@test.com", "johnd", "John", "Doe", "123", "Oslo", "Main St", 1, "0010", "59.9", "10.7"),
            (2, "jane@test.com", "janes", "Jane", "Smith", "456", "Stockholm", "King St", 5, "111", "59.3", "18.0"),
        ],
        STG_USERS,
    )
    got = sorted(tuple(r) for r in marts.user_features(summary, users).collect())
    assert got == [
        (1, 3, 7, 250.0, 35.71, 83.33, "electronics", 2, "Oslo"),
        (2, 1, 2, 60.0, 30.0, 60.0, "clothing", 1, "Stockholm"),
    ]
