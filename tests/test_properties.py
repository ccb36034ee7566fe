"""Properties of staging and the marts that hold for any input."""

from __future__ import annotations

from helpers import cart, product, raw
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.operators import marts, staging

FILES = ["products_20240101_000000.json", "products_20240102_000000.json", "products_20240103_000000.json"]
product_rows = st.lists(
    st.tuples(
        st.sampled_from(FILES),
        st.sampled_from([1, 2, 3, None]),
        st.sampled_from(["a", "b", None]),
        st.sampled_from([1.0, 2.5, None, float("nan")]),
        st.sampled_from(["x", "X", "x ", None]),
    ),
    min_size=1,
    max_size=15,
)


def rows(df):
    return sorted((repr(tuple(r)) for r in df.collect()))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=product_rows, partitions=st.integers(1, 5))
def test_latest_per_key_ignores_order_and_partitioning_and_is_idempotent(spark, records, partitions):
    df = raw(spark, "products", [product(f, pid, title, price, cat) for f, pid, title, price, cat in records])
    once = staging.stg_products(df)
    shuffled = staging.stg_products(df.repartition(partitions).orderBy(F.rand(7)))
    assert rows(once) == rows(shuffled)
    assert once.count() == df.select("id").distinct().count()
    rows_again = staging.product_rows(df)
    twice = staging.stage_product_rows(staging.stage_product_rows(rows_again, keep_version=True), keep_version=True)
    assert rows(twice.select(*staging.PRODUCT_COLUMNS)) == rows(once)


cart_rows = st.lists(
    st.tuples(
        st.sampled_from(["carts_20240101_000000.json", "carts_20240102_000000.json"]),
        st.sampled_from([10, 11, 12]),
        st.sampled_from([7, 8, None]),
        st.lists(st.tuples(st.sampled_from([1, 2, 3, 4]), st.sampled_from([1, 2, -1, None])), max_size=4),
    ),
    min_size=1,
    max_size=10,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records=cart_rows)
def test_category_units_add_up_to_the_fact_table(spark, records):
    carts = raw(spark, "carts", [cart(f, cid, uid, "2024-01-01", lines) for f, cid, uid, lines in records])
    products = raw(
        spark,
        "products",
        [product(FILES[0], 1, "a", 1.0, "k"), product(FILES[0], 2, "b", 2.5, "K"), product(FILES[0], 3, "c", None, None)],
    )
    items = marts.order_items(staging.stg_carts(carts), staging.stg_products(products))
    units = items.agg(F.sum("quantity")).first()[0]
    by_category = marts.revenue_by_category(items).agg(F.sum("total_items_sold")).first()[0]
    by_user = marts.user_category_units(items).agg(F.sum("items_in_category")).first()[0]
    assert units == by_category == by_user
    lines = items.count()
    assert (marts.user_totals(items).agg(F.sum("total_items_purchased")).first()[0] or 0) == lines
