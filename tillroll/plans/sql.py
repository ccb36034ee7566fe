"""Plain-SQL statements of what the staging and business tables contain.

Each constant is a standalone query over the raw tables registered as views
under their own names (raw_products, raw_users, raw_carts, landed_files),
written for DuckDB. They restate the table definitions independently of the
DataFrame code, as a cross-check of its results: same grain, same tie
breaks, money summed exactly and rounded half away from zero to cents.
"""

from __future__ import annotations


def ratio_sql(units: str, count: str) -> str:
    """units / count in dollars, rounded half away from zero to whole cents; null for a zero count.

    `units` are exact integer amounts in 1e-8 dollars (see LINE_UNITS).
    """
    divisor = f"(CAST({count} AS HUGEINT) * 1000000)"
    return (
        f"CASE WHEN ({count}) = 0 OR ({units}) IS NULL THEN NULL ELSE "
        f"CAST(sign({units}) * ((abs({units}) * 2 + {divisor}) // (2 * {divisor})) AS DOUBLE) / 100 END"
    )


def rounded_sql(units: str) -> str:
    """An exact amount in 1e-8 dollars rounded half away from zero to cents, as dollars."""
    return ratio_sql(units, "1")


def rounded_units_sql(units: str) -> str:
    """An exact amount rounded half away from zero to cents, still in 1e-8 dollars."""
    return f"(sign({units}) * ((abs({units}) * 2 + 1000000) // 2000000) * 1000000)"


def unrounded_sql(units: str) -> str:
    return f"CAST({units} AS DOUBLE) / 100000000"


# Exact line revenue and unit price as integers in 1e-8 dollars.
LINE_UNITS = "CAST(quantity AS HUGEINT) * CAST(round(unit_price * 100000000) AS HUGEINT)"
PRICE_UNITS = "CAST(round(unit_price * 100000000) AS HUGEINT)"

STG_PRODUCTS_CTE = """
stg_products AS (
    SELECT product_id, title, price, category, description, image_url, rating, rating_count FROM (
        SELECT id AS product_id, title, price, category, description, image AS image_url,
               struct_extract(rating, 'rate') AS rating, struct_extract(rating, 'count') AS rating_count,
               row_number() OVER (
                   PARTITION BY id
                   ORDER BY source_file DESC, title DESC NULLS LAST, price DESC NULLS LAST,
                            category DESC NULLS LAST, description DESC NULLS LAST, image DESC NULLS LAST,
                            struct_extract(rating, 'rate') DESC NULLS LAST,
                            struct_extract(rating, 'count') DESC NULLS LAST) AS rn
        FROM raw_products)
    WHERE rn = 1)"""

STG_USERS_CTE = """
user_rows AS (
    SELECT source_file, id AS user_id, email, username,
           struct_extract(name, 'firstname') AS first_name, struct_extract(name, 'lastname') AS last_name,
           phone,
           struct_extract(address, 'city') AS city, struct_extract(address, 'street') AS street,
           struct_extract(address, 'number') AS street_number, struct_extract(address, 'zipcode') AS zipcode,
           struct_extract(struct_extract(address, 'geolocation'), 'lat') AS geo_lat,
           struct_extract(struct_extract(address, 'geolocation'), 'long') AS geo_long
    FROM raw_users),
stg_users AS (
    SELECT user_id, email, username, first_name, last_name, phone, city, street, street_number, zipcode,
           geo_lat, geo_long FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY user_id
                   ORDER BY source_file DESC, email DESC NULLS LAST, username DESC NULLS LAST,
                            first_name DESC NULLS LAST, last_name DESC NULLS LAST, phone DESC NULLS LAST,
                            city DESC NULLS LAST, street DESC NULLS LAST, street_number DESC NULLS LAST,
                            zipcode DESC NULLS LAST, geo_lat DESC NULLS LAST, geo_long DESC NULLS LAST) AS rn
        FROM user_rows)
    WHERE rn = 1)"""

CART_LINES_CTE = """
cart_lines AS (
    SELECT source_file, id AS cart_id, userId AS user_id, CAST(substr(date, 1, 10) AS DATE) AS cart_date,
           struct_extract(line, 'productId') AS product_id, struct_extract(line, 'quantity') AS quantity
    FROM (SELECT source_file, id, userId, date, unnest(products) AS line FROM raw_carts))"""

STG_CARTS_CTE = (
    CART_LINES_CTE
    + """,
stg_carts AS (
    SELECT cart_id, user_id, cart_date, product_id, quantity FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY cart_id, product_id
                   ORDER BY source_file DESC, user_id DESC NULLS LAST, cart_date DESC NULLS LAST,
                            quantity DESC NULLS LAST) AS rn
        FROM cart_lines)
    WHERE rn = 1)"""
)

ORDER_ITEMS_CTE = """
order_items AS (
    SELECT c.cart_id, c.user_id, c.cart_date, c.product_id, p.title AS product_name, p.category,
           p.price AS unit_price, c.quantity, c.quantity * p.price AS revenue
    FROM stg_carts c JOIN stg_products p ON c.product_id = p.product_id)"""

USER_TOTALS_CTE = f"""
user_totals AS (
    SELECT user_id,
           count(DISTINCT cart_id) AS total_orders,
           count(*) AS total_items_purchased,
           sum({LINE_UNITS}) AS spend_units,
           count({LINE_UNITS}) AS priced_lines,
           count(DISTINCT category) AS unique_categories_bought,
           min(cart_date) AS first_order_date,
           max(cart_date) AS last_order_date
    FROM order_items GROUP BY user_id)"""

USER_CATEGORY_UNITS_CTE = """
user_category_units AS (
    SELECT user_id, category, CAST(sum(quantity) AS BIGINT) AS items_in_category
    FROM order_items GROUP BY user_id, category)"""

FAVORITE_CATEGORY_CTE = (
    USER_CATEGORY_UNITS_CTE
    + """,
favorite_category AS (
    SELECT user_id, category AS favorite_category FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY user_id
                   ORDER BY items_in_category DESC NULLS LAST, category ASC NULLS LAST) AS rn
        FROM user_category_units)
    WHERE rn = 1)"""
)

SUMMARY_CTE = f"""
user_purchase_summary AS (
    SELECT t.user_id,
           u.first_name || ' ' || u.last_name AS full_name,
           t.total_orders, t.total_items_purchased,
           {rounded_sql('t.spend_units')} AS total_spend,
           {ratio_sql('t.spend_units', 't.priced_lines')} AS avg_item_spend,
           {ratio_sql(rounded_units_sql('t.spend_units'), 't.total_orders')} AS avg_order_value,
           t.unique_categories_bought, f.favorite_category, t.first_order_date, t.last_order_date
    FROM user_totals t
    LEFT JOIN favorite_category f ON t.user_id = f.user_id
    LEFT JOIN stg_users u ON t.user_id = u.user_id)"""

REVENUE_BY_CATEGORY_CTE = f"""
revenue_by_category AS (
    SELECT category,
           count(DISTINCT cart_id) AS total_orders,
           count(DISTINCT user_id) AS unique_customers,
           CAST(sum(quantity) AS BIGINT) AS total_items_sold,
           {rounded_sql(f'sum({LINE_UNITS})')} AS total_revenue,
           {ratio_sql(f'sum({PRICE_UNITS})', 'count(unit_price)')} AS avg_product_price,
           {ratio_sql(f'sum({LINE_UNITS})', 'count(DISTINCT user_id)')} AS revenue_per_customer,
           count(DISTINCT product_id) AS unique_products_sold
    FROM order_items GROUP BY category)"""

USER_FEATURES_CTE = """
user_features AS (
    SELECT s.user_id, s.total_orders, s.total_items_purchased, s.total_spend, s.avg_item_spend,
           s.avg_order_value, s.favorite_category, s.unique_categories_bought, u.city
    FROM user_purchase_summary s JOIN stg_users u ON s.user_id = u.user_id)"""


def with_ctes(*ctes: str, select: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + select


ITEMS = (STG_PRODUCTS_CTE, STG_CARTS_CTE, ORDER_ITEMS_CTE)
SUMMARY = (*ITEMS, STG_USERS_CTE, USER_TOTALS_CTE, FAVORITE_CATEGORY_CTE, SUMMARY_CTE)
ALL_TABLES = (*SUMMARY, REVENUE_BY_CATEGORY_CTE, USER_FEATURES_CTE)
