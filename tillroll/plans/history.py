"""History jobs: price changes, category spellings and cart revisions across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import history
from tillroll.sources.raw import read_raw


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every price change of every product between consecutive snapshots of it."""
    return history.price_history(read_raw(spark, folder, "products"))


def product_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a product's title, price or category between consecutive snapshots of it."""
    return history.product_changes(read_raw(spark, folder, "products"))


def category_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category labels that differ only by case or surrounding spaces."""
    return history.category_name_variants(read_raw(spark, folder, "products"))


def cart_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How often each cart was delivered and how many distinct contents it had."""
    return history.cart_revisions(read_raw(spark, folder, "carts"))


PRICE_HISTORY_SQL = """
WITH per_file AS (
    SELECT id AS product_id, source_file, price FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY id, source_file
                   ORDER BY title DESC NULLS LAST, price DESC NULLS LAST, category DESC NULLS LAST,
                            description DESC NULLS LAST, image DESC NULLS LAST,
                            struct_extract(rating, 'rate') DESC NULLS LAST,
                            struct_extract(rating, 'count') DESC NULLS LAST) AS rn
        FROM raw_products)
    WHERE rn = 1),
changes AS (
    SELECT product_id, source_file, lag(price) OVER w AS previous_price, price, row_number() OVER w AS n
    FROM per_file WINDOW w AS (PARTITION BY product_id ORDER BY source_file))
SELECT product_id, source_file, previous_price, price FROM changes
WHERE n > 1 AND previous_price IS DISTINCT FROM price"""

PRODUCT_CHANGES_SQL = """
WITH per_file AS (
    SELECT id AS product_id, source_file, title, price, category FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY id, source_file
                   ORDER BY title DESC NULLS LAST, price DESC NULLS LAST, category DESC NULLS LAST,
                            description DESC NULLS LAST, image DESC NULLS LAST,
                            struct_extract(rating, 'rate') DESC NULLS LAST,
                            struct_extract(rating, 'count') DESC NULLS LAST) AS rn
        FROM raw_products)
    WHERE rn = 1),
compared AS (
    SELECT *, row_number() OVER w AS n, lag(title) OVER w AS previous_title, lag(price) OVER w AS previous_price,
           lag(category) OVER w AS previous_category
    FROM per_file WINDOW w AS (PARTITION BY product_id ORDER BY source_file))
SELECT product_id, source_file, 'title' AS field, previous_title AS previous_value, title AS value
FROM compared WHERE n > 1 AND previous_title IS DISTINCT FROM title
UNION ALL
SELECT product_id, source_file, 'price', CAST(previous_price AS VARCHAR), CAST(price AS VARCHAR)
FROM compared WHERE n > 1 AND previous_price IS DISTINCT FROM price
UNION ALL
SELECT product_id, source_file, 'category', previous_category, category
FROM compared WHERE n > 1 AND previous_category IS DISTINCT FROM category"""

CATEGORY_NAME_VARIANTS_SQL = """
WITH labels AS (
    SELECT lower(trim(category)) AS normalized, category, count(*) AS n_records
    FROM raw_products WHERE category IS NOT NULL GROUP BY 1, 2)
SELECT normalized, category, n_records FROM labels
WHERE normalized IN (SELECT normalized FROM labels GROUP BY normalized HAVING count(*) > 1)"""

CART_REVISIONS_SQL = """
SELECT id AS cart_id, count(DISTINCT source_file) AS snapshots,
       count(DISTINCT {'u': userId, 'd': date, 'p': products}) AS contents,
       min(source_file) AS first_seen, max(source_file) AS last_seen
FROM raw_carts GROUP BY id"""
