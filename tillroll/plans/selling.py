"""Jobs on how customers buy over time: cohorts, sale prices, reported history, products bought together and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import recommend, selling
from tillroll.plans import sql
from tillroll.plans.tables import Tables
from tillroll.sources.tables import TableStore


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers by month of first cart, with the share still buying in each later month."""
    return selling.customer_cohorts(Tables(spark, folder).order_items)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the ten products most often found in the same carts."""
    return selling.products_bought_together(Tables(spark, folder).order_items, k=10)


def revenue_at_sale_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue at today's prices beside revenue at the prices in force when carts were made."""
    tables = Tables(spark, folder)
    return selling.revenue_at_sale_prices(tables.order_items, tables.raw("products"))


def reported_kpi_history(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figures as they stood after every past run."""
    tables = Tables(spark, folder)
    return selling.reported_kpi_history(tables.raw("carts"), tables.raw("products"))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each buyer to want next, by a model of all purchases (stored as ml.product_recommendations)."""
    store = TableStore.of(spark)
    bought = store.replace(recommend.purchases(Tables(spark, folder).order_items), "ml", "purchases")
    return store.replace(recommend.recommend(bought), "ml", "product_recommendations")


CUSTOMER_COHORTS_SQL = sql.with_ctes(
    *sql.ITEMS,
    """active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', cart_date) AS DATE) AS month
    FROM order_items WHERE user_id IS NOT NULL AND cart_date IS NOT NULL)""",
    "firsts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id)",
    "sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month)",
    """grid AS (SELECT cohort_month, cohort_size, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM active),
    INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes)""",
    select="""SELECT g.cohort_month, g.month, any_value(cohort_size) AS cohort_size, count(a.user_id) AS active_buyers,
       count(a.user_id) / any_value(cohort_size) AS share
FROM grid g LEFT JOIN firsts f ON f.cohort_month = g.cohort_month
LEFT JOIN active a ON a.user_id = f.user_id AND a.month = g.month GROUP BY g.cohort_month, g.month""",
)
PRODUCTS_BOUGHT_TOGETHER_SQL = sql.with_ctes(
    *sql.ITEMS,
    "held AS (SELECT DISTINCT cart_id, product_id FROM order_items WHERE cart_id IS NOT NULL)",
    "carts AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)",
    """pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS carts_together FROM held a JOIN held b
    ON a.cart_id = b.cart_id AND a.product_id <> b.product_id GROUP BY ALL)""",
    """ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY carts_together DESC, companion_id) AS rank
    FROM pairs)""",
    select="""SELECT r.product_id, rank, companion_id, carts_together, carts_together / a.n AS share,
       carts_together / a.n / (b.n / (SELECT count(DISTINCT cart_id) FROM held)) AS lift
FROM ranked r JOIN carts a ON a.product_id = r.product_id JOIN carts b ON b.product_id = companion_id WHERE rank <= 10""",
)
