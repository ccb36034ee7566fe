"""Quality jobs and the daily full refresh.

The daily refresh publishes the seven tables first and checks them after,
as the store's pipeline does: a failing check is reported, never rolled back.
Re-running over the same files overwrites every table with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality
from tillroll.plans import sql
from tillroll.plans.tables import Tables, published
from tillroll.sources.raw import fingerprint, read_feeds
from tillroll.sources.tables import TableStore


def _checked(spark: SparkSession, folder: str, check, name: str) -> DataFrame:
    """Run `check` over the seven published tables, publishing them first where they are outdated, and store its report."""
    store = TableStore.of(spark)
    return store.replace(check(published(spark, folder, store)), "quality", name)


def run_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty data checks over the seven tables, one row per check (stored as quality.check_report)."""
    return _checked(spark, folder, quality.run_checks, "check_report")


def null_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Null rows in each of the fourteen columns that must never be null."""
    return _checked(spark, folder, quality.null_counts, "null_key_report")


def duplicate_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Key values occurring more than once in the five tables with a unique key."""
    return _checked(spark, folder, quality.duplicate_keys, "duplicate_key_report")


def carts_with_many_users(spark: SparkSession, folder: str) -> DataFrame:
    """Carts whose staged lines belong to more than one buyer."""
    return quality.carts_with_many_users(Tables(spark, folder).stg_carts)


def broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines pointing at an unknown product or user."""
    tables = Tables(spark, folder)
    return quality.broken_references(tables.stg_carts, tables.stg_products, tables.stg_users)


def daily_refresh_tables(tables: Tables, store: TableStore, note: str = "") -> DataFrame:
    """Publish the seven tables of `tables` into `store`, then check the stored copies."""
    return quality.run_checks(tables.publish(store, note=note))


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh: stage every snapshot, replace the seven tables, then report the twenty checks."""
    return daily_refresh_tables(Tables(spark, folder), TableStore.of(spark), fingerprint(spark, folder))


def daily_refresh_from(spark: SparkSession, folder: str, layout: str = "snapshots") -> DataFrame:
    """The full refresh over feeds in another layout: the feed's array files or the JSON Lines landing."""
    return daily_refresh_tables(Tables(spark, folder, raw=read_feeds(spark, folder, layout)), TableStore.of(spark))


def _not_null_sql(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'not_null' AS check_name, '{column}' AS column_name, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {table}"
    )


def _unique_sql(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'unique' AS check_name, '{column}' AS column_name, count(*) AS failures "
        f"FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)"
    )


_CARTS_WITH_MANY_USERS = (
    "SELECT cart_id, count(DISTINCT user_id) AS user_count FROM stg_carts GROUP BY cart_id "
    "HAVING count(DISTINCT user_id) > 1"
)
_ALL = (*sql.ALL_TABLES,)
_CHECK_ROWS = " UNION ALL ".join(
    [_not_null_sql(t, c) for t, c in quality.NOT_NULL_CHECKS]
    + [_unique_sql(t, c) for t, c in quality.UNIQUE_CHECKS]
    + [
        "SELECT 'stg_carts' AS table_name, 'one_user_per_cart' AS check_name, 'cart_id' AS column_name, "
        f"count(*) AS failures FROM ({_CARTS_WITH_MANY_USERS})"
    ]
)

RUN_QUALITY_CHECKS_SQL = sql.with_ctes(
    *_ALL, select=f"SELECT *, failures = 0 AS passed FROM ({_CHECK_ROWS})"
)
DAILY_REFRESH_SQL = RUN_QUALITY_CHECKS_SQL
NULL_KEY_CHECKS_SQL = sql.with_ctes(
    *_ALL,
    select=" UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
        for t, c in quality.NOT_NULL_CHECKS
    ),
)
DUPLICATE_KEY_CHECKS_SQL = sql.with_ctes(
    *_ALL,
    select=" UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n_records "
        f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
        for t, c in quality.UNIQUE_CHECKS
    ),
)
CARTS_WITH_MANY_USERS_SQL = sql.with_ctes(sql.STG_CARTS_CTE, select=_CARTS_WITH_MANY_USERS)
BROKEN_REFERENCES_SQL = sql.with_ctes(
    sql.STG_PRODUCTS_CTE,
    sql.STG_CARTS_CTE,
    sql.STG_USERS_CTE,
    select="""SELECT 'product' AS relationship, c.cart_id, c.product_id, c.product_id AS missing_key
FROM stg_carts c WHERE c.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = c.product_id)
UNION ALL
SELECT 'user' AS relationship, c.cart_id, c.product_id, c.user_id AS missing_key
FROM stg_carts c WHERE c.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_users u WHERE u.user_id = c.user_id)""",
)
