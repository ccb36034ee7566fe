"""Build jobs for the seven staging, business and feature tables.

`Tables` describes the whole refresh as lazy DataFrames over the raw feeds;
each job below replaces one stored table from it. `Tables.publish` writes all
seven in dependency order and re-reads each one, so every later table builds
from the stored copy: the lineage is cut at each layer, nothing is computed
twice, and a job that is stopped half-way can simply be run again.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import marts, staging
from tillroll.plans import sql
from tillroll.sources.raw import fingerprint, read_raw
from tillroll.sources.tables import TableStore

# Where each table lives: its layer in the store.
LAYER_OF = {
    "stg_products": "staging",
    "stg_users": "staging",
    "stg_carts": "staging",
    "order_items": "business",
    "user_purchase_summary": "business",
    "revenue_by_category": "business",
    "user_features": "ml",
}
BUILD_ORDER = tuple(LAYER_OF)
# Tables whose inputs are all in earlier stages; tables of one stage are written as concurrent jobs.
BUILD_STAGES = (
    ("stg_products", "stg_users", "stg_carts"),
    ("order_items",),
    ("user_purchase_summary", "revenue_by_category"),
    ("user_features",),
)


class Tables:
    """The seven tables of a full refresh, as lazy DataFrames over the raw feeds in `folder`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raw: dict[str, DataFrame] | None = None,
        stored: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._raw = dict(raw or {})
        self._stored: dict[str, DataFrame] = dict(stored or {})

    def raw(self, entity: str) -> DataFrame:
        if entity not in self._raw:
            self._raw[entity] = read_raw(self.spark, self.folder, entity)
        return self._raw[entity]

    def _get(self, name: str, build) -> DataFrame:
        return self._stored[name] if name in self._stored else build()

    @property
    def stg_products(self) -> DataFrame:
        return self._get("stg_products", lambda: staging.stg_products(self.raw("products")))

    @property
    def stg_users(self) -> DataFrame:
        return self._get("stg_users", lambda: staging.stg_users(self.raw("users")))

    @property
    def stg_carts(self) -> DataFrame:
        return self._get("stg_carts", lambda: staging.stg_carts(self.raw("carts")))

    @property
    def order_items(self) -> DataFrame:
        return self._get("order_items", lambda: marts.order_items(self.stg_carts, self.stg_products))

    @property
    def user_purchase_summary(self) -> DataFrame:
        return self._get(
            "user_purchase_summary", lambda: marts.user_purchase_summary(self.order_items, self.stg_users)
        )

    @property
    def revenue_by_category(self) -> DataFrame:
        return self._get("revenue_by_category", lambda: marts.revenue_by_category(self.order_items))

    @property
    def user_features(self) -> DataFrame:
        return self._get("user_features", lambda: marts.user_features(self.user_purchase_summary, self.stg_users))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def use(self, name: str, df: DataFrame) -> None:
        """Build later tables from `df` (a stored copy) instead of from its definition."""
        self._stored[name] = df

    @contextmanager
    def persisted(self, *names: str) -> Iterator["Tables"]:
        """Keep the named tables in executor memory (spilling to disk) while several plans read them.

        A table read by many checks or marts of one job is then computed once
        instead of once per reader; a lost executor's blocks are recomputed
        from lineage. The blocks are released when the block ends, so only
        use results that were written or collected inside it.
        """
        held = []
        for name in names:
            if name not in self._stored:
                df = self.table(name).persist(StorageLevel.MEMORY_AND_DISK)
                self._stored[name] = df
                held.append((name, df))
        try:
            yield self
        finally:
            for name, df in held:
                df.unpersist()
                del self._stored[name]

    def replace(self, store: TableStore, name: str, note: str = "") -> DataFrame:
        """Replace one stored table with its current definition; later reads use the stored copy."""
        self._stored[name] = store.replace(self.table(name), LAYER_OF[name], name, note)
        return self._stored[name]

    def publish(self, store: TableStore, names=BUILD_ORDER, note: str = "") -> dict[str, DataFrame]:
        """Replace the named tables in dependency order and return their stored scans.

        Independent tables (the three staging tables; the two business marts
        over order_items) are written as concurrent Spark jobs, so a stage
        whose scan runs in few tasks does not leave the other cores idle.
        """
        with ThreadPoolExecutor(max_workers=3) as pool:
            for stage in BUILD_STAGES:
                list(pool.map(lambda name: self.replace(store, name, note), [n for n in stage if n in names]))
        return {name: self.table(name) for name in BUILD_ORDER}

    @property
    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in BUILD_ORDER}


# Tables read more than once while building each table: kept in memory for that build only.
SHARED_INPUTS = {
    "user_purchase_summary": ("stg_users", "order_items"),
    "user_features": ("stg_users", "order_items"),
}


def replace_table(spark: SparkSession, folder: str, name: str, store: TableStore | None = None) -> DataFrame:
    """Replace one stored table from the raw tables in `folder`; returns its stored scan."""
    tables = Tables(spark, folder)
    with tables.persisted(*SHARED_INPUTS.get(name, ())):
        return tables.replace(store or TableStore.of(spark), name, fingerprint(spark, folder))


def published(spark: SparkSession, folder: str, store: TableStore | None = None) -> dict[str, DataFrame]:
    """The seven stored tables, published first where one is missing or was built from other raw records."""
    store, current = store or TableStore.of(spark), fingerprint(spark, folder)
    if all(store.note(layer, name) == current for name, layer in LAYER_OF.items()):
        return {name: store.read(layer, name) for name, layer in LAYER_OF.items()}
    return Tables(spark, folder).publish(store, note=current)


def _replace(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return replace_table(spark, folder, name)


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    """Replace staging.stg_products: typed products, each product's latest record across all snapshots."""
    return _replace(spark, folder, "stg_products")


def stage_users(spark: SparkSession, folder: str) -> DataFrame:
    """Replace staging.stg_users: typed users from nested name and address, latest record per user."""
    return _replace(spark, folder, "stg_users")


def stage_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace staging.stg_carts: one row per (cart, product) line, latest version across snapshots."""
    return _replace(spark, folder, "stg_carts")


def flatten_cart_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every cart record exploded into its lines, repeats included, with the source file."""
    return staging.flatten_cart_lines(read_raw(spark, folder, "carts"))


def build_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Replace business.order_items: staged lines priced at their product's latest price."""
    return _replace(spark, folder, "order_items")


def build_user_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Replace business.user_purchase_summary: one row per buyer with totals, favourite and name."""
    return _replace(spark, folder, "user_purchase_summary")


def build_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Replace business.revenue_by_category: carts, buyers, units and money per category sold."""
    return _replace(spark, folder, "revenue_by_category")


def build_user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Replace ml.user_features: the summary's buying measures plus city, for known buyers."""
    return _replace(spark, folder, "user_features")


def user_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-buyer totals over the order lines."""
    return marts.user_totals(Tables(spark, folder).order_items)


def user_category_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units each buyer bought in each category."""
    return marts.user_category_units(Tables(spark, folder).order_items)


def favorite_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer's favourite category by units."""
    return marts.favorite_category(Tables(spark, folder).order_items)


def city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, buyers and carts per buyer city."""
    tables = Tables(spark, folder)
    return marts.city_revenue(tables.order_items, tables.stg_users)


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Carts, units and revenue per month of the cart date and category."""
    return marts.monthly_category_revenue(Tables(spark, folder).order_items)


STAGE_PRODUCTS_SQL = sql.with_ctes(sql.STG_PRODUCTS_CTE, select="SELECT * FROM stg_products")
STAGE_USERS_SQL = sql.with_ctes(sql.STG_USERS_CTE, select="SELECT * FROM stg_users")
STAGE_CARTS_SQL = sql.with_ctes(sql.STG_CARTS_CTE, select="SELECT * FROM stg_carts")
FLATTEN_CART_LINES_SQL = sql.with_ctes(sql.CART_LINES_CTE, select="SELECT * FROM cart_lines")
ORDER_ITEMS_SQL = sql.with_ctes(*sql.ITEMS, select="SELECT * FROM order_items")
USER_TOTALS_SQL = sql.with_ctes(
    *sql.ITEMS,
    sql.USER_TOTALS_CTE,
    select=f"""SELECT user_id, total_orders, total_items_purchased, {sql.rounded_sql('spend_units')} AS total_spend,
       {sql.ratio_sql('spend_units', 'priced_lines')} AS avg_item_spend, unique_categories_bought,
       first_order_date, last_order_date FROM user_totals""",
)
USER_CATEGORY_UNITS_SQL = sql.with_ctes(
    *sql.ITEMS, sql.USER_CATEGORY_UNITS_CTE, select="SELECT * FROM user_category_units"
)
FAVORITE_CATEGORY_SQL = sql.with_ctes(*sql.ITEMS, sql.FAVORITE_CATEGORY_CTE, select="SELECT * FROM favorite_category")
USER_PURCHASE_SUMMARY_SQL = sql.with_ctes(*sql.SUMMARY, select="SELECT * FROM user_purchase_summary")
REVENUE_BY_CATEGORY_SQL = sql.with_ctes(
    *sql.ITEMS, sql.REVENUE_BY_CATEGORY_CTE, select="SELECT * FROM revenue_by_category"
)
USER_FEATURES_SQL = sql.with_ctes(*sql.SUMMARY, sql.USER_FEATURES_CTE, select="SELECT * FROM user_features")
CITY_REVENUE_SQL = sql.with_ctes(
    *sql.ITEMS,
    sql.STG_USERS_CTE,
    select=f"""SELECT u.city, count(DISTINCT o.user_id) AS unique_customers, count(DISTINCT o.cart_id) AS total_orders,
       {sql.rounded_sql(f'sum({sql.LINE_UNITS})')} AS total_revenue
FROM order_items o LEFT JOIN stg_users u ON o.user_id = u.user_id
GROUP BY u.city""",
)
MONTHLY_CATEGORY_REVENUE_SQL = sql.with_ctes(
    *sql.ITEMS,
    select=f"""SELECT CAST(date_trunc('month', cart_date) AS DATE) AS month, category,
       count(DISTINCT cart_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_items_sold,
       {sql.rounded_sql(f'sum({sql.LINE_UNITS})')} AS total_revenue
FROM order_items GROUP BY 1, 2""",
)
