"""Business tables: the order-line fact table and the customer and category marts.

Every money measure is summed as exact cents and rounded once at the end
(see `tillroll.functions.money`). Aggregations are plain `groupBy`s, so Spark
pre-aggregates map-side; distinct counts are exact and expand into
(group, value) keys, which spreads even a customer or category holding a
third of all lines across the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import exact_price, full_name, line_amount, line_revenue, rounded_amount, rounded_ratio

ORDER_ITEM_COLUMNS = (
    "cart_id",
    "user_id",
    "cart_date",
    "product_id",
    "product_name",
    "category",
    "unit_price",
    "quantity",
    "revenue",
)
USER_TOTAL_COLUMNS = (
    "user_id",
    "total_orders",
    "total_items_purchased",
    "total_spend",
    "avg_item_spend",
    "unique_categories_bought",
    "first_order_date",
    "last_order_date",
)
SUMMARY_COLUMNS = (
    "user_id",
    "full_name",
    "total_orders",
    "total_items_purchased",
    "total_spend",
    "avg_item_spend",
    "avg_order_value",
    "unique_categories_bought",
    "favorite_category",
    "first_order_date",
    "last_order_date",
)
CATEGORY_COLUMNS = (
    "category",
    "total_orders",
    "unique_customers",
    "total_items_sold",
    "total_revenue",
    "avg_product_price",
    "revenue_per_customer",
    "unique_products_sold",
)
FEATURE_COLUMNS = (
    "user_id",
    "total_orders",
    "total_items_purchased",
    "total_spend",
    "avg_item_spend",
    "avg_order_value",
    "favorite_category",
    "unique_categories_bought",
    "city",
)


def order_items(stg_carts: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Each staged cart line priced with its product's kept (latest) name, category and price.

    Inner join: lines whose product is unknown (or null) are dropped, and old
    carts are repriced at today's price. The join strategy is left to Spark:
    a small catalogue is broadcast from its measured size, a large one is
    sort-merge joined, and adaptive execution splits skewed product keys.
    """
    products = stg_products.select(
        "product_id",
        F.col("title").alias("product_name"),
        "category",
        F.col("price").alias("unit_price"),
    )
    return stg_carts.join(products, "product_id", "inner").select(
        "cart_id",
        "user_id",
        "cart_date",
        "product_id",
        "product_name",
        "category",
        "unit_price",
        "quantity",
        line_revenue(F.col("quantity"), F.col("unit_price")).alias("revenue"),
    )


def _amounts(items: DataFrame) -> DataFrame:
    return items.withColumn("_amount", line_amount(F.col("quantity"), F.col("unit_price")))


def user_totals(items: DataFrame, keep_spend: bool = False) -> DataFrame:
    """Per buyer: distinct carts, lines, exact spend and mean line spend, categories, first and last date."""
    totals = (
        _amounts(items)
        .groupBy("user_id")
        .agg(
            F.count_distinct("cart_id").alias("total_orders"),
            F.count(F.lit(1)).alias("total_items_purchased"),
            F.sum("_amount").alias("_spend"),
            F.count("_amount").alias("_priced_lines"),
            F.count_distinct("category").alias("unique_categories_bought"),
            F.min("cart_date").alias("first_order_date"),
            F.max("cart_date").alias("last_order_date"),
        )
        .withColumn("total_spend", rounded_amount(F.col("_spend")))
        .withColumn("avg_item_spend", rounded_ratio(F.col("_spend"), F.col("_priced_lines")))
    )
    return totals.select(*USER_TOTAL_COLUMNS, *(["_spend"] if keep_spend else []))


def user_category_units(items: DataFrame) -> DataFrame:
    """Units each buyer bought in each category (nulls form their own groups)."""
    return items.groupBy("user_id", "category").agg(F.sum("quantity").alias("items_in_category"))


def favorite_category(items: DataFrame) -> DataFrame:
    """Each buyer's category with the most units; ties go to the smallest category text, null last.

    The window runs over the per-(buyer, category) sums, so each buyer's
    partition holds at most one row per category however many lines it has.
    """
    units = user_category_units(items)
    rank = Window.partitionBy("user_id").orderBy(
        F.col("items_in_category").desc_nulls_last(), F.col("category").asc_nulls_last()
    )
    return (
        units.withColumn("_rank", F.row_number().over(rank))
        .where(F.col("_rank") == 1)
        .select("user_id", F.col("category").alias("favorite_category"))
    )


def user_purchase_summary(items: DataFrame, stg_users: DataFrame) -> DataFrame:
    """One row per buyer: totals, favourite category, full name and average order value.

    Unknown buyers stay with a null name; users without lines are absent.
    avg_order_value divides the already rounded spend by the number of carts.
    """
    return _described(user_totals(items, keep_spend=True), items, stg_users)


def biggest_spenders(items: DataFrame, stg_users: DataFrame, k: int) -> DataFrame:
    """The summary's rows of the k buyers with the most spend, ties by user_id.

    Buyers are ranked first; favourites and names are then worked out for those k alone.
    """
    ranked = user_totals(items, keep_spend=True).orderBy(F.desc_nulls_last("total_spend"), F.asc_nulls_last("user_id"))
    top = items.sparkSession.createDataFrame(ranked.limit(k).collect(), ranked.schema)
    theirs = items.join(F.broadcast(top.select("user_id")), "user_id", "left_semi")
    return _described(top, theirs, stg_users)


def _described(totals: DataFrame, items: DataFrame, stg_users: DataFrame) -> DataFrame:
    """Buyers' totals with their favourite category, full name and average order value."""
    names = stg_users.select("user_id", full_name(F.col("first_name"), F.col("last_name")).alias("full_name"))
    return (
        totals.join(favorite_category(items), "user_id", "left")
        .join(names, "user_id", "left")
        .withColumn("avg_order_value", rounded_ratio(F.round(F.col("_spend"), 2), F.col("total_orders")))
        .select(*SUMMARY_COLUMNS)
    )


def revenue_by_category(items: DataFrame) -> DataFrame:
    """Per category: carts, buyers and products (distinct), units, exact revenue, mean price, revenue per buyer.

    A cart counts once in every category it touches. revenue_per_customer
    divides the unrounded revenue; it is null when the category has no buyer.
    """
    return (
        _amounts(items)
        .withColumn("_price", exact_price(F.col("unit_price")))
        .groupBy("category")
        .agg(
            F.count_distinct("cart_id").alias("total_orders"),
            F.count_distinct("user_id").alias("unique_customers"),
            F.sum("quantity").alias("total_items_sold"),
            F.sum("_amount").alias("_revenue"),
            F.sum("_price").alias("_price_sum"),
            F.count("_price").alias("_priced_lines"),
            F.count_distinct("product_id").alias("unique_products_sold"),
        )
        .select(
            "category",
            "total_orders",
            "unique_customers",
            "total_items_sold",
            rounded_amount(F.col("_revenue")).alias("total_revenue"),
            rounded_ratio(F.col("_price_sum"), F.col("_priced_lines")).alias("avg_product_price"),
            rounded_ratio(F.col("_revenue"), F.col("unique_customers")).alias("revenue_per_customer"),
            "unique_products_sold",
        )
    )


def user_features(summary: DataFrame, stg_users: DataFrame) -> DataFrame:
    """The summary's eight buying measures plus the buyer's city, for known buyers only (inner join)."""
    return summary.join(stg_users.select("user_id", "city"), "user_id", "inner").select(*FEATURE_COLUMNS)


def city_revenue(items: DataFrame, stg_users: DataFrame) -> DataFrame:
    """Revenue, buyers and carts per buyer city; unknown buyers and missing cities share the null city.

    Lines are first folded to one row per (buyer, cart) with its exact
    revenue, so the join with users moves carts rather than lines, and a
    buyer owning a tenth of all lines reaches it as one row per cart.
    """
    cities = stg_users.where(F.col("user_id").isNotNull()).select("user_id", "city")
    per_cart = _amounts(items).groupBy("user_id", "cart_id").agg(F.sum("_amount").alias("_amount"))
    return (
        per_cart.join(cities, "user_id", "left")
        .groupBy("city")
        .agg(
            F.count_distinct("user_id").alias("unique_customers"),
            F.count_distinct("cart_id").alias("total_orders"),
            F.sum("_amount").alias("_revenue"),
        )
        .select("city", "unique_customers", "total_orders", rounded_amount(F.col("_revenue")).alias("total_revenue"))
    )


def monthly_category_revenue(items: DataFrame) -> DataFrame:
    """Carts, units and exact revenue per calendar month of the cart date and category."""
    return (
        _amounts(items)
        .withColumn("month", F.trunc("cart_date", "month"))
        .groupBy("month", "category")
        .agg(
            F.count_distinct("cart_id").alias("total_orders"),
            F.sum("quantity").alias("total_items_sold"),
            F.sum("_amount").alias("_revenue"),
        )
        .select(
            "month",
            "category",
            "total_orders",
            "total_items_sold",
            rounded_amount(F.col("_revenue")).alias("total_revenue"),
        )
    )


def product_sales(items: DataFrame) -> DataFrame:
    """Per product: name and category, distinct carts, units and exact revenue."""
    return (
        _amounts(items)
        .groupBy("product_id")
        .agg(
            F.first("product_name").alias("product_name"),
            F.first("category").alias("category"),
            F.count_distinct("cart_id").alias("total_orders"),
            F.sum("quantity").alias("units"),
            F.sum("_amount").alias("_revenue"),
        )
        .select(
            "product_id",
            "product_name",
            "category",
            "total_orders",
            "units",
            rounded_amount(F.col("_revenue")).alias("revenue"),
        )
    )
