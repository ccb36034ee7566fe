"""Cheap estimates for fast dashboard refreshes.

Distinct counts use HyperLogLog sketches (`hll_sketch_agg`): each task builds
a fixed-size sketch and only sketches cross the shuffle, so the cost no
longer grows with the number of distinct values. At the sizes chosen the
relative standard error is about 0.4% (2^16 buckets) and 0.8% (2^14), and
small groups stay in the sketch's exact list mode, where the estimate is
the true count. Quantiles use Spark's Greenwald-Khanna summaries with a rank
error of at most 1/accuracy of the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import line_amount, rounded_amount, to_double

OVERVIEW_LG_K = 16
CATEGORY_LG_K = 14
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str, lg_k: int) -> F.Column:
    """Aggregate: HyperLogLog estimate of the distinct non-null values of `column`."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))


def approx_overview_kpis(items: DataFrame, lg_k: int = OVERVIEW_LG_K) -> DataFrame:
    """One row: estimated distinct buyers and carts; exact revenue and line count."""
    return items.agg(
        approx_distinct("user_id", lg_k).alias("total_customers"),
        approx_distinct("cart_id", lg_k).alias("total_orders"),
        to_double(F.sum(line_amount(F.col("quantity"), F.col("unit_price")))).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_items_sold"),
    )


def approx_category_customers(items: DataFrame, lg_k: int = CATEGORY_LG_K) -> DataFrame:
    """Per category (exact set): estimated distinct buyers and carts."""
    return items.groupBy("category").agg(
        approx_distinct("user_id", lg_k).alias("approx_customers"),
        approx_distinct("cart_id", lg_k).alias("approx_orders"),
    )


def cart_values(items: DataFrame) -> DataFrame:
    """Exact value of every cart with at least one priced line."""
    return (
        items.groupBy("cart_id")
        .agg(F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("_value"))
        .where(F.col("_value").isNotNull())
        .select("cart_id", to_double(F.col("_value")).alias("cart_value"))
    )


def approx_cart_value_quantiles(
    items: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """(quantile, cart_value): actual cart values whose rank is within n/accuracy of quantile * n."""
    values = cart_values(items).agg(
        F.percentile_approx("cart_value", list(quantiles), accuracy).alias("_values")
    )
    return values.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"),
                F.col("_values").alias("cart_value"),
            )
        )
    )


def approx_top_products(items: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most units.

    Units are summed per product with map-side combining (one pass over the
    lines, one row per product and task crossing the shuffle), so the figures
    are exact and well inside any stated error. A counter sketch would save
    little here and cannot bound its error once quantities may be zero or
    negative, which the feeds allow.
    """
    units = items.groupBy("product_id").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("approx_units"))
    return units.orderBy(F.col("approx_units").desc(), F.col("product_id").asc_nulls_last()).limit(k)
