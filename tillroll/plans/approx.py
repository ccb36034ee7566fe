"""Approximate dashboard jobs: sketch-based distinct counts, cart-value quantiles and best sellers by units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx
from tillroll.plans.tables import Tables


def approx_overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures with estimated distinct buyers and carts."""
    return approx.approx_overview_kpis(Tables(spark, folder).order_items)


def approx_category_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers and carts per category."""
    return approx.approx_category_customers(Tables(spark, folder).order_items)


def approx_cart_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile cart values."""
    return approx.approx_cart_value_quantiles(Tables(spark, folder).order_items)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the most units sold."""
    return approx.approx_top_products(Tables(spark, folder).order_items)
