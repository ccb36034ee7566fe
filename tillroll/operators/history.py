"""History across snapshots: how products and carts change from one snapshot to the next.

Every record keeps the file it came from, so the snapshots form a history per
key. These operators read it without a full sort: records are first reduced
to one per (key, snapshot), with the staging tie rule, and a window then
compares each snapshot with the previous one of the same key. A key appears
at most once per snapshot, so no window partition outgrows the number of
snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import staging


def price_history(raw_products: DataFrame) -> DataFrame:
    """One row per product and snapshot where its price differs from the product's previous snapshot.

    Columns: product_id, source_file, previous_price, price. The first
    snapshot of a product is not a change. A price turning null, or back
    from null, counts as a change.
    """
    rows = staging.product_rows(raw_products)
    per_file = _one_per_snapshot(rows)
    ordered = Window.partitionBy("product_id").orderBy("source_file")
    return (
        per_file.withColumn("previous_price", F.lag("price").over(ordered))
        .withColumn("_n", F.row_number().over(ordered))
        .where((F.col("_n") > 1) & ~F.col("previous_price").eqNullSafe(F.col("price")))
        .select("product_id", "source_file", "previous_price", "price")
    )


def _one_per_snapshot(rows: DataFrame) -> DataFrame:
    """The record staging would keep for each (product, snapshot): greatest by the output columns."""
    order = list(staging.PRODUCT_COLUMNS[1:])
    return (
        rows.groupBy("product_id", "source_file")
        .agg(F.max(F.struct(*order)).alias("_kept"))
        .select("product_id", "source_file", *[F.col(f"_kept.{c}").alias(c) for c in order])
    )


TRACKED_FIELDS = ("title", "price", "category")


def product_changes(raw_products: DataFrame, fields=TRACKED_FIELDS) -> DataFrame:
    """One row per product, snapshot and field whose value differs from the product's previous snapshot.

    Columns: product_id, source_file, field, previous_value, value (values as
    text, so fields of any type share the columns). The first snapshot of a
    product is not a change; a value turning null, or back, is.
    """
    per_file = _one_per_snapshot(staging.product_rows(raw_products))
    ordered = Window.partitionBy("product_id").orderBy("source_file")
    compared = per_file.withColumn("_n", F.row_number().over(ordered)).withColumns(
        {f"_previous_{f}": F.lag(f).over(ordered) for f in fields}
    )
    changes = compared.where(F.col("_n") > 1).select(
        "product_id",
        "source_file",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("field"),
                        F.col(f"_previous_{f}").cast("string").alias("previous_value"),
                        F.col(f).cast("string").alias("value"),
                        (~F.col(f"_previous_{f}").eqNullSafe(F.col(f))).alias("changed"),
                    )
                    for f in fields
                ]
            )
        ).alias("_c"),
    )
    return changes.where("_c.changed").select("product_id", "source_file", "_c.field", "_c.previous_value", "_c.value")


def category_name_variants(raw_products: DataFrame) -> DataFrame:
    """Category labels that differ only by case or surrounding spaces, with their record counts.

    Columns: normalized (lower-cased, trimmed), category (as typed), n_records.
    Only normalized names with more than one spelling are listed.
    """
    labels = (
        raw_products.where(F.col("category").isNotNull())
        .groupBy(F.lower(F.trim("category")).alias("normalized"), "category")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    spellings = Window.partitionBy("normalized")
    return labels.withColumn("_spellings", F.count(F.lit(1)).over(spellings)).where(
        F.col("_spellings") > 1
    ).select("normalized", "category", "n_records")


def cart_revisions(raw_carts: DataFrame) -> DataFrame:
    """Per cart: snapshots it appeared in, distinct contents delivered, first and last snapshot seen.

    A content is the buyer, the date text and the lines in feed order; a
    cart re-delivered unchanged adds a snapshot but no content.
    """
    content = F.struct("userId", "date", "products")
    return raw_carts.groupBy(F.col("id").alias("cart_id")).agg(
        F.count_distinct("source_file").alias("snapshots"),
        F.count_distinct(content).alias("contents"),
        F.min("source_file").alias("first_seen"),
        F.max("source_file").alias("last_seen"),
    )
