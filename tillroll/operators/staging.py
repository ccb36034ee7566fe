"""Staging: typed, deduplicated tables from the raw feed records.

A record's only version is the name of the snapshot file it came from, and
nothing in the feeds means "deleted", so every staged table keeps, per key,
the record from the greatest file name across all snapshots. Deduplication is
an aggregation (`max` over an ordering struct) rather than a window: Spark
combines it map-side, so a key repeated in thousands of files, or a third of
all rows sharing one key, reaches the shuffle as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import cart_date

VERSION = "source_file"

PRODUCT_COLUMNS = (
    "product_id",
    "title",
    "price",
    "category",
    "description",
    "image_url",
    "rating",
    "rating_count",
)
USER_COLUMNS = (
    "user_id",
    "email",
    "username",
    "first_name",
    "last_name",
    "phone",
    "city",
    "street",
    "street_number",
    "zipcode",
    "geo_lat",
    "geo_long",
)
CART_COLUMNS = ("cart_id", "user_id", "cart_date", "product_id", "quantity")
LINE_COLUMNS = ("source_file", *CART_COLUMNS)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    version: str = VERSION,
    keep_version: bool = False,
) -> DataFrame:
    """One row per key: the row from the greatest `version`, then greatest by `order`, nulls lowest.

    Null keys form one group. Columns not named in `keys`, `version` or
    `order` ride along and only decide between rows equal on all of those.
    """
    rest = [c for c in df.columns if c not in (*keys, version, *order)]
    winner = F.max(F.struct(version, *order, *rest)).alias("_winner")
    kept = [*keys, *([version] if keep_version else []), *order, *rest]
    return (
        df.groupBy(*keys)
        .agg(winner)
        .select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in kept if c not in keys])
        .select(*[c for c in df.columns if c in kept])
    )


def newest_copies(records: DataFrame, version: str = VERSION) -> DataFrame:
    """Of records that are equal but for `version`, the one with the greatest; nulls lowest.

    Every snapshot repeats the records that haven't changed, and only the newest copy can
    win its key. Versions are numbered in order, one per snapshot file: copies are then
    combined by a hash table of numbers, while a greatest text would need all rows sorted.
    """
    number, name = "_number", F.col(version).alias("_name")
    numbered = records.select(name).distinct().withColumn(number, F.row_number().over(Window.orderBy("_name")))
    rest = [c for c in records.columns if c != version]
    newest = (
        records.join(F.broadcast(numbered), F.col(version).eqNullSafe(F.col("_name")))
        .groupBy(*rest)
        .agg(F.max(number).alias(number))
    )
    return newest.join(F.broadcast(numbered), number).withColumnRenamed("_name", version).select(records.columns)


# Staged column <- (path in the feed record, type). A null parent struct gives nulls.
PRODUCT_FIELDS = {
    "product_id": ("id", "bigint"),
    "title": ("title", "string"),
    "price": ("price", "double"),
    "category": ("category", "string"),
    "description": ("description", "string"),
    "image_url": ("image", "string"),
    "rating": ("rating.rate", "double"),
    "rating_count": ("rating.count", "bigint"),
}
USER_FIELDS = {
    "user_id": ("id", "bigint"),
    "email": ("email", "string"),
    "username": ("username", "string"),
    "first_name": ("name.firstname", "string"),
    "last_name": ("name.lastname", "string"),
    "phone": ("phone", "string"),
    "city": ("address.city", "string"),
    "street": ("address.street", "string"),
    "street_number": ("address.number", "bigint"),
    "zipcode": ("address.zipcode", "string"),
    "geo_lat": ("address.geolocation.lat", "string"),
    "geo_long": ("address.geolocation.long", "string"),
}


def extract_fields(df: DataFrame, fields: dict[str, tuple[str, str]], keep: Sequence[str] = ("source_file",)) -> DataFrame:
    """Nested paths pulled into typed, renamed columns, after the columns in `keep`."""
    return df.select(*keep, *[F.col(path).cast(kind).alias(name) for name, (path, kind) in fields.items()])


def flatten_items(df: DataFrame, array_column: str, keep: Sequence[str]) -> DataFrame:
    """One row per element of `array_column` (a struct's fields become columns), parent columns repeated.

    Rows whose array is null or empty give no rows.
    """
    return df.select(*keep, F.inline(array_column))


def product_rows(raw_products: DataFrame) -> DataFrame:
    """Typed product columns from raw records, still one row per record, with source_file."""
    return extract_fields(raw_products, PRODUCT_FIELDS)


def user_rows(raw_users: DataFrame) -> DataFrame:
    """Typed user columns from nested name and address, one row per record, with source_file."""
    return extract_fields(raw_users, USER_FIELDS)


def newest_carts(raw_carts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cart records without the older copies of equal ones; records that differ in `keep` are not copies."""
    return newest_copies(raw_carts.select(VERSION, "id", "userId", "date", "products", *keep))


def flatten_cart_lines(raw_carts: DataFrame) -> DataFrame:
    """One row per element of every cart's products, repeats included; empty or null carts give none."""
    parents = raw_carts.select(
        "source_file",
        F.col("id").alias("cart_id"),
        F.col("userId").alias("user_id"),
        cart_date(F.col("date")).alias("cart_date"),
        "products",
    )
    lines = flatten_items(parents, "products", ["source_file", "cart_id", "user_id", "cart_date"])
    return lines.select(
        "source_file",
        "cart_id",
        "user_id",
        "cart_date",
        F.col("productId").alias("product_id"),
        "quantity",
    )


def stage_product_rows(rows: DataFrame, keep_version: bool = False) -> DataFrame:
    return latest_per_key(rows, ["product_id"], list(PRODUCT_COLUMNS[1:]), keep_version=keep_version)


def stage_user_rows(rows: DataFrame, keep_version: bool = False) -> DataFrame:
    return latest_per_key(rows, ["user_id"], list(USER_COLUMNS[1:]), keep_version=keep_version)


def stage_cart_lines(lines: DataFrame, keep_version: bool = False) -> DataFrame:
    staged = latest_per_key(
        lines, ["cart_id", "product_id"], ["user_id", "cart_date", "quantity"], keep_version=keep_version
    )
    return staged.select(*CART_COLUMNS, *(["source_file"] if keep_version else []))


def stg_products(raw_products: DataFrame) -> DataFrame:
    """stg_products: each product's latest record across all snapshot files."""
    return stage_product_rows(product_rows(raw_products)).select(*PRODUCT_COLUMNS)


def stg_users(raw_users: DataFrame) -> DataFrame:
    """stg_users: each user's latest record across all snapshot files."""
    return stage_user_rows(user_rows(raw_users)).select(*USER_COLUMNS)


def stg_carts(raw_carts: DataFrame) -> DataFrame:
    """stg_carts: the latest version of each (cart, product) line across all snapshot files.

    Lines are deduplicated after flattening, so a line removed from a newer
    snapshot survives with its old user and date, and a product listed twice
    keeps the larger quantity; quantities are never added.
    """
    return stage_cart_lines(flatten_cart_lines(newest_carts(raw_carts)))
