"""Declared schemas of the raw feeds and of every table the engine builds.

Raw records are read with these schemas and never inferred, so a renamed or
retyped field shows up as nulls in staging instead of silently changing the
downstream column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENTITIES = ("products", "users", "carts")

PRODUCT_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField(
            "rating",
            T.StructType([T.StructField("rate", T.DoubleType()), T.StructField("count", T.LongType())]),
        ),
    ]
)

USER_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField(
            "name",
            T.StructType([T.StructField("firstname", T.StringType()), T.StructField("lastname", T.StringType())]),
        ),
        T.StructField("phone", T.StringType()),
        T.StructField(
            "address",
            T.StructType(
                [
                    T.StructField("city", T.StringType()),
                    T.StructField("street", T.StringType()),
                    T.StructField("number", T.LongType()),
                    T.StructField("zipcode", T.StringType()),
                    T.StructField(
                        "geolocation",
                        T.StructType([T.StructField("lat", T.StringType()), T.StructField("long", T.StringType())]),
                    ),
                ]
            ),
        ),
    ]
)

CART_LINE = T.StructType([T.StructField("productId", T.LongType()), T.StructField("quantity", T.LongType())])

CART_RECORD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("products", T.ArrayType(CART_LINE)),
    ]
)

RECORDS = {"products": PRODUCT_RECORD, "users": USER_RECORD, "carts": CART_RECORD}

SOURCE_FILE = T.StructField("source_file", T.StringType(), nullable=False)


def tagged(record: T.StructType) -> T.StructType:
    """A record schema with the snapshot file name in front, as the raw tables store it."""
    return T.StructType([SOURCE_FILE, *record.fields])


RAW_TABLES = {entity: tagged(schema) for entity, schema in RECORDS.items()}

LANDED_FILES = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType())]
)

STG_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rating_count", T.LongType()),
    ]
)

STG_USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("street_number", T.LongType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("geo_lat", T.StringType()),
        T.StructField("geo_long", T.StringType()),
    ]
)

STG_CARTS = T.StructType(
    [
        T.StructField("cart_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("cart_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("cart_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("cart_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

USER_FEATURES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_items_purchased", T.LongType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("avg_item_spend", T.DoubleType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("favorite_category", T.StringType()),
        T.StructField("unique_categories_bought", T.LongType()),
        T.StructField("city", T.StringType()),
    ]
)

PREDICTION = T.StructType(
    [
        T.StructField("class", T.StringType()),
        T.StructField("probability", T.MapType(T.StringType(), T.DoubleType())),
    ]
)

PARSED_PREDICTIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("actual_category", T.StringType()),
        T.StructField("predicted_category", T.StringType()),
        T.StructField("prediction_confidence", T.DoubleType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("total_orders", T.LongType()),
    ]
)

CHECK_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
