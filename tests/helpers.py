"""Small builders for hand-made test rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import RAW_TABLES


def raw(spark: SparkSession, entity: str, rows: list[tuple]) -> DataFrame:
    """A raw feed table from tuples in the declared raw schema (source_file first)."""
    return spark.createDataFrame(rows, RAW_TABLES[entity])


def product(source_file, pid, title="p", price=1.0, category="c", description=None, image=None, rating=None):
    return (source_file, pid, title, price, category, description, image, rating)


def user(source_file, uid, first="Ann", last="Lee", city="Oslo", email=None):
    address = None if city is None else (city, "Main St", 1, "0010", ("59.9", "10.7"))
    return (source_file, uid, email, None, (first, last), None, address)


def cart(source_file, cid, uid, date, lines):
    return (source_file, cid, uid, date, None if lines is None else [(p, q) for p, q in lines])
