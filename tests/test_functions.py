"""Column functions: money rounding, snapshot names and stamps, UTC days, display formats."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions import (
    cart_date,
    dollars,
    entity_of,
    full_name,
    is_snapshot_name,
    rounded_ratio,
    snapshot_name,
    stamp_day,
    stamp_time,
    utc_day,
)


def one(spark, column, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(column).collect()]


@pytest.mark.parametrize(
    "amount, count, expected",
    [
        ("1.005", 1, 1.01),
        ("1.004999", 1, 1.0),
        ("-0.005", 1, -0.01),
        ("1.01", 2, 0.51),
        ("2.01", 2, 1.01),
        ("1.00", 3, 0.33),
        ("2.00", 3, 0.67),
        ("12345678901234567.89", 7, 1763668414462081.13),
        ("5", 0, None),
    ],
)
def test_rounded_ratio_is_exact_half_away_from_zero(spark, amount, count, expected):
    got = one(spark, rounded_ratio(F.col("a"), F.col("n")), [(Decimal(amount), count)], "a decimal(37,8), n long")
    assert got == [expected]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_stamps_and_days_ignore_the_session_time_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("carts_20240302_233000.json",)], "f string")
        row = df.select(
            stamp_day(F.col("f")).alias("day"),
            F.unix_seconds(stamp_time(F.col("f"))).alias("epoch"),
            utc_day(stamp_time(F.col("f"))).alias("utc"),
            snapshot_name(F.lit("carts"), stamp_time(F.col("f"))).alias("name"),
        ).first()
        assert row.day == dt.date(2024, 3, 2) == row.utc
        assert row.epoch == int(dt.datetime(2024, 3, 2, 23, 30, tzinfo=dt.timezone.utc).timestamp())
        assert row.name == "carts_20240302_233000.json"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_cart_date_takes_the_written_date(spark):
    got = one(
        spark,
        cart_date(F.col("d")),
        [("2020-03-02T23:30:00.000-05:00",), ("2024-01-01",), ("2024-01-01T00:00:00.000Z",), (None,)],
        "d string",
    )
    assert got == [dt.date(2020, 3, 2), dt.date(2024, 1, 1), dt.date(2024, 1, 1), None]


def test_names(spark):
    names = ["products_20240101_020719.json", "Users_20240203_085416.json", "carts-20240218.json",
             "products_20240313_020332.JSON", "orders_export_20240301_000000.json", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [(r.e, r.s) for r in df.select(entity_of(F.col("n")).alias("e"), is_snapshot_name(F.col("n")).alias("s")).collect()]
    assert got == [("products", True), ("Users", False), ("carts-20240218.json", False), ("products", False),
                   ("orders", False), (None, False)]
    assert one(spark, full_name(F.col("a"), F.col("b")), [("Ann", "Lee"), ("Bo", None)], "a string, b string") == ["Ann Lee", None]


def test_dollars(spark):
    got = one(spark, dollars(F.col("x")), [(1234.5,), (0.05,), (1234567.891,), (None,)], "x double")
    assert got == ["$1,234.50", "$0.05", "$1,234,567.89", None]
