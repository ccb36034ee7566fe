"""Stored tables survive failed writes, and say when they are outdated."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tillroll.plans import tables
from tillroll.sources.tables import TableStore


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def commits(spark, store, name="order_items"):
    return spark.read.parquet(f"{store.root}/business/commits/{name}").count()


def test_failed_write_leaves_the_old_table(spark, fresh_root):
    store = TableStore(spark, fresh_root)
    with pytest.raises(LookupError):
        store.read("business", "t")
    old = store.replace(spark.range(3), "business", "t", "first")
    broken = spark.range(3).select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.replace(broken, "business", "t", "second")
    assert (store.read("business", "t").count(), store.note("business", "t")) == (3, "first")
    store.replace(store.read("business", "t").where("id > 0"), "business", "t", "third")  # built from itself
    assert (store.read("business", "t").count(), store.note("business", "t"), old.count()) == (2, "third", 3)
