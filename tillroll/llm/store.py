"""Intermediate tables in the session's shared checkpoint folder.

Writing a table and reading it back cuts lineage, so a lost executor costs one
stage and not the whole job, and every later use reads the rows from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared checkpoint folder that nothing has used yet."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """The same rows, written once as Parquet (with these writer options) and read back from there."""
    path = new_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
