"""Layered table storage: staging, business and ml tables as Parquet folders.

Every write of a table goes to a folder of its own. One row appended to the
table's small commit log then makes it the current one, so readers only ever see
complete tables: a write that fails or is stopped leaves the old table in force,
and readers that have opened the old folder can finish. A commit carries a note,
such as what the table was built from.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.config import warehouse_root

COMMITS = "folder string, note string"


class TableStore:
    """Tables addressed by (layer, name) under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def of(cls, spark: SparkSession) -> "TableStore":
        """The store under the session's warehouse folder."""
        return cls(spark, warehouse_root(spark))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def replace(self, df: DataFrame, layer: str, name: str, note: str = "") -> DataFrame:
        """Replace a table in full and return a scan of what was written."""
        # Nanoseconds have 19 digits until the year 2286, so that names sort by time.
        folder = f"{time.time_ns()}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path(layer, name)}/{folder}")
        commit = self.spark.range(1).select(F.lit(folder).alias("folder"), F.lit(note).alias("note"))
        commit.coalesce(1).write.mode("append").parquet(self._log(layer, name))
        return self.spark.read.parquet(f"{self.path(layer, name)}/{folder}")

    def _log(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/commits/{name}"

    def _current(self, layer: str, name: str) -> Row | None:
        try:
            return self.spark.read.schema(COMMITS).parquet(self._log(layer, name)).orderBy(F.desc("folder")).first()
        except AnalysisException:
            return None

    def read(self, layer: str, name: str) -> DataFrame:
        """The current table; raises where none has been written."""
        current = self._current(layer, name)
        if current is None:
            raise LookupError(f"no table {layer}.{name} under {self.root}")
        return self.spark.read.parquet(f"{self.path(layer, name)}/{current['folder']}")

    def exists(self, layer: str, name: str) -> bool:
        return self._current(layer, name) is not None

    def note(self, layer: str, name: str) -> str | None:
        """The note of the current table; None where there is no table."""
        current = self._current(layer, name)
        return None if current is None else current["note"]
