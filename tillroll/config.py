"""Where the engine keeps what it writes, read from the session's own settings.

Tables go under `spark.tillroll.warehouse` when set, else under the session's
`spark.sql.warehouse.dir`; streaming checkpoints and lineage cuts go under
`spark.checkpoint.dir` when set, else under the warehouse. On a cluster both
name shared storage, so nothing here ever points at a machine-local folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_KEY = "spark.tillroll.warehouse"
CHECKPOINT_KEY = "spark.checkpoint.dir"


def _setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the layered tables."""
    root = _setting(spark, WAREHOUSE_KEY) or _setting(spark, "spark.sql.warehouse.dir")
    if not root:
        raise RuntimeError(f"set {WAREHOUSE_KEY} or spark.sql.warehouse.dir to a shared folder")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Root folder for streaming checkpoints and other recovery state."""
    root = _setting(spark, CHECKPOINT_KEY)
    return root.rstrip("/") if root else f"{warehouse_root(spark)}/_checkpoints"
