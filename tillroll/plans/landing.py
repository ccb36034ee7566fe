"""Landing jobs: re-land raw records as parallel-scannable JSON Lines, and load one day of carts."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import staging
from tillroll.plans import sql
from tillroll.sources import landing
from tillroll.sources.raw import read_all_raw, read_raw
from tillroll.sources.tables import TableStore

DEFAULT_DAY = "2024-03-15"


def jsonl_root(store: TableStore) -> str:
    return f"{store.root}/landing/jsonl"


def day_root(store: TableStore, entity: str, source: str) -> str:
    """Where an entity's records of one source folder land; each source has its own days."""
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{store.root}/landing/by_day/{key}/{entity}"


def land_jsonl_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Re-land all raw records under entity=/source_file= and count what each written partition holds."""
    records = read_all_raw(spark, folder)
    root = jsonl_root(TableStore.of(spark))
    landing.land_jsonl(records, root)
    written = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(e).alias("entity"), "source_file").distinct() for e, df in records.items()],
    )
    return landing.landed_counts(spark, root).join(written, ["entity", "source_file"], "left_semi")


def load_day_partition(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Land raw carts under dt= day folders, then read only `day`'s folder as cart lines."""
    root = day_root(TableStore.of(spark), "carts", folder)
    landing.land_by_day(read_raw(spark, folder, "carts"), "carts", root)
    return staging.flatten_cart_lines(landing.read_day(spark, root, "carts", day))


LAND_JSONL_SNAPSHOTS_SQL = """
SELECT 'products' AS entity, source_file, count(*) AS records FROM raw_products GROUP BY source_file
UNION ALL SELECT 'users', source_file, count(*) FROM raw_users GROUP BY source_file
UNION ALL SELECT 'carts', source_file, count(*) FROM raw_carts GROUP BY source_file"""

LOAD_DAY_PARTITION_SQL = sql.with_ctes(
    sql.CART_LINES_CTE,
    select=f"""SELECT * FROM cart_lines
WHERE regexp_extract(source_file, '_(\\d{{8}})_\\d{{6}}\\.', 1) = strftime(DATE '{DEFAULT_DAY}', '%Y%m%d')""",
)
