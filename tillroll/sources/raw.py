"""Scans of the raw record tables: one row per feed record, tagged with its snapshot file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import LANDED_FILES, RAW_TABLES

LAYOUTS = ("tables", "snapshots", "jsonl")


def raw_table_path(folder: str, entity: str) -> str:
    return f"{folder.rstrip('/')}/raw_{entity}.parquet"


def read_raw(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """All records of one feed (products, users or carts) with the declared record schema."""
    return spark.read.schema(RAW_TABLES[entity]).parquet(raw_table_path(folder, entity))


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landing folder's listing: file name and arrival time."""
    return spark.read.schema(LANDED_FILES).parquet(f"{folder.rstrip('/')}/landed_files.parquet")


def read_all_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three raw feeds, keyed by entity."""
    return {entity: read_raw(spark, folder, entity) for entity in RAW_TABLES}


def fingerprint(spark: SparkSession, folder: str) -> str:
    """A digest of the raw tables' files: their names, sizes and times of change. No record is read."""
    described = [f"_metadata.{name}" for name in ("file_path", "file_size", "file_modification_time")]
    files = reduce(DataFrame.union, [read_raw(spark, folder, entity).select(*described) for entity in RAW_TABLES])
    digest = F.xxhash64(*files.columns).cast("decimal(38,0)")
    n, total = files.distinct().agg(F.count("*"), F.sum(digest)).first()
    return f"{n}:{total}"


def read_feeds(spark: SparkSession, location: str, layout: str = "tables") -> dict[str, DataFrame]:
    """The three feeds from any supported layout, as raw record tables keyed by entity.

    * ``tables``: Parquet record tables ``raw_<entity>.parquet`` in `location`;
    * ``snapshots``: the feed's own files, ``<location>/<entity>/<entity>_<stamp>.json``, one JSON
      array each (only ``*.json`` names, compared case-sensitively);
    * ``jsonl``: the JSON Lines landing ``<location>/entity=<e>/source_file=<name>/``.
    """
    from tillroll.sources import landing

    if layout == "tables":
        return read_all_raw(spark, location)
    if layout == "snapshots":
        feeds = {}
        for entity in RAW_TABLES:
            files = f"{location.rstrip('/')}/{entity}"
            feeds[entity] = landing.read_array_snapshots(spark, files, entity, name_filter="*.json")
        return feeds
    if layout == "jsonl":
        return {entity: landing.read_jsonl(spark, location, entity) for entity in RAW_TABLES}
    raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
