"""String helpers for names, file names and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A snapshot file name: entity, UTC stamp, and the .json suffix (case-sensitive).
SNAPSHOT_NAME = r"^(products|users|carts)_(\d{8})_(\d{6})\.json$"


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space; null when either part is null."""
    return F.concat(first, F.lit(" "), last)


def entity_of(file_name: Column) -> Column:
    """The text before the first underscore (the whole name when there is none)."""
    return F.substring_index(file_name, "_", 1)


def is_snapshot_name(file_name: Column) -> Column:
    """True for <entity>_<yyyyMMdd_HHmmss>.json with entity products, users or carts."""
    return F.coalesce(file_name.rlike(SNAPSHOT_NAME), F.lit(False))


def snapshot_name(entity: Column, stamp: Column) -> Column:
    """<entity>_<yyyyMMdd_HHmmss>.json for a UTC timestamp; the text order of such names is time order."""
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), stamp.cast("timestamp_ntz"))
    return F.concat(entity, F.lit("_"), F.date_format(utc, "yyyyMMdd_HHmmss"), F.lit(".json"))


def dollars(amount: Column) -> Column:
    """'$' and the amount rounded half up to cents, with thousands separators: '$1,234.50'."""
    return F.when(amount.isNotNull(), F.concat(F.lit("$"), F.format_number(F.round(amount, 2), 2)))
