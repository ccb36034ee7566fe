"""Dates and times that never depend on the session time zone.

Snapshot stamps are UTC by definition, and load times are instants; every
conversion here goes through epoch arithmetic or plain date parsing, so a job
gives the same days and hours whatever `spark.sql.session.timeZone` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

_STAMP = r"_(\d{8})_(\d{6})\."


def cart_date(text: Column) -> Column:
    """The calendar date written in the first ten characters (yyyy-mm-dd); time and offset are ignored."""
    return F.substring(text, 1, 10).cast("date")


def stamp_day(file_name: Column) -> Column:
    """UTC date of a snapshot file's <yyyyMMdd_HHmmss> stamp; null when the name carries none or no real date."""
    digits = F.regexp_extract(file_name, _STAMP, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def stamp_time(file_name: Column) -> Column:
    """The snapshot stamp as a UTC instant (TIMESTAMP); null when the name carries none."""
    clock = F.regexp_extract(file_name, _STAMP, 2)
    seconds = (
        F.unix_date(stamp_day(file_name)).cast("long") * 86_400
        + F.substring(clock, 1, 2).cast("long") * 3_600
        + F.substring(clock, 3, 2).cast("long") * 60
        + F.substring(clock, 5, 2).cast("long")
    )
    return F.when(clock != "", F.timestamp_seconds(seconds))


def utc_day(instant: Column) -> Column:
    """UTC calendar date of a TIMESTAMP value."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_end_micros(day: Column) -> Column:
    """Epoch microseconds of the UTC midnight that ends `day`."""
    return (F.unix_date(day).cast("long") + 1) * MICROS_PER_DAY


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, as a double; both are TIMESTAMP instants."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))
