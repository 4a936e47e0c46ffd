"""Date helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch units accepted by ``date_from_epoch`` and their length of a day.
UNITS_PER_DAY = {"s": 86_400, "ms": 86_400_000, "us": 86_400_000_000}


def date_from_epoch(value: Column, unit: str = "s") -> Column:
    """Calendar (UTC) date of an epoch count in seconds, milliseconds or microseconds."""
    return F.date_from_unix_date(F.floor(value / UNITS_PER_DAY[unit]).cast("int"))


def month_start(value: Column) -> Column:
    """First day of the calendar month of a date or zone-free timestamp."""
    return F.trunc(value.cast("date"), "month")
