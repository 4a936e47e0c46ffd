"""Strict text-to-type conversions for loads that reject bad values.

Each returns NULL for NULL input and NULL for text that does not convert;
``rejects`` then tells a bad value (non-NULL text, NULL result) from an absent
one.  Shapes are checked by pattern before the cast, so Spark's lenient casts
(leading spaces, date-only timestamps, ``1e3`` integers) never let a value
through that the declared format forbids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes: signed integers, decimal numbers, and timestamps as
# 'YYYY-MM-DD HH:MM:SS[.fff]' or with 'T' in place of the space.
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?\z"


def to_bigint(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def to_timestamp_ntz(text: Column) -> Column:
    return F.when(text.rlike(TIMESTAMP_PATTERN),
                  F.replace(text, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz"))


CONVERTERS = {"bigint": to_bigint, "double": to_double, "timestamp_ntz": to_timestamp_ntz,
              "string": lambda t: t}


def convert(text: Column, type_name: str) -> Column:
    return CONVERTERS[type_name](text)


def rejects(text: Column, converted: Column) -> Column:
    """True when a present value failed to convert."""
    return text.isNotNull() & converted.isNull()
