"""Masking expressions: constant text masks and repeatable hash masks.

A hash mask maps equal values to equal outputs, keeps NULL as NULL and reduces
the hash so it fits the masked column's type.  The hash input is the value's
canonical text plus an optional salt, so ``-0.0`` and ``0.0`` agree, and with
a secret salt a balance cannot be recovered by hashing guesses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The text shown in place of a masked string value.
MASKED_TEXT = "*******"


def text_mask(value: str = MASKED_TEXT):
    """Mask that replaces every value, NULL included, with a fixed text."""
    def apply(col: Column, dtype: T.DataType) -> Column:
        return F.lit(value).cast(dtype)
    return apply


def stable_hash(col: Column, salt: str = "") -> Column:
    """A non-negative 63-bit hash of the value's canonical text.

    Zero of either sign hashes as ``0``; any other value hashes its own text,
    which for floating point is the shortest text that reads back exactly, so
    equal values always agree and no value can overflow a cast.
    """
    canonical = F.when(col == 0, F.lit("0")).otherwise(col.cast("string"))
    digest = F.md5(F.concat(F.lit(salt), canonical))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def fit_to_type(h: Column, dtype: T.DataType) -> Column:
    """Reduce a non-negative long hash so it is a valid value of ``dtype``."""
    if isinstance(dtype, T.DecimalType):
        digits = dtype.precision - dtype.scale
        if digits <= 0:
            return F.lit(0).cast(dtype)
        bound = 10 ** min(digits, 18)
        return F.pmod(h, F.lit(bound)).cast(dtype)
    if isinstance(dtype, T.ByteType):
        return F.pmod(h, F.lit(128)).cast(dtype)
    if isinstance(dtype, T.ShortType):
        return F.pmod(h, F.lit(32768)).cast(dtype)
    if isinstance(dtype, T.IntegerType):
        return F.pmod(h, F.lit(2147483648)).cast(dtype)
    if isinstance(dtype, (T.LongType, T.FloatType, T.DoubleType)):
        return h.cast(dtype)
    if isinstance(dtype, T.StringType):
        return h.cast("string")
    raise TypeError(f"no hash mask for type {dtype.simpleString()}")


def hash_mask(salt: str = ""):
    """Mask that shows a repeatable hash of the value; NULL stays NULL."""
    def apply(col: Column, dtype: T.DataType) -> Column:
        return F.when(col.isNull(), F.lit(None).cast(dtype)).otherwise(
            fit_to_type(stable_hash(col, salt), dtype))
    return apply
