"""Repeatable pseudo-random columns for generated tables.

Every value derives from a hash of (seed, column name, row id), with row ids
from ``spark.range``; so output is the same for any partition count and any
re-run of a lost task, unlike seeded ``rand()`` whose stream depends on the
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters drawn by ``random_string``: letters of both cases and digits.
ALPHANUMERIC = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def random_value(seed: int, name: str, row_id: Column, salt: int = 0) -> Column:
    """A non-negative 63-bit pseudo-random long per row."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(name), F.lit(salt), row_id), F.lit(9223372036854775807))


def uniform_int(lo: int, hi: int, gen: Column) -> Column:
    """An integer in [lo, hi], both ends included."""
    return F.lit(lo) + F.pmod(gen, F.lit(hi - lo + 1))


def random_string(n: int, seed: int, name: str, row_id: Column) -> Column:
    """``n`` characters drawn from ``ALPHANUMERIC``."""
    chars = [F.substring(F.lit(ALPHANUMERIC), (F.pmod(random_value(seed, name, row_id, k),
                                                      F.lit(len(ALPHANUMERIC))) + 1).cast("int"), F.lit(1))
             for k in range(n)]
    return F.concat(*chars)


def uuid_string(seed: int, name: str, row_id: Column) -> Column:
    """A version-4-layout UUID text from the md5 of (seed, name, row id)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(name), row_id.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1),
                                F.substring(h, 18, 3)),
                       F.substring(h, 21, 12))
