"""Make incoming text rows meet a declared table schema.

A declared column has a type, an optional maximum text length (``varchar(n)``)
and a NOT NULL flag.  Each row is converted with strict text conversions; a
row whose present value does not convert, whose text is too long, or whose
NOT NULL column is empty is flagged ``rejected`` with the first reason, so a
load can append the good rows and quarantine the rest in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.convert import convert

_SPARK_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
                "timestamp_ntz": T.TimestampNTZType()}


@dataclass(frozen=True)
class Column:
    name: str
    type_name: str
    max_length: int | None = None
    not_null: bool = False


def schema_of(columns: list[Column]) -> T.StructType:
    return T.StructType([T.StructField(c.name, _SPARK_TYPES[c.type_name], not c.not_null) for c in columns])


def conform_text(df: DataFrame, columns: list[Column], keep: tuple[str, ...] = ()) -> DataFrame:
    """Text columns (same names) -> declared types plus ``rejected`` and ``reason``.

    The original texts stay available as ``raw_<name>`` for quarantine rows.
    """
    typed = df.select(*keep, *[F.col(c.name).alias(f"_t_{c.name}") for c in columns],
                      *[convert(F.col(c.name), c.type_name).alias(c.name) for c in columns])
    reasons = []
    for c in columns:
        text, value = F.col(f"_t_{c.name}"), F.col(c.name)
        reasons.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"{c.name}: not a {c.type_name}")))
        if c.max_length is not None:
            reasons.append(F.when(F.length(text) > c.max_length, F.lit(f"{c.name}: longer than {c.max_length}")))
        if c.not_null:
            reasons.append(F.when(value.isNull(), F.lit(f"{c.name}: NULL in NOT NULL column")))
    reason = F.coalesce(*reasons)
    return typed.select(*keep, *[c.name for c in columns], reason.alias("reason"),
                        *[F.col(f"_t_{c.name}").alias(f"raw_{c.name}") for c in columns]) \
        .withColumn("rejected", F.col("reason").isNotNull())
