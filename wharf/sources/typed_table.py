"""Parquet tables with a declared schema: create, append, truncate, read.

Appends align incoming columns to the declared ones by position (as an
``INSERT ... SELECT``) or by name, cast to the declared types.  Columns that an
append by name leaves out get their declared default, or NULL; truncation
keeps the schema by writing an empty frame of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TypedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 defaults: dict[str, Callable[[], Column]] | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.defaults = defaults or {}

    def create(self) -> "TypedTable":
        self.spark.createDataFrame([], self.schema).write.mode("errorifexists").parquet(self.path)
        return self

    def aligned(self, df: DataFrame, by_name: bool = False) -> DataFrame:
        """``df`` with the table's columns and types, as an append stores it."""
        if by_name:
            source = lambda name: F.col(name) if name in df.columns else self.defaults.get(name, lambda: F.lit(None))()
            cols = [source(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        else:
            if len(df.columns) != len(self.schema.fields):
                raise ValueError(f"{len(df.columns)} columns for a {len(self.schema.fields)}-column table")
            cols = [F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, self.schema.fields)]
        return df.select(*cols)

    def append(self, df: DataFrame, by_name: bool = False) -> None:
        self.aligned(df, by_name).write.mode("append").parquet(self.path)

    def replace(self, df: DataFrame, by_name: bool = False) -> None:
        """Replace the whole content (the source must not read this table)."""
        self.aligned(df, by_name).write.mode("overwrite").parquet(self.path)

    def truncate(self) -> None:
        self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)
