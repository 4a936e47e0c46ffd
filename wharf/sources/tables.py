"""Access to the Parquet tables of a dataset folder (one ``<name>.parquet`` each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a whole table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
