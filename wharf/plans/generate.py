"""Generated transaction tables of any size, for load and clustering tests.

Rows come from ``spark.range(n)`` split over the cluster; each column is a
repeatable function of the row id, so the table is identical whatever the
partitioning and however often a task reruns.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.synthetic import random_string, random_value, uniform_int, uuid_string
from wharf.session import new_work_dir
from wharf.sources.tables import read_table
from wharf.sources.typed_table import TypedTable

# Generated dates lie 1 to DAYS_BACK days before END_DATE.
END_DATE = dt.date(2020, 10, 15)
DAYS_BACK = 500
# Rows of a generated table, and the columns whose distribution is checked.
GENERATED_ROWS = 10_000_000
CHECKED_COLUMNS = ("txn_date", "quantity", "price", "country_cd")


def generate_transactions(spark: SparkSession, n_rows: int, seed: int = 42,
                          partitions: int | None = None) -> DataFrame:
    ids = spark.range(0, n_rows, numPartitions=partitions) if partitions else spark.range(n_rows)
    rid = F.col("id")
    offset = uniform_int(1, DAYS_BACK, random_value(seed, "txn_date", rid))
    return ids.select(
        uuid_string(seed, "txn_id", rid).alias("txn_id"),
        F.date_sub(F.lit(END_DATE), offset.cast("int")).alias("txn_date"),
        uuid_string(seed, "customer_id", rid).alias("customer_id"),
        uniform_int(1, 10, random_value(seed, "quantity", rid)).cast("decimal(20,0)").alias("quantity"),
        uniform_int(1, 200, random_value(seed, "price", rid)).cast("decimal(30,2)").alias("price"),
        random_string(2, seed, "country_cd", rid).alias("country_cd"))


def value_counts(generated: DataFrame, existing: DataFrame) -> DataFrame:
    """Per checked column and distinct value (as text): rows in both tables that hold it."""
    parts = []
    for name in CHECKED_COLUMNS:
        for table, ours, theirs in ((generated, F.col("count"), F.lit(0)), (existing, F.lit(0), F.col("count"))):
            parts.append(table.groupBy(name).count().select(
                F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"),
                ours.cast("bigint").alias("n_generated"), theirs.cast("bigint").alias("n_existing")))
    return (reduce(DataFrame.unionByName, parts).groupBy("column_name", "value")
            .agg(F.sum("n_generated").alias("n_generated"), F.sum("n_existing").alias("n_existing")))


def generated_distribution(spark: SparkSession, root: str, n_rows: int = GENERATED_ROWS) -> DataFrame:
    """Fill a new transactions table and compare its columns with the existing transactions."""
    existing = read_table(spark, root, "txn_records")
    table = TypedTable(spark, new_work_dir(spark, "generated-txns"), existing.schema)
    table.append(generate_transactions(spark, n_rows), by_name=True)
    repeated = table.read().groupBy("txn_id").count().where(F.col("count") > 1)
    if not repeated.isEmpty():
        raise ValueError(f"generated txn_id {repeated.first()[0]} repeats")
    return value_counts(table.read(), existing)
