"""Generated transaction tables: date-range reads, monthly totals, clustering.

The range report reads the 31 days up to a reference date.  The clustered
rewrite puts rows in ``txn_date`` order across files so that range reads
touch only the files covering the range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.curve import curve_rewrite, read_share
from wharf.operators.layout import (ROWS_PER_PIECE, cluster_rewrite, clustering_depth, piece_ranges,
                                    pieces_overlapping)
from wharf.session import new_work_dir
from wharf.sources.tables import read_table, table_path

# Reference date and look-back of the date-range report.
RANGE_END = dt.date(2020, 10, 15)
RANGE_DAYS = 31
TXN_COLUMNS = ("txn_id", "txn_date", "customer_id", "quantity", "price", "country_cd")
# Run of rows measured as one storage piece.
PIECE_ROWS = 1024


def date_range(df: DataFrame, end: dt.date = RANGE_END, days: int = RANGE_DAYS) -> DataFrame:
    """Rows with ``txn_date`` between ``end - days`` and ``end``, both included.

    The bounds are literals on the raw column, so both reach the Parquet scan
    as pushed filters and prune row groups by their statistics.
    """
    lo = end - dt.timedelta(days=days)
    return df.where(F.col("txn_date").between(F.lit(lo), F.lit(end))).select(*TXN_COLUMNS)


def transactions_date_range(spark: SparkSession, root: str) -> DataFrame:
    return date_range(read_table(spark, root, "txn_records"))


def txn_monthly_amounts(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "txn_records")
    return (t.groupBy(F.trunc("txn_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_txns"),
                 F.sum("quantity").alias("total_quantity"),
                 F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,2)").alias("total_amount")))


class ClusteredTable:
    """A table readers reach through ``current``; a rewrite switches it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.current = path

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current)

    def recluster(self, column: str, target: str, pieces: int | None = None,
                  within: tuple[str, ...] = ()) -> str:
        cluster_rewrite(self.read(), column, target, pieces, within=within)
        self.current = target
        return target


def cluster_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite transactions clustered by date to a new location and read it."""
    table = ClusteredTable(spark, table_path(root, "txn_records"))
    table.recluster("txn_date", new_work_dir(spark, "txn-clustered"), within=("txn_id",))
    return table.read().select(*TXN_COLUMNS)


def txn_clustering_depth(spark: SparkSession, root: str) -> DataFrame:
    """Clustering depth on txn_date and range-read pieces, before and after rewrite."""
    src = table_path(root, "txn_records")
    dst = cluster_rewrite(read_table(spark, root, "txn_records"), "txn_date",
                          new_work_dir(spark, "txn-clustered"), within=("txn_id",))
    lo, hi = RANGE_END - dt.timedelta(days=RANGE_DAYS), RANGE_END
    out = None
    for label, path in (("before", src), ("after", dst)):
        pieces = piece_ranges(spark, path, "txn_date", PIECE_ROWS)
        row = (clustering_depth(pieces)
               .join(pieces.agg(F.count(F.lit(1)).alias("pieces"),
                                F.sum("n").alias("rows")), how="left")
               .join(pieces_overlapping(pieces, lo, hi), how="left")
               .select(F.lit(label).alias("layout"), "pieces", "rows", "avg_depth", "max_depth",
                       "pieces_read"))
        out = row if out is None else out.unionByName(row)
    return out


def cluster_by_date_and_customer(spark: SparkSession, root: str, least_files: int = 64) -> DataFrame:
    """Rewrite transactions so that filters on date and on customer each read few files.

    Returns, for each of the two columns, the share of files that a filter reads.
    """
    txns = read_table(spark, root, "txn_records")
    files = max(least_files, -(-txns.count() // ROWS_PER_PIECE))
    stored = spark.read.parquet(curve_rewrite(txns, ["txn_date", "customer_id"], new_work_dir(spark, "txn-curve"), files))
    return read_share(stored, "txn_date").unionByName(read_share(stored, "customer_id"))


# Reference SQL (DuckDB) for the transaction reports.
TRANSACTIONS_DATE_RANGE_SQL = """
SELECT txn_id, txn_date, customer_id, quantity, price, country_cd FROM txn_records
WHERE txn_date BETWEEN DATE '2020-09-14' AND DATE '2020-10-15'
"""

TXN_MONTHLY_AMOUNTS_SQL = """
SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, COUNT(*) AS n_txns,
       CAST(SUM(quantity) AS DECIMAL(30,0)) AS total_quantity,
       CAST(SUM(quantity * price) AS DECIMAL(38,2)) AS total_amount
FROM txn_records GROUP BY 1
"""

CLUSTER_TRANSACTIONS_SQL = """
SELECT txn_id, txn_date, customer_id, quantity, price, country_cd FROM txn_records
"""
