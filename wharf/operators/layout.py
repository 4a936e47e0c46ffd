"""Physical layout: clustered rewrites and clustering-quality measurement.

``cluster_rewrite`` range-partitions a table on its clustering column and
sorts within each partition before writing to a *new* location, so every
written file holds a narrow, barely overlapping key range and Parquet
min/max statistics let range filters skip whole files and row groups.

Clustering depth is measured over storage pieces (files, or fixed runs of
rows inside a file): for each key, how many pieces' [min, max] ranges cover
it.  Depth 1 is perfect clustering.  The sweep sums +1/-1 range edges per
distinct key and takes a running sum in key order, so it never pairs pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Rows per written file of a clustered rewrite when no piece count is given.
ROWS_PER_PIECE = 2_000_000


def cluster_rewrite(df: DataFrame, column: str, target: str, pieces: int | None = None,
                    rows_per_piece: int = ROWS_PER_PIECE, within: Sequence[str] = ()) -> str:
    """Write ``df`` clustered by ``column`` to ``target``; return the path.

    Without ``pieces``, the file count follows the row count (one file per
    ``rows_per_piece`` rows, at least one per core), so files stay a
    steady size at any scale; counting a Parquet table reads only footers.
    Columns ``within`` order the rows of one value, so that a frequent value can
    spread over several files.
    """
    others = [F.col(c) for c in within]
    spark = df.sparkSession
    if pieces is None:
        rows = df.count()
        pieces = max(spark.sparkContext.defaultParallelism, -(-rows // rows_per_piece))
    n = pieces
    (df.repartitionByRange(n, F.col(column), *others)
       .sortWithinPartitions(column, *others)
       .write.parquet(target))
    return target


def piece_ranges(spark: SparkSession, path: str, column: str, rows_per_piece: int) -> DataFrame:
    """[min, max] of ``column`` per storage piece of the Parquet table at ``path``."""
    t = spark.read.parquet(path)
    return (t.select(F.col("_metadata.file_path").alias("file"),
                     F.floor(F.col("_metadata.row_index") / rows_per_piece).alias("chunk"),
                     F.col(column).alias("key"))
            .groupBy("file", "chunk")
            .agg(F.min("key").alias("lo"), F.max("key").alias("hi"), F.count(F.lit(1)).alias("n")))


def clustering_depth(pieces: DataFrame) -> DataFrame:
    """Average and maximum depth over the keys at which some piece starts or ends.

    Depth changes only at piece edges, so evaluating it at every edge key
    gives the exact maximum; the average is over those edge keys, weighted
    equally.  The running sum sees one row per distinct edge key, at most two
    per piece, so its single ordered pass is bounded by the piece count.
    """
    edges = (pieces.select(F.col("lo").alias("key"), F.lit(1).alias("d"))
             .unionByName(pieces.select(F.col("hi").alias("key"), F.lit(-1).alias("d"))))
    per_key = edges.groupBy("key").agg(F.sum(F.when(F.col("d") > 0, 1).otherwise(0)).alias("opens"),
                                       F.sum(F.when(F.col("d") < 0, 1).otherwise(0)).alias("closes"))
    w = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Pieces open at a key before those closing there are removed (ranges are inclusive).
    depth = per_key.withColumn("open_before", F.sum(F.col("opens") - F.col("closes")).over(w)
                               - (F.col("opens") - F.col("closes")))
    depth = depth.withColumn("depth", F.col("open_before") + F.col("opens"))
    return depth.agg(F.avg("depth").alias("avg_depth"), F.max("depth").cast("bigint").alias("max_depth"))


def pieces_overlapping(pieces: DataFrame, lo, hi) -> DataFrame:
    """Count of pieces whose range meets [lo, hi]: what a range scan must read."""
    return pieces.where((F.col("hi") >= F.lit(lo)) & (F.col("lo") <= F.lit(hi))) \
        .agg(F.count(F.lit(1)).alias("pieces_read"))
