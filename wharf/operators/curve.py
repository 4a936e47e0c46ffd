"""Layout for filters on several columns: files along a space-filling curve.

Each column's values are cut into intervals that hold about equally many rows, and the
bits of the interval numbers are interleaved into one sort key.  Neighbours on this
Z-order curve are near each other in every column, so a file of them spans a short range
of each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.session import materialize

#: Values that the limits between intervals are taken from.  They shape the files, not the rows.
SAMPLE_VALUES = 20_000


def interval_limits(df: DataFrame, column: str, intervals: int) -> list:
    """The first value of each interval but the first, from a sample of bounded size."""
    share = min(1.0, SAMPLE_VALUES / max(1, df.count()))
    values = sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).sample(share, seed=7).collect())
    return [values[i * len(values) // intervals] for i in range(1, intervals)] if values else []


def interval_number(value: Column, limits: Sequence, first: int = 0) -> Column:
    """Which interval holds ``value``: a binary search written as nested conditions."""
    if not limits:
        return F.lit(first)
    half = len(limits) // 2
    return (F.when(value < F.lit(limits[half]), interval_number(value, limits[:half], first))
            .otherwise(interval_number(value, limits[half + 1:], first + half + 1)))


def interleaved(numbers: Sequence[Column], bits: int) -> Column:
    """One number from the bits of several, the highest bits first."""
    key = F.lit(0).cast("bigint")
    for bit in reversed(range(bits)):
        for number in numbers:
            key = F.shiftleft(key, 1).bitwiseOR(F.shiftright(number, bit).bitwiseAND(F.lit(1)).cast("bigint"))
    return key


def curve_rewrite(df: DataFrame, columns: Sequence[str], target: str, least_files: int) -> str:
    """Write ``df`` to ``target`` along the curve over ``columns``; return the path.

    Each file is one stretch of the curve, within one interval of every column.  There
    are ``2 ** bits`` intervals per column, with as many bits as ``least_files`` takes.
    """
    bits = 1
    while 1 << bits * len(columns) < least_files:
        bits += 1
    numbers = [interval_number(F.col(c), interval_limits(df, c, 1 << bits)) for c in columns]
    (df.repartitionById(1 << bits * len(columns), interleaved(numbers, bits).cast("int"))
     .sortWithinPartitions(*columns).write.parquet(target))
    return target


def read_share(table: DataFrame, column: str) -> DataFrame:
    """How much of a stored table a filter on one value of ``column`` reads.

    A file is read if the value lies between its smallest and largest.  ``read_share``
    is the share of files read, averaged over a filter for every row's value.  For each
    value, files that start up to it less those that end before it are counted, so files
    and values are never paired.
    """
    rows = table.select(F.col(column).alias("value"), F.col("_metadata.file_path").alias("file"))
    values = rows.where("value is not null").groupBy("value").agg(F.count("*").alias("n"))
    spans = materialize(rows.groupBy("file").agg(F.min("value").alias("low"), F.max("value").alias("high")), "file-spans")
    # At one value, files open before it is looked up, and close after.
    events = (values.select("value", F.lit(1).alias("step"), F.lit(0).alias("change"), "n")
              .union(spans.where("low is not null").select("low", F.lit(0), F.lit(1), F.lit(0)))
              .union(spans.where("high is not null").select("high", F.lit(2), F.lit(-1), F.lit(0))))
    ranged = materialize(events.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "file-events")
    offsets = ranged.groupBy("range").agg(F.sum("change").alias("m")).withColumn(
        "offset", F.coalesce(F.sum("m").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("m")
    within = Window.partitionBy("range").orderBy("value", "step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_files = ranged.withColumn("open", F.sum("change").over(within)).join(offsets, "range")
    reads = open_files.where("step = 1").agg(F.sum((F.col("open") + F.col("offset")) * F.col("n")).alias("reads"), F.sum("n").alias("filters"))
    rows, files = table.agg(F.count("*")).scalar(), spans.agg(F.count("*")).scalar()
    return (reads.select(F.lit(column).alias("column_name"), rows.alias("n_rows"), files.alias("n_files"), "reads", "filters")
            .select("column_name", "n_rows", "n_files", (F.col("reads") / (F.col("filters") * F.col("n_files"))).alias("read_share")))
