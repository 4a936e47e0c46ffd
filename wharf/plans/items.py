"""Item sales records: staged Parquet queried in place, transforming loads, analytics.

Staged item files are Parquet files written from a data frame: columns
``__index_level_0__, cat_id, date, dept_id, id, item_id, state_id, store_id,
value``, with ``date`` as epoch seconds at UTC midnight.  The typed item
table renames and casts them, adds the record's 1-based row number within its
file and a load timestamp filled by the column default, and rejects text
longer than the declared ``varchar(50)``.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.dates import date_from_epoch
from wharf.operators.topk import top_k_per_group
from wharf.session import materialize, new_work_dir
from wharf.sources.stage import Stage, scanned_files
from wharf.sources.tables import read_table
from wharf.sources.typed_table import TypedTable

# Declared length of the item table's text columns.
TEXT_LENGTH = 50
TEXT_COLUMNS = ("cat_id", "dept_id", "id", "item_id", "state_id", "store_id")
ITEM_TABLE_SCHEMA = T.StructType(
    [T.StructField("row_number", T.LongType()), T.StructField("index_level", T.LongType()),
     T.StructField("cat_id", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS[1:]]
    + [T.StructField("value", T.LongType()), T.StructField("load_date", T.TimestampNTZType())])
# The date that records without one carry.
MISSING_DATE = dt.date(1970, 1, 1)
# Staged item files live under this stage prefix.
ITEM_PREFIX = "items/"
REJECTS_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                               T.StructField("row_number", T.LongType()),
                               T.StructField("reason", T.StringType())])


def epoch_seconds_to_date(seconds: Column) -> Column:
    """Calendar (UTC) date of epoch seconds, independent of the session time zone."""
    return date_from_epoch(seconds, "s")


def staged_records(stage: Stage, prefix: str = ITEM_PREFIX) -> DataFrame:
    """Every staged record with its stage file name and 1-based row number."""
    df = (stage.spark.read.option("recursiveFileLookup", "true")
          .parquet(stage.scan_path(prefix)))
    return df.select(stage.name_of(F.col("_metadata.file_path")).alias("file_name"),
                     (F.col("_metadata.row_index") + 1).alias("row_number"), "*")


def typed_items(records: DataFrame) -> DataFrame:
    """Cast staged records to the item table's columns (load_date omitted)."""
    return records.select(
        "file_name", "row_number", F.col("__index_level_0__").alias("index_level"),
        F.col("cat_id").cast("string"), epoch_seconds_to_date(F.col("date")).alias("date"),
        *[F.col(c).cast("string") for c in TEXT_COLUMNS[1:]], F.col("value").cast("bigint"))


def too_long(df: DataFrame) -> Column:
    bad = None
    for c in TEXT_COLUMNS:
        t = F.length(F.col(c)) > TEXT_LENGTH
        bad = t if bad is None else (bad | t)
    return F.coalesce(bad, F.lit(False))


def load_items(stage: Stage, table: TypedTable, rejects: TypedTable, prefix: str = ITEM_PREFIX) -> DataFrame:
    """Append staged item records to the typed table; quarantine over-long rows.

    ``load_date`` is omitted from the insert, so the column default fills it:
    one timestamp for the whole load, taken on the driver when the load runs.
    Returns the typed records with a ``rejected`` flag for load reports; the
    casts are cheap, so each use re-reads the columnar stage rather than
    caching the whole load on executors.
    """
    typed = typed_items(staged_records(stage, prefix))
    flagged = typed.withColumn("rejected", too_long(typed))
    table.append(flagged.where(~F.col("rejected")), by_name=True)
    rejects.append(flagged.where(F.col("rejected"))
                   .select("file_name", "row_number", F.lit("value longer than declared length")))
    return flagged


def new_item_tables(spark: SparkSession) -> tuple[TypedTable, TypedTable]:
    work = new_work_dir(spark, "item-load")
    return (TypedTable(spark, f"{work}/items", ITEM_TABLE_SCHEMA,
                       {"load_date": lambda: F.lit(dt.datetime.now())}).create(),
            TypedTable(spark, f"{work}/rejects", REJECTS_SCHEMA).create())


def load_item_values(spark: SparkSession, stage_root: str) -> DataFrame:
    table, rejects = new_item_tables(spark)
    load_items(Stage(spark, stage_root), table, rejects)
    return table.read()


def fill_gaps(table: TypedTable) -> DataFrame:
    """Append a zero-unit row for every day on which a series has no record; return these rows.

    Days are those of the whole table, without 1970-01-01, which stands for a
    missing date.  A series is compared with the calendar as one array, so no
    (series, day) pair that exists is ever produced.  A second run adds nothing.
    """
    items = table.read()
    known = items.where(F.col("date").isNotNull() & (F.col("date") != F.lit(MISSING_DATE)))
    calendar = known.agg(F.collect_set("date")).scalar()
    series = (items.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.collect_set("date").alias("_days"), *[F.max(c).alias(c) for c in TEXT_COLUMNS if c != "id"]))
    missing = series.withColumn("date", F.explode(F.array_except(calendar, F.col("_days")))).drop("_days")
    # Stored before the append, since the rows are worked out from the table they go to.
    added = materialize(table.aligned(missing.withColumn("value", F.lit(0)), by_name=True), "item-gaps")
    table.append(added)
    return added


def fill_item_gaps(spark: SparkSession, stage_root: str) -> DataFrame:
    """Load the staged item records, then complete every series."""
    table, rejects = new_item_tables(spark)
    load_items(Stage(spark, stage_root), table, rejects)
    return fill_gaps(table)


def copy_items_load_report(spark: SparkSession, stage_root: str) -> DataFrame:
    table, rejects = new_item_tables(spark)
    flagged = load_items(Stage(spark, stage_root), table, rejects)
    per_file = (flagged.groupBy(F.col("file_name").alias("file"))
                .agg(F.count(F.lit(1)).alias("rows_parsed"),
                     F.count(F.when(~F.col("rejected"), True)).alias("rows_loaded")))
    status = (F.when(F.col("rows_parsed") == F.col("rows_loaded"), "LOADED")
              .when(F.col("rows_loaded") == 0, "LOAD_FAILED").otherwise("PARTIALLY_LOADED"))
    path = table.path.rsplit("/", 1)[0] + "/load_report"
    per_file.select("file", status.alias("status"), "rows_parsed", "rows_loaded",
                    (F.col("rows_parsed") - F.col("rows_loaded")).alias("errors_seen")).write.parquet(path)
    return spark.read.parquet(path)


def item_values_stage_query(spark: SparkSession, stage_root: str) -> DataFrame:
    """Staged records queried in place, with file name and file row number."""
    recs = staged_records(Stage(spark, stage_root))
    return recs.select("file_name", F.col("row_number").alias("file_row_number"),
                       F.col("__index_level_0__").alias("index_level"),
                       F.col("cat_id").alias("category"),
                       epoch_seconds_to_date(F.col("date")).alias("date"), "value")


def _required_columns(batches):
    """Per Parquet file: the columns whose footer declares them as required."""
    from pyarrow import fs, parquet
    for batch in batches:
        found = []
        for path in batch["path"]:
            system, name = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
            with system.open_input_file(name) as file:
                found += [f.name for f in parquet.read_schema(file) if not f.nullable]
        yield pd.DataFrame({"column_name": pd.Series(found, dtype="object")})


def infer_schema(spark: SparkSession, path: str) -> DataFrame:
    """Schema of staged Parquet files as rows (column_name, type, nullable, position).

    Types come from Spark's schema merge across all files.  Spark reads every
    column as nullable, so the footers are asked too, in tasks: a column is
    required only if each file requires it.
    """
    scan = spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(path)
    files = scanned_files(scan).repartition(spark.sparkContext.defaultParallelism)
    required = (files.mapInPandas(_required_columns, "column_name string")
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("_files"))
                .where(F.col("_files") == files.count()))
    rows = [(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(scan.schema.fields)]
    columns = spark.createDataFrame(rows, "column_name string, type string, position int")
    return columns.join(required, "column_name", "left").select(
        "column_name", "type", F.col("_files").isNull().alias("nullable"), "position")


def infer_item_schema(spark: SparkSession, stage_root: str) -> DataFrame:
    return infer_schema(spark, Stage(spark, stage_root).scan_path(ITEM_PREFIX))


def landed_items(spark: SparkSession, root: str) -> DataFrame:
    """The item records of the landing table, typed as the load types them."""
    recs = read_table(spark, root, "item_values")
    return recs.select("store_id", "item_id", epoch_seconds_to_date(F.col("date")).alias("date"), "value")


def item_daily_store_units(spark: SparkSession, root: str) -> DataFrame:
    return (landed_items(spark, root).groupBy("store_id", "date")
            .agg(F.sum("value").alias("units"), F.count(F.lit(1)).alias("n_records")))


def top_items_per_store(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    units = (landed_items(spark, root)
             .where(F.col("store_id").isNotNull() & F.col("item_id").isNotNull())
             .groupBy("store_id", "item_id")
             .agg(F.coalesce(F.sum("value"), F.lit(0)).alias("units")))
    return top_k_per_group(units, ["store_id"], k, [F.col("units").desc(), F.col("item_id").asc()]) \
        .select("store_id", "rank", "item_id", "units")


# Reference SQL (DuckDB) for the landing-table item reports.
ITEM_DAILY_STORE_UNITS_SQL = """
SELECT store_id, CAST(DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER) AS DATE) AS date,
       CAST(SUM(value) AS BIGINT) AS units, COUNT(*) AS n_records
FROM item_values GROUP BY 1, 2
"""

TOP_ITEMS_PER_STORE_SQL = """
SELECT store_id, rank, item_id, units FROM (
  SELECT store_id, item_id, units,
         CAST(ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY units DESC, item_id) AS INTEGER) AS rank
  FROM (SELECT store_id, item_id, CAST(coalesce(SUM(value), 0) AS BIGINT) AS units FROM item_values
        WHERE store_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5
"""


def item_weekly_store_units(spark: SparkSession, root: str) -> DataFrame:
    """Units and records per store and week (weeks start on Monday)."""
    return (landed_items(spark, root)
            .groupBy("store_id", F.trunc("date", "week").alias("week"))
            .agg(F.sum("value").alias("units"), F.count(F.lit(1)).alias("n_records")))


ITEM_WEEKLY_STORE_UNITS_SQL = """
SELECT store_id, CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER)) AS DATE) AS week,
       CAST(SUM(value) AS BIGINT) AS units, COUNT(*) AS n_records
FROM item_values GROUP BY 1, 2
"""

# The rows that complete every series, without their load time.
FILL_ITEM_GAPS_SQL = """
WITH items AS (SELECT *, CAST(DATE '1970-01-01' + CAST(floor(date / 86400) AS INTEGER) AS DATE) AS day FROM item_values),
series AS (SELECT id, MAX(cat_id) AS cat_id, MAX(dept_id) AS dept_id, MAX(item_id) AS item_id,
                  MAX(state_id) AS state_id, MAX(store_id) AS store_id FROM items WHERE id IS NOT NULL GROUP BY id),
days AS (SELECT DISTINCT day FROM items WHERE day <> DATE '1970-01-01')
SELECT CAST(NULL AS BIGINT) AS row_number, CAST(NULL AS BIGINT) AS index_level, cat_id, day AS date, dept_id, id,
       item_id, state_id, store_id, CAST(0 AS BIGINT) AS value
FROM series CROSS JOIN days
WHERE NOT EXISTS (SELECT 1 FROM items i WHERE i.id = series.id AND i.day = days.day)
"""
