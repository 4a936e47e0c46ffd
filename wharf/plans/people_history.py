"""History of persons from repeated full exports.

Each export day brings every person's document again, mostly unchanged.  The history
keeps one row per version: the days from which, and before which, a person's columns
held these values.

Two tables below one path hold it, both in buckets of person ids:

- ``states``: what each person looked like on each export day.  Of several documents
  of a day the last counts, in order of file name and columns.  That choice doesn't
  depend on which was loaded first.
- ``history``: the versions that follow from the states.

A load reads and rewrites only the buckets of the persons it brings.  So a file that
arrives late finds its place between older and newer states, and a file that is loaded
again changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.plans.people import PEOPLE_SCHEMA, SHRED_COLUMNS_SQL, VALID_PEOPLE_SQL, classify_documents, raw_documents, shred
from wharf.session import materialize

STATE_COLUMNS = [f.name for f in PEOPLE_SCHEMA.fields if f.name != "id"]
_BUCKET = T.StructField("bucket", T.IntegerType())
STATES_SCHEMA = T.StructType([PEOPLE_SCHEMA["id"], T.StructField("export_day", T.DateType()), T.StructField("file_name", T.StringType())]
                             + [PEOPLE_SCHEMA[c] for c in STATE_COLUMNS] + [_BUCKET])
HISTORY_SCHEMA = T.StructType([PEOPLE_SCHEMA["id"], T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())]
                              + [PEOPLE_SCHEMA[c] for c in STATE_COLUMNS] + [_BUCKET])
SET_ASIDE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())] + PEOPLE_SCHEMA.fields)


def export_day(file_name: Column) -> Column:
    """The date in ``people/YYYY-MM-DD/...``; NULL if there is none or it isn't real."""
    return F.try_to_date(F.regexp_extract(file_name, r"^people/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")


def daily_states(persons: DataFrame) -> DataFrame:
    """The state of each person on each day: the greatest row, NULLs first."""
    last = F.max(F.struct("file_name", *STATE_COLUMNS))
    return persons.groupBy("bucket", "id", "export_day").agg(last.alias("_s")).select("id", "export_day", "_s.*", "bucket")


def versions(states: DataFrame) -> DataFrame:
    """Runs of equal states as validity intervals without gaps."""
    by_day = Window.partitionBy("bucket", "id").orderBy("export_day")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.lag(c).over(by_day)) for c in STATE_COLUMNS])
    starts = states.withColumn("_same", same & (F.row_number().over(by_day) > 1)).where(~F.col("_same"))
    return starts.select("id", F.col("export_day").alias("valid_from"), F.lead("export_day").over(by_day).alias("valid_to"),
                         *STATE_COLUMNS, "bucket")


class PeopleHistory:
    """The history below ``path``.  All loads of one path must use one number of ``buckets``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets
        for name, schema in (("states", STATES_SCHEMA), ("history", HISTORY_SCHEMA)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.path}/{name}/bucket=-1")
        spark.createDataFrame([], SET_ASIDE_SCHEMA).write.mode("ignore").parquet(f"{self.path}/set_aside")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def _replace_buckets(self, name: str, rows: DataFrame) -> None:
        (rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(f"{self.path}/{name}"))

    def load(self, landed: DataFrame) -> None:
        """Fit the documents of staged files (``file_name``, ``raw``) into the history.

        Documents without an id or a real export day are set aside.  If a load stops half
        way, running it again completes it.
        """
        docs = raw_documents(classify_documents(landed))
        persons = shred(docs.select("file_name", "doc"), "file_name").withColumn("export_day", export_day(F.col("file_name")))
        persons = materialize(persons.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int")), "people-export")
        usable = F.col("id").isNotNull() & F.col("export_day").isNotNull()
        persons.where(~usable).select(*SET_ASIDE_SCHEMA.fieldNames()).write.mode("append").parquet(f"{self.path}/set_aside")

        new = persons.where(usable)
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        stored = self._read("states", STATES_SCHEMA).where(F.col("bucket").isin(touched))
        states = materialize(daily_states(stored.unionByName(new.select(*STATES_SCHEMA.fieldNames()))), "people-states")
        self._replace_buckets("states", states)
        self._replace_buckets("history", versions(states))

    def read(self) -> DataFrame:
        return self._read("history", HISTORY_SCHEMA).drop("bucket")

    def set_aside(self) -> DataFrame:
        """Documents without an id or a real export day, once per load that brought them."""
        return self.spark.read.schema(SET_ASIDE_SCHEMA).parquet(f"{self.path}/set_aside")


# Reference SQL (DuckDB): versions straight from all documents.
PEOPLE_HISTORY_SQL = f"""
WITH persons AS (
  SELECT file_name, TRY_CAST(nullif(regexp_extract(file_name, '^people/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1), '') AS DATE) AS day, {SHRED_COLUMNS_SQL}
  FROM ({VALID_PEOPLE_SQL})),
states AS (
  SELECT * FROM persons WHERE id IS NOT NULL AND day IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id, day ORDER BY file_name DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in STATE_COLUMNS)}) = 1),
starts AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY id ORDER BY day)
  QUALIFY ROW_NUMBER() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM LAG({c}) OVER w" for c in STATE_COLUMNS)})
SELECT id, day AS valid_from, LEAD(day) OVER (PARTITION BY id ORDER BY day) AS valid_to, {", ".join(STATE_COLUMNS)} FROM starts
"""
