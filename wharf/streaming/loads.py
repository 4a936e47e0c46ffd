"""Incremental file loads: only staged files not loaded before reach the table.

Each load is a file-stream query run with ``availableNow``: it takes every
file present and unseen at start, in micro-batches of at most
``max_files_per_batch`` files, then stops.  Its checkpoint remembers the
files, so the next run takes only newer ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.plans import items as item_plans
from wharf.plans import people as people_plans
from wharf.plans import trips as trip_plans
from wharf.session import materialize
from wharf.sources.stage import Stage, with_line_numbers
from wharf.streaming.batch_table import BatchTable


# Spark ignores files older than the newest by this much; staged files count whatever their age.
ANY_AGE = "36500d"


def stream_files(stage: Stage, fmt: str, prefix: str, max_files_per_batch: int | None,
                 schema: T.StructType | None = None) -> DataFrame:
    stage.ensure_folder(prefix)
    reader = stage.spark.readStream.format(fmt).option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if fmt == "text":
        reader = reader.option("lineSep", stage.record_delimiter)
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    src = reader.load(stage.prefix_path(prefix))
    return src.select("*", F.col("_metadata.file_path").alias("_path"),
                      F.col("_metadata.file_block_start").alias("_block"))


def numbered(batch: DataFrame) -> DataFrame:
    """Add ``line_no`` (1-based row in file) to a micro-batch of one file scan."""
    return with_line_numbers(batch.withColumn("_rid", F.monotonically_increasing_id()))


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


class IncrementalTripLoad:
    """Staged trip files to the typed trips table (with file name) and quarantine."""

    def __init__(self, spark: SparkSession, stage_root: str, work: str,
                 prefix: str = trip_plans.TRIP_PREFIX, max_files_per_batch: int | None = 1000):
        self.stage = Stage(spark, stage_root)
        self.prefix = prefix
        self.max_files = max_files_per_batch
        self.checkpoint = f"{work}/checkpoint"
        self.trips = BatchTable(spark, f"{work}/trips", trip_plans.NAMED_SCHEMA).create()
        self.quarantine = BatchTable(spark, f"{work}/quarantine", trip_plans.QUARANTINE_SCHEMA).create()

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("_path", "_block", F.monotonically_increasing_id().alias("_rid"), F.col("value").alias("line"))
        parsed = self.stage.numbered(trip_plans.stored_parse(lines))
        self.trips.write(parsed.where(~F.col("rejected")), batch_id)
        self.quarantine.write(parsed.where(F.col("rejected")), batch_id)

    def run(self) -> None:
        run_available(stream_files(self.stage, "text", self.prefix, self.max_files),
                      self._batch, self.checkpoint)


class IncrementalPeopleLoad:
    """Staged JSON files to the raw table of person documents."""

    def __init__(self, spark: SparkSession, stage_root: str, work: str,
                 prefix: str = people_plans.PEOPLE_PREFIX, max_files_per_batch: int | None = 1000,
                 record_delimiter: str = people_plans.RECORD_SEPARATOR):
        self.stage = Stage(spark, stage_root, record_delimiter)
        self.prefix = prefix
        self.max_files = max_files_per_batch
        self.checkpoint = f"{work}/checkpoint"
        self.docs = BatchTable(spark, f"{work}/people_raw", people_plans.RAW_DOC_SCHEMA).create()
        self.quarantine = BatchTable(spark, f"{work}/quarantine", people_plans.QUARANTINE_SCHEMA).create()

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        landed = batch.select(self.stage.name_of(F.col("_path")).alias("file_name"), F.col("value").alias("raw"))
        classified = people_plans.stored_documents(landed)
        self.docs.write(people_plans.raw_documents(classified), batch_id)
        self.quarantine.write(people_plans.invalid_documents(classified), batch_id)

    def run(self) -> None:
        run_available(stream_files(self.stage, "text", self.prefix, self.max_files),
                      self._batch, self.checkpoint)


class IncrementalItemLoad:
    """Staged item Parquet files to the typed item table, row numbers included."""

    def __init__(self, spark: SparkSession, stage_root: str, work: str, source_schema: T.StructType,
                 prefix: str = item_plans.ITEM_PREFIX, max_files_per_batch: int | None = 1000):
        self.spark = spark
        self.stage = Stage(spark, stage_root)
        self.prefix = prefix
        self.max_files = max_files_per_batch
        self.source_schema = source_schema
        self.checkpoint = f"{work}/checkpoint"
        self.items = BatchTable(spark, f"{work}/items", item_plans.ITEM_TABLE_SCHEMA).create()
        self.rejects = BatchTable(spark, f"{work}/rejects", item_plans.REJECTS_SCHEMA).create()

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        recs = numbered(batch)
        recs = recs.select(self.stage.name_of(F.col("_path")).alias("file_name"),
                           F.col("line_no").alias("row_number"), *self.source_schema.fieldNames())
        typed = item_plans.typed_items(recs)
        flagged = materialize(typed.withColumn("rejected", item_plans.too_long(typed)), "item-batch", ("rejected",))
        stamp = F.lit(dt.datetime.now()).cast("timestamp_ntz")
        self.items.write(flagged.where(~F.col("rejected")).withColumn("load_date", stamp), batch_id)
        self.rejects.write(flagged.where(F.col("rejected"))
                           .withColumn("reason", F.lit("value longer than declared length")), batch_id)

    def run(self) -> None:
        run_available(stream_files(self.stage, "parquet", self.prefix, self.max_files,
                                   self.source_schema), self._batch, self.checkpoint)
