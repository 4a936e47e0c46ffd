"""Alerts on quota crossings, sent while metering rows stream in.

State per monitor and month: the credits of each metered hour, and for each trigger
the hour that was last reported.  A batch adds its rows and compares the crossings with
what was reported.  So each crossing is sent once, as ``reached``, and once more, as
``moved``, when late rows put it at an earlier hour.  Rows without news send nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from wharf.functions.dates import month_start
from wharf.plans.usage import current_assignments
from wharf.sources.stage import Stage
from wharf.streaming.batch_table import BatchTable
from wharf.streaming.loads import ANY_AGE, run_available

# Ship this module's code with the processor, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Credits have four decimals; sums are kept in whole units of the last one.
UNITS = 10_000
ALERT_SCHEMA = T.StructType([
    T.StructField("monitor_name", T.StringType()), T.StructField("period_month", T.DateType()), T.StructField("pct", T.IntegerType()),
    T.StructField("action", T.StringType()), T.StructField("event", T.StringType()), T.StructField("crossed_at", T.TimestampNTZType()),
    T.StructField("used_at_crossing", T.DecimalType(28, 4))])
_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_HOUR = ["monitor_name", "period_month", "start_time"]


def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the rows of one monitor and hour before they are shuffled."""
    for rows in batches:
        yield rows.groupby(_HOUR, as_index=False).agg({"units": "sum", "credit_quota": "first", "triggers": "first"})


class CrossingAlerts(StatefulProcessor):
    """One monitor's month: hourly credits, and the crossings reported so far."""

    def init(self, handle) -> None:
        self.usage = handle.getValueState("usage", "hours array<bigint>, units array<bigint>")
        self.sent = handle.getMapState("sent", "pct int, action string", "hour bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        hours: dict[int, int] = {}
        if self.usage.exists():
            hours = dict(zip(*self.usage.get(), strict=True))
        quota, triggers = 0, []
        for part in rows:
            quota, triggers = int(part["credit_quota"].iloc[0]), list(part["triggers"].iloc[0])
            times = part["start_time"].astype("datetime64[us]").astype("int64")
            for hour, units in zip(times, part["units"], strict=True):
                hours[int(hour)] = hours.get(int(hour), 0) + int(units)
        order = sorted(hours)
        self.usage.update((order, [hours[h] for h in order]))

        news, used, at = [], 0, 0
        waiting = sorted((t["pct"], t["action"]) for t in triggers)
        for hour in order:
            used += hours[hour]
            while at < len(waiting) and used * 100 >= quota * UNITS * waiting[at][0]:
                trigger = waiting[at]
                before = self.sent.getValue(trigger)[0] if self.sent.containsKey(trigger) else None
                if before != hour:
                    self.sent.updateValue(trigger, (hour,))
                    news.append((*key, *trigger, "reached" if before is None else "moved", pd.Timestamp(hour, unit="us"), Decimal(used) / UNITS))
                at += 1
        if news:
            yield pd.DataFrame(news, columns=ALERT_SCHEMA.fieldNames())

    def close(self) -> None:
        pass


@contextmanager
def state_in_rocksdb(spark: SparkSession):
    """Keep arbitrary state where Spark supports it, for queries started inside."""
    before = spark.conf.get(_STORE, None)
    spark.conf.set(_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STORE) if before is None else spark.conf.set(_STORE, before)


class QuotaAlertFeed:
    """A feed of alerts from metering files that land in ``source``; ``run`` takes the new ones."""

    def __init__(self, spark: SparkSession, source: str, schema: T.StructType, work: str,
                 monitors: DataFrame, triggers: DataFrame, assignments: DataFrame, max_files_per_batch: int | None = 1000):
        self.spark, self.source, self.schema, self.max_files = spark, source, schema, max_files_per_batch
        self.checkpoint = f"{work}/checkpoint"
        self.alerts = BatchTable(spark, f"{work}/alerts", ALERT_SCHEMA).create()
        self.own, account = current_assignments(assignments)
        self.account_monitor = account.first()[0]
        self.limits = monitors.join(triggers.groupBy("monitor_name").agg(
            F.collect_list(F.struct(F.col("pct").cast("int").alias("pct"), "action")).alias("triggers")), "monitor_name")

    def _usage(self, metering: DataFrame) -> DataFrame:
        """Each row's credits, for its warehouse's own monitor and for the account's."""
        counted = F.array_compact(F.array_distinct(F.array("own", F.lit(self.account_monitor).cast("string"))))
        rows = (metering.withColumn("wh_key", F.upper("warehouse_name"))
                .join(self.own.withColumnRenamed("monitor_name", "own"), "wh_key", "left")
                .select("start_time", (F.col("credits_used") * UNITS).cast("bigint").alias("units"), F.explode(counted).alias("monitor_name"))
                .join(self.limits, "monitor_name")
                .withColumn("period_month", month_start(F.col("start_time")))
                .select(*_HOUR, "units", "credit_quota", "triggers"))
        return rows.mapInPandas(summed, rows.schema)

    def run(self) -> None:
        Stage(self.spark, self.source).ensure_folder("")
        reader = self.spark.readStream.schema(self.schema).option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        news = (self._usage(reader.parquet(self.source)).groupBy("monitor_name", "period_month")
                .transformWithStateInPandas(CrossingAlerts(), ALERT_SCHEMA, "Append", "None"))
        with state_in_rocksdb(self.spark):
            run_available(news, self.alerts.write, self.checkpoint)

    def read(self) -> DataFrame:
        """All alerts sent so far."""
        return self.alerts.read()
