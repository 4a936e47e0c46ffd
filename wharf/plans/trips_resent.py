"""Load trip files that are sent again, some of them corrected.

A ledger keeps a fingerprint of the lines each file was loaded with.  A delivery is
compared with it first: a file with the same content isn't loaded again, and one with
other content replaces all its earlier rows.

Rows are stored by delivery and never rewritten.  The ledger names the delivery that
counts for each file, and readers see only that one's rows.  It is written last, so a
delivery that stopped half way leaves no trace and is loaded again under its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.plans.trips import LINEAGE_SCHEMA, QUARANTINE_SCHEMA, parse_trip_lines
from wharf.session import materialize
from wharf.sources.stage import Stage
from wharf.streaming.batch_table import BatchTable

_FINGERPRINT = ["lines", "print", "check"]
LEDGER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())] + [T.StructField(c, T.LongType()) for c in [*_FINGERPRINT, "delivery"]])


def fingerprints(stage: Stage, lines: DataFrame) -> DataFrame:
    """One row per staged file, empty ones too: its number of lines, and two hashes of lines and places."""
    found = lines.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.bit_xor(F.xxhash64("line_no", "line")).alias("print"),
        F.bit_xor(F.xxhash64(F.lit(1), "line", "line_no")).alias("check"))
    return (stage.list_files().select(F.col("name").alias("file_name")).join(found, "file_name", "left")
            .select("file_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in _FINGERPRINT]))


class ResentTrips:
    """Trips below ``path``, as last delivered."""

    def __init__(self, spark: SparkSession, path: str):
        self.trips = BatchTable(spark, f"{path}/trips", T.StructType(LINEAGE_SCHEMA.fields + [T.StructField("delivery", T.IntegerType())])).create()
        self.quarantine = BatchTable(spark, f"{path}/quarantine", T.StructType(QUARANTINE_SCHEMA.fields + [T.StructField("delivery", T.IntegerType())])).create()
        self.ledger = BatchTable(spark, f"{path}/ledger", LEDGER_SCHEMA).create()
        self.spark = spark

    def current(self) -> DataFrame:
        """The ledger's last entry of each file."""
        last = F.max_by(F.struct(*_FINGERPRINT, "delivery"), "delivery")
        return self.ledger.read().groupBy("file_name").agg(last.alias("_e")).select("file_name", "_e.*")

    def load(self, stage_root: str) -> int:
        """Load what is new or changed among the staged files; return how many files that is."""
        stage = Stage(self.spark, stage_root)
        lines = stage.numbered(materialize(stage.scan_lines(), "trip-lines")).select("file_name", "line_no", "line")
        changed = fingerprints(stage, lines).join(self.current(), ["file_name", *_FINGERPRINT], "left_anti")
        changed = materialize(changed, "changed-files")
        count = changed.count()
        if count:
            delivery = (self.ledger.read().agg(F.max("delivery")).first()[0] or 0) + 1
            parsed = materialize(parse_trip_lines(lines.join(changed, "file_name", "left_semi")), "trip-parse", ("rejected",))
            parsed = parsed.withColumn("delivery", F.lit(delivery)).withColumn("file_row_number", F.col("line_no"))
            self.trips.write(parsed.where("not rejected"), delivery)
            self.quarantine.write(parsed.where("rejected"), delivery)
            self.ledger.write(changed.withColumn("delivery", F.lit(delivery)), delivery)
        return count

    def read(self) -> DataFrame:
        """``file_name``, ``file_row_number``, ``delivery`` and the trip, from each file's last content."""
        rows = self.trips.read().join(self.current().select("file_name", "delivery"), ["file_name", "delivery"], "left_semi")
        return rows.select("file_name", "file_row_number", "delivery", *LINEAGE_SCHEMA.fieldNames()[2:])

    def rejected(self) -> DataFrame:
        """The quarantined lines of each file's last content."""
        return self.quarantine.read().join(self.current().select("file_name", "delivery"), ["file_name", "delivery"], "left_semi")
