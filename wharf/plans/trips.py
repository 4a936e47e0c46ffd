"""Bike-trip CSV loads: parsing, rejection, load reports and trip analytics.

Staged trip files are gzip CSV without a header, 16 fields per record.  A
record is accepted when every present field converts to its declared type
(integers: optional minus and digits; doubles: decimal numbers; times:
``YYYY-MM-DD HH:MM:SS[.fff]`` or with ``T``); otherwise the whole line goes to
quarantine with its file and line number.  Short rows get NULLs, extra
fields are ignored.

Lines come either from staged files (``Stage.read_lines``) or from a landing
table of lines (``trip_lines``: file_name, line_no, line); both feed the same
parser.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.convert import convert, rejects
from wharf.functions.csv import clean_fields
from wharf.operators.fence import fence
from wharf.operators.topk import top_k, top_k_per_group
from wharf.session import ensure_parallelism, materialize, new_work_dir
from wharf.sources.stage import SCAN_POSITION, Stage
from wharf.sources.tables import read_table
from wharf.sources.typed_table import TypedTable

# Declared trips table: field order of the staged records, with types.
TRIP_FIELDS = [
    ("tripduration", "bigint"), ("starttime", "timestamp_ntz"), ("stoptime", "timestamp_ntz"),
    ("start_station_id", "bigint"), ("start_station_name", "string"),
    ("start_station_latitude", "double"), ("start_station_longitude", "double"),
    ("end_station_id", "bigint"), ("end_station_name", "string"),
    ("end_station_latitude", "double"), ("end_station_longitude", "double"),
    ("bikeid", "bigint"), ("membership_type", "string"), ("usertype", "string"),
    ("birth_year", "bigint"), ("gender", "bigint"),
]
TRIP_COLUMNS = [n for n, _ in TRIP_FIELDS]
_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
          "timestamp_ntz": T.TimestampNTZType()}
TRIP_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t in TRIP_FIELDS])
LINEAGE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                               T.StructField("file_row_number", T.LongType())] + TRIP_SCHEMA.fields)
NAMED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())] + TRIP_SCHEMA.fields)
QUARANTINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                                  T.StructField("line_no", T.LongType()),
                                  T.StructField("line", T.StringType())])
# Stage prefix of the trip files that bulk loads pick up.
TRIP_PREFIX = "trips/"


def parse_trip_lines(lines: DataFrame, place: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """``place`` columns and ``line`` -> the same plus 16 typed fields and ``rejected``.

    The record is split once into an array of field texts; each typed column
    is computed once and referenced by the reject test, never recomputed.  The
    result is fenced, so filters on it (accepted or rejected) run on parsed
    rows instead of re-parsing at the scan.
    """
    split = lines.select(*place, "line", clean_fields(F.col("line")).alias("_f"))
    typed = split.select(*place, "line", "_f",
                         *[convert(F.get(F.col("_f"), i), t).alias(n)
                           for i, (n, t) in enumerate(TRIP_FIELDS)])
    bad = None
    for i, (n, _) in enumerate(TRIP_FIELDS):
        r = rejects(F.get(F.col("_f"), i), F.col(n))
        bad = r if bad is None else (bad | r)
    return fence(typed.select(*place, "line", *TRIP_COLUMNS, bad.alias("rejected")))


def landing_lines(spark: SparkSession, root: str, prefix: str = TRIP_PREFIX) -> DataFrame:
    lines = read_table(spark, root, "trip_lines")
    lines = lines.where(F.startswith(F.col("file_name"), F.lit(prefix))) if prefix else lines
    return ensure_parallelism(lines)


def accepted_trips(spark: SparkSession, root: str) -> DataFrame:
    """Accepted trips of every landed line under the trip prefix."""
    return parse_trip_lines(landing_lines(spark, root)).where(~F.col("rejected"))


def trips_per_station_day(spark: SparkSession, root: str) -> DataFrame:
    t = accepted_trips(spark, root)
    return (t.groupBy("start_station_id", F.col("starttime").cast("date").alias("trip_date"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("tripduration").alias("total_duration")))


def top_start_stations(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    counts = (accepted_trips(spark, root).where(F.col("start_station_id").isNotNull())
              .groupBy("start_station_id").agg(F.count(F.lit(1)).alias("trips")))
    return top_k(counts, k, [F.col("trips").desc(), F.col("start_station_id").asc()]) \
        .select("rank", "start_station_id", "trips")


def trip_duration_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile duration per user type (rank error <= n/accuracy)."""
    t = accepted_trips(spark, root).where(F.col("tripduration").isNotNull())
    pct = F.percentile_approx("tripduration", [0.5, 0.95], accuracy)
    return (t.groupBy("usertype").agg(F.count(F.lit(1)).alias("n_trips"), pct.alias("_p"))
            .select("usertype", "n_trips", F.col("_p")[0].cast("bigint").alias("p50"),
                    F.col("_p")[1].cast("bigint").alias("p95")))


def trips_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the rejected landed lines to a quarantine table and read it back."""
    parsed = parse_trip_lines(landing_lines(spark, root))
    quarantine = TypedTable(spark, new_work_dir(spark, "trip-quarantine"), QUARANTINE_SCHEMA).create()
    quarantine.append(parsed.where(F.col("rejected")).select("file_name", "line_no", "line"))
    return quarantine.read()


def trips_orc_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Store accepted trips as ORC files and read them back with the same types."""
    path = new_work_dir(spark, "trips-orc")
    accepted_trips(spark, root).select(*TRIP_COLUMNS).write.orc(path)
    back = spark.read.orc(path)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in TRIP_SCHEMA.fields])


@dataclass
class TripLoad:
    """The outcome of one bulk load: parsed lines and the tables written."""
    parsed: DataFrame
    trips: TypedTable
    quarantine: TypedTable

    def report(self) -> DataFrame:
        """Per file: lines parsed, loaded and rejected, first rejected line, status."""
        per_file = (self.parsed.groupBy(F.col("file_name").alias("file"))
                    .agg(F.count(F.lit(1)).alias("rows_parsed"),
                         F.count(F.when(~F.col("rejected"), True)).alias("rows_loaded"),
                         F.count(F.when(F.col("rejected"), True)).alias("errors_seen"),
                         F.min(F.when(F.col("rejected"), F.col("line_no"))).alias("first_error_line")))
        status = (F.when(F.col("errors_seen") == 0, "LOADED")
                  .when(F.col("rows_loaded") == 0, "LOAD_FAILED")
                  .otherwise("PARTIALLY_LOADED"))
        return per_file.select("file", status.alias("status"), "rows_parsed", "rows_loaded",
                               "errors_seen", "first_error_line")


def stored_parse(lines: DataFrame) -> DataFrame:
    """Parse scanned lines and write the result; only rejected rows keep their ``line``."""
    parsed = parse_trip_lines(lines, SCAN_POSITION)
    return materialize(parsed.withColumn("line", F.when(F.col("rejected"), F.col("line"))), "trip-parse", ("rejected",))


def bulk_load_trips(stage: Stage, trips: TypedTable, quarantine: TypedTable,
                    prefix: str | None = TRIP_PREFIX, files=None) -> TripLoad:
    """Parse staged trip files once, append accepted rows and quarantine the rest.

    Staged files are read once.  The parsed lines are written, partitioned by
    ``rejected``; line numbers, appends and the load report come from that table
    (pruned to their partition and columns).
    """
    parsed = stage.numbered(stored_parse(stage.scan_lines(prefix=prefix, files=files)))
    lineage = {"file_name": F.col("file_name"), "file_row_number": F.col("line_no")}
    trips.append(parsed.where(~F.col("rejected"))
                 .select(*[lineage.get(f.name, F.col(f.name)).alias(f.name) for f in trips.schema.fields]))
    quarantine.append(parsed.where(F.col("rejected")).select("file_name", "line_no", "line"))
    return TripLoad(parsed, trips, quarantine)


def new_trip_tables(spark: SparkSession, schema: T.StructType = TRIP_SCHEMA) -> tuple[TypedTable, TypedTable]:
    work = new_work_dir(spark, "trip-load")
    return (TypedTable(spark, f"{work}/trips", schema).create(),
            TypedTable(spark, f"{work}/quarantine", QUARANTINE_SCHEMA).create())


def load_trips_csv(spark: SparkSession, stage_root: str) -> DataFrame:
    """Bulk-load every staged file under ``trips/`` into a new typed trips table."""
    trips, quarantine = new_trip_tables(spark)
    bulk_load_trips(Stage(spark, stage_root), trips, quarantine)
    return trips.read()


def copy_trips_load_report(spark: SparkSession, stage_root: str) -> DataFrame:
    """Load the trip files and store the per-file load report beside the tables."""
    trips, quarantine = new_trip_tables(spark)
    load = bulk_load_trips(Stage(spark, stage_root), trips, quarantine)
    path = trips.path.rsplit("/", 1)[0] + "/load_report"
    load.report().write.parquet(path)
    return spark.read.parquet(path)


def load_trips_named_files(spark: SparkSession, stage_root: str, files) -> DataFrame:
    """Load exactly the named staged files, whatever their prefix."""
    trips, quarantine = new_trip_tables(spark, NAMED_SCHEMA)
    bulk_load_trips(Stage(spark, stage_root), trips, quarantine, prefix=None, files=list(files))
    return trips.read()


def trip_load_with_lineage(spark: SparkSession, stage_root: str) -> DataFrame:
    """Accepted trips with source file and 1-based row number in that file."""
    trips, quarantine = new_trip_tables(spark, LINEAGE_SCHEMA)
    bulk_load_trips(Stage(spark, stage_root), trips, quarantine)
    return trips.read()


def trips_truncate_reload(spark: SparkSession, stage_root: str, earlier: DataFrame | None = None,
                          runs: int = 1) -> DataFrame:
    """Full refresh: truncate the trips table keeping its schema, then reload.

    ``earlier`` rows, if given, stand for a previous load that the refresh
    must remove.  The refresh runs ``runs`` times; the result is the same for any number.
    """
    trips, quarantine = new_trip_tables(spark)
    stage = Stage(spark, stage_root)
    if earlier is not None:
        trips.append(earlier.select(*TRIP_COLUMNS))
    for _ in range(runs):
        trips.truncate()
        quarantine.truncate()
        bulk_load_trips(stage, trips, quarantine)
    return trips.read()


def stage_list_trips(spark: SparkSession, stage_root: str) -> DataFrame:
    """One row per staged file with its stage path and byte size."""
    return Stage(spark, stage_root).list_files().select("name", "size")


def csv_positional_preview(spark: SparkSession, stage_root: str, prefix: str = "trips/2024/01/") -> DataFrame:
    """Fields 1, 2, 4 and 5 of staged lines under ``prefix``, as text, in place."""
    lines = Stage(spark, stage_root).read_lines(prefix=prefix)
    return lines.withColumn("_f", clean_fields(F.col("line"))).select(
        "file_name", "line_no", *[F.get(F.col("_f"), n - 1).alias(f"c{n}") for n in (1, 2, 4, 5)])


# Reference SQL (DuckDB) for the trip parser over the landing table.  A comma
# is prefixed to each line so every field is matched as ',field' (DuckDB's
# regular expressions have no look-behind).
def _typed(i: int, name: str, type_name: str) -> str:
    x = f"tx[{i + 1}]"
    if type_name == "bigint":
        return f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END AS {name}"
    if type_name == "double":
        return (f"CASE WHEN regexp_full_match({x}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                f"THEN TRY_CAST({x} AS DOUBLE) END AS {name}")
    if type_name == "timestamp_ntz":
        return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{3}})?') "
                f"THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END AS {name}")
    return f"{x} AS {name}"


SPLIT_TRIP_LINES_SQL = """
SELECT file_name, line_no, line,
       list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|(?:[^,\\\\]|\\\\.)*)', 1),
                      lambda x: nullif(CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"')
                                       ELSE regexp_replace(x, '\\\\(.)', '\\1', 'g') END, '')) AS tx
FROM trip_lines
"""

PARSED_TRIP_LINES_SQL = f"""
SELECT file_name, line_no, line, {", ".join(_typed(i, n, t) for i, (n, t) in enumerate(TRIP_FIELDS))},
       ({" OR ".join(f"(tx[{i + 1}] IS NOT NULL AND {n} IS NULL)" for i, (n, _) in enumerate(TRIP_FIELDS))}) AS rejected
FROM ({SPLIT_TRIP_LINES_SQL})
"""

ACCEPTED_TRIPS_SQL = f"""
SELECT * FROM ({PARSED_TRIP_LINES_SQL}) WHERE starts_with(file_name, 'trips/') AND NOT rejected
"""

TRIPS_REJECTED_LINES_SQL = f"""
SELECT file_name, line_no, line FROM ({PARSED_TRIP_LINES_SQL}) WHERE starts_with(file_name, 'trips/') AND rejected
"""

TRIPS_PER_STATION_DAY_SQL = f"""
SELECT start_station_id, CAST(starttime AS DATE) AS trip_date, COUNT(*) AS trips,
       CAST(SUM(tripduration) AS BIGINT) AS total_duration
FROM ({ACCEPTED_TRIPS_SQL}) GROUP BY 1, 2
"""

TOP_START_STATIONS_SQL = f"""
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, start_station_id) AS INTEGER) AS rank,
         start_station_id, COUNT(*) AS trips
  FROM ({ACCEPTED_TRIPS_SQL}) WHERE start_station_id IS NOT NULL GROUP BY start_station_id) WHERE rank <= 20
"""

TRIPS_ORC_ROUNDTRIP_SQL = f"""
SELECT {", ".join(TRIP_COLUMNS)} FROM ({ACCEPTED_TRIPS_SQL})
"""


def station_day_top_routes(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent (start, end) station pairs per start date.

    Trips are counted per (date, start, end) first, so the per-date top-k
    sees one row per route; ties go to the smaller start, then end station.
    """
    t = accepted_trips(spark, root).where(F.col("starttime").isNotNull()
                                          & F.col("start_station_id").isNotNull()
                                          & F.col("end_station_id").isNotNull())
    routes = (t.groupBy(F.col("starttime").cast("date").alias("trip_date"), "start_station_id", "end_station_id")
              .agg(F.count(F.lit(1)).alias("trips")))
    order = [F.col("trips").desc(), F.col("start_station_id").asc(), F.col("end_station_id").asc()]
    return top_k_per_group(routes, ["trip_date"], k, order) \
        .select("trip_date", "rank", "start_station_id", "end_station_id", "trips")


STATION_DAY_TOP_ROUTES_SQL = f"""
SELECT trip_date, rank, start_station_id, end_station_id, trips FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY trip_date ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank
  FROM (SELECT CAST(starttime AS DATE) AS trip_date, start_station_id, end_station_id, COUNT(*) AS trips
        FROM ({ACCEPTED_TRIPS_SQL})
        WHERE starttime IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
        GROUP BY 1, 2, 3))
WHERE rank <= 3
"""
