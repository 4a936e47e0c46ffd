"""Dimensional trip warehouse and bike movements, built from loaded trips.

The star has one fact row per trip with keys to three dimensions: stations,
calendar dates and membership pairs.  Keys are functions of the trip's own
values, so the fact table is written without joining a dimension, and a
rebuild gives every row the same keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.plans.trips import ACCEPTED_TRIPS_SQL, accepted_trips, load_trips_csv
from wharf.session import new_work_dir


def station_dimension(trips: DataFrame) -> DataFrame:
    """One row per station, described by its most frequent name and place.

    Sightings are first counted per distinct description, which leaves few rows
    even for a station that many trips use.  Ties go to the smallest value.
    """
    def sighting(end: str) -> Column:
        return F.struct(F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_station_name").alias("name"),
                        F.col(f"{end}_station_latitude").alias("latitude"),
                        F.col(f"{end}_station_longitude").alias("longitude"),
                        F.lit(int(end == "start")).alias("starts"), F.lit(int(end == "end")).alias("ends"))

    described = (trips.select(F.inline(F.array(sighting("start"), sighting("end"))))
                 .where(F.col("station_id").isNotNull())
                 .groupBy("station_id", "name", "latitude", "longitude")
                 .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))

    def vote(kind: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"),
                        (F.col("name") if kind == "name" else F.lit(None).cast("string")).alias("text"),
                        (F.lit(None).cast("double") if kind == "name" else F.col(kind)).alias("number"))

    votes = (described.select("station_id", "starts", "ends",
                              F.inline(F.array(vote("name"), vote("latitude"), vote("longitude"))))
             .groupBy("station_id", "kind", "text", "number")
             .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends")))

    def favourite(kind: str, value: str) -> Column:
        ranked = F.struct((-F.col("starts") - F.col("ends")).alias("votes"), F.col(value).alias("value"))
        return F.min(F.when((F.col("kind") == kind) & F.col(value).isNotNull(), ranked))["value"]

    by_name = F.col("kind") == "name"
    return votes.groupBy("station_id").agg(
        favourite("name", "text").alias("station_name"), favourite("latitude", "number").alias("latitude"),
        favourite("longitude", "number").alias("longitude"),
        F.sum(F.when(by_name, F.col("starts"))).alias("n_starts"),
        F.sum(F.when(by_name, F.col("ends"))).alias("n_ends"))


def date_dimension(trips: DataFrame) -> DataFrame:
    day = F.col("date_key")
    return (trips.select(F.col("starttime").cast("date").alias("date_key")).where(day.isNotNull()).distinct()
            .select(day, F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
                    F.dayofmonth(day).alias("day"), F.date_format(day, "EEEE").alias("weekday")))


def membership_key() -> Column:
    """Key of a (membership_type, usertype) pair; a missing value is a value of its own."""
    return F.md5(F.to_json(F.struct("membership_type", "usertype")))


def membership_dimension(trips: DataFrame) -> DataFrame:
    return (trips.select("membership_type", "usertype").distinct()
            .select(membership_key().alias("membership_key"), "membership_type", "usertype"))


def trip_facts(trips: DataFrame) -> DataFrame:
    return trips.select(F.col("start_station_id").alias("start_station_key"),
                        F.col("end_station_id").alias("end_station_key"),
                        F.col("starttime").cast("date").alias("date_key"), membership_key().alias("membership_key"),
                        "starttime", "stoptime", "tripduration", "bikeid", "birth_year", "gender")


@dataclass
class TripStar:
    """The four tables of a trip warehouse below ``path``."""
    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    def build(self, trips: DataFrame) -> "TripStar":
        """Write dimensions and facts, then check that every fact key has its dimension row."""
        for name, rows in (("stations", station_dimension), ("dates", date_dimension),
                           ("memberships", membership_dimension), ("facts", trip_facts)):
            rows(trips).write.parquet(f"{self.path}/{name}")
        for key, dimension, column in (("start_station_key", "stations", "station_id"),
                                       ("end_station_key", "stations", "station_id"),
                                       ("date_key", "dates", "date_key"),
                                       ("membership_key", "memberships", "membership_key")):
            orphans = self.orphans(key, dimension, column)
            if not orphans.isEmpty():
                raise ValueError(f"{key} {orphans.first()[0]} is missing from {dimension}")
        return self

    def orphans(self, key: str, dimension: str, column: str) -> DataFrame:
        """Distinct fact keys that the dimension lacks."""
        used = self.table("facts").select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()
        return used.join(self.table(dimension).select(F.col(column).alias("key")), "key", "left_anti")


def build_trip_star(spark: SparkSession, stage_root: str) -> DataFrame:
    """Load the staged trip files, build the trip warehouse and return its stations."""
    star = TripStar(spark, new_work_dir(spark, "trip-star"))
    return star.build(load_trips_csv(spark, stage_root)).table("stations")


def relocations(trips: DataFrame) -> DataFrame:
    """Moves between stations without a ride, from where a trip ended to where the bike's next one starts.

    A trip staged again counts once.  Trips are put in order per bike and day;
    only each day's first and last trips are then ordered per bike, so a bike id
    that very many trips share is spread over its days.
    """
    order = [F.col(c).asc_nulls_last() for c in ("starttime", "stoptime", "start_station_id", "end_station_id")]
    rides = (trips.where(F.col("bikeid").isNotNull() & F.col("starttime").isNotNull())
             .select("bikeid", "starttime", "stoptime", "start_station_id", "end_station_id").distinct()
             .withColumn("day", F.col("starttime").cast("date")))
    in_day = Window.partitionBy("bikeid", "day").orderBy(*order)
    placed = rides.select("*", F.lag("end_station_id").over(in_day).alias("from_station_id"),
                          F.lag(F.lit(True), 1, False).over(in_day).alias("follows"),
                          F.lead(F.lit(True), 1, False).over(in_day).alias("leads"))
    edges = placed.where(~F.col("follows") | ~F.col("leads")).withColumn(
        "from_station_id", F.lag("end_station_id").over(Window.partitionBy("bikeid").orderBy(*order)))
    steps = placed.where(F.col("follows")).unionByName(edges.where(~F.col("follows")))
    return (steps.where(F.col("from_station_id") != F.col("start_station_id"))
            .groupBy("from_station_id", F.col("start_station_id").alias("to_station_id"))
            .agg(F.count(F.lit(1)).alias("relocations"), F.count_distinct("bikeid").alias("bikes")))


def bike_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Bike moves over every accepted trip of the landed trip lines."""
    return relocations(accepted_trips(spark, root))


# Reference SQL (DuckDB) for the station dimension and the bike moves.
def _favourite_sql(value: str) -> str:
    return f"""(SELECT {value} FROM sightings x WHERE x.station_id = s.station_id AND {value} IS NOT NULL
                GROUP BY {value} ORDER BY COUNT(*) DESC, {value} LIMIT 1) AS {value}"""


TRIP_STATIONS_SQL = f"""
WITH trips AS ({ACCEPTED_TRIPS_SQL}),
sightings AS (
  SELECT start_station_id AS station_id, start_station_name AS station_name, start_station_latitude AS latitude,
         start_station_longitude AS longitude, 1 AS starts, 0 AS ends FROM trips WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT end_station_id, end_station_name, end_station_latitude, end_station_longitude, 0, 1
  FROM trips WHERE end_station_id IS NOT NULL)
SELECT station_id, {_favourite_sql("station_name")}, {_favourite_sql("latitude")}, {_favourite_sql("longitude")},
       n_starts, n_ends
FROM (SELECT station_id, CAST(SUM(starts) AS BIGINT) AS n_starts, CAST(SUM(ends) AS BIGINT) AS n_ends
      FROM sightings GROUP BY 1) s
"""

BIKE_RELOCATIONS_SQL = f"""
WITH rides AS (SELECT DISTINCT bikeid, starttime, stoptime, start_station_id, end_station_id
               FROM ({ACCEPTED_TRIPS_SQL}) WHERE bikeid IS NOT NULL AND starttime IS NOT NULL),
steps AS (SELECT bikeid, start_station_id, lag(end_station_id) OVER (
                   PARTITION BY bikeid ORDER BY starttime, stoptime NULLS LAST, start_station_id NULLS LAST,
                                                end_station_id NULLS LAST) AS previous FROM rides)
SELECT previous AS from_station_id, start_station_id AS to_station_id, COUNT(*) AS relocations,
       COUNT(DISTINCT bikeid) AS bikes
FROM steps WHERE previous <> start_station_id GROUP BY 1, 2
"""
