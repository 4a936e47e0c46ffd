"""Schema conformance, hash masks by type and typed-table appends."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.masks import fit_to_type, hash_mask, stable_hash
from wharf.operators.conform import Column, conform_text
from wharf.plans.trip_warehouse import relocations
from wharf.sources.typed_table import TypedTable


def test_conform_flags_each_rule(spark):
    cols = [Column("id", "bigint", not_null=True), Column("name", "string", 5), Column("amount", "double")]
    # Made-up incoming rows: good, too long, bad number, missing id, spaces around a number.
    rows = [("1", "ab", "2.5"), ("2", "toolong", "1"), ("3", "x", "1,5"), (None, "y", None), ("4", "z", " 7")]
    out = {r.raw_id: r for r in conform_text(spark.createDataFrame(rows, "id string, name string, amount string"),
                                             cols).collect()}
    assert not out["1"].rejected and out["1"].amount == 2.5
    assert out["2"].reason == "name: longer than 5"
    assert out["3"].reason == "amount: not a double"
    assert out[None].reason == "id: NULL in NOT NULL column"
    assert out["4"].rejected


def test_hash_fits_every_type(spark):
    df = spark.createDataFrame([(123456789, Decimal("12.34"), 5, 7.5)],
                               "big bigint, dec decimal(4,2), small int, dbl double")
    row = df.select(
        fit_to_type(stable_hash(F.col("big")), T.DecimalType(4, 2)).alias("a"),
        fit_to_type(stable_hash(F.col("dec")), T.IntegerType()).alias("b"),
        hash_mask()(F.col("small"), T.ShortType()).alias("c"),
        hash_mask("salt")(F.col("dbl"), T.DoubleType()).alias("d"),
        hash_mask()(F.col("dbl"), T.DoubleType()).alias("e")).first()
    assert abs(row.a) < 100 and 0 <= row.b < 2 ** 31 and 0 <= row.c < 2 ** 15
    assert row.d != row.e


def test_typed_table_append_by_position_and_name(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    table = TypedTable(spark, str(tmp_path / "t"), schema).create()
    table.append(spark.createDataFrame([(1, "x")], "p int, q string"))
    table.append(spark.createDataFrame([("y", 2)], "b string, a int"), by_name=True)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "x"), (2, "y")]
    table.truncate()
    assert table.read().count() == 0 and table.read().schema == schema


def test_bike_moves_follow_time_across_days(spark):
    rides = [  # bike, start time, start and end station; made up for the test
        (1, "2024-01-01 08:00:00", 10, 11), (1, "2024-01-01 08:00:00", 10, 11),  # staged twice
        (1, "2024-01-01 09:00:00", 12, 13), (1, "2024-01-03 07:00:00", 14, 15),  # moved within and across days
        (1, "2024-01-04 07:00:00", None, 16), (1, "2024-01-05 07:00:00", 16, None), (1, "2024-01-06 07:00:00", 17, 18),
        (2, "2024-01-01 08:00:00", 11, 12), (None, "2024-01-01 08:00:00", 1, 2)]
    trips = (spark.createDataFrame(rides, "bikeid bigint, t string, start_station_id bigint, end_station_id bigint")
             .withColumn("starttime", F.col("t").cast("timestamp_ntz")).withColumn("stoptime", F.col("starttime")))
    assert sorted(map(tuple, relocations(trips).collect())) == [(11, 12, 1, 1), (13, 14, 1, 1)]
