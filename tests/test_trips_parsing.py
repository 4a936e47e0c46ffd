"""CSV field rules and strict conversion on made-up trip lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wharf.functions.csv import clean_fields
from wharf.plans.trips import parse_trip_lines


def test_field_rules(spark):
    lines = spark.createDataFrame([('"x,y","he said ""hi""",z\\,w, sp ,"",,last',)], "line string")
    f = lines.select(clean_fields(F.col("line")).alias("f")).first().f
    assert f == ["x,y", 'he said "hi"', "z,w", " sp ", None, None, "last"]


def test_accept_and_reject(spark):
    good = "60,2024-01-01 10:00:00.500,2024-01-01T10:01:00,7,A,1.5,-2.25,8,B,.5,3.,9,M,Subscriber,1980,1"
    short = "61,2024-01-02 10:00:00,,7"
    long_row = good + ",extra,fields"
    bad_int = good.replace("60,", "19x7,", 1)
    bad_time = "62,01/02/2024 10:00,,7"
    rows = [("trips/a.csv.gz", i + 1, l) for i, l in enumerate([good, short, long_row, bad_int, bad_time])]
    parsed = parse_trip_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    out = {r.line_no: r for r in parsed.collect()}
    assert not out[1].rejected and out[1].starttime == dt.datetime(2024, 1, 1, 10, 0, 0, 500000)
    assert out[1].end_station_latitude == 0.5 and out[1].end_station_longitude == 3.0
    assert not out[2].rejected and out[2].stoptime is None and out[2].gender is None
    assert not out[3].rejected and out[3].gender == 1
    assert out[4].rejected and out[5].rejected
