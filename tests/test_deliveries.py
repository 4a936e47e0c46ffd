"""Staged files that are large, sent again or without a schema, and copies that drifted apart."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wharf.functions.csv import clean_fields
from wharf.operators.compare import different_rows
from wharf.operators.curve import curve_rewrite, read_share
from wharf.plans.auction_files import AuctionLoad
from wharf.plans.schemas import csv_schema, json_schema
from wharf.plans.trips import TRIP_FIELDS
from wharf.plans.trips_resent import ResentTrips
from wharf.sources.stage import with_line_numbers


def announcement(**fields):
    return "<AuctionAnnouncement>" + "".join(f"<{k}>{v}</{k}>" for k, v in fields.items()) + "</AuctionAnnouncement>"


def test_xml_file_in_many_splits_loads_around_bad_records(spark, tmp_path):
    good = "<?xml version='1.0'?><AuctionData><Remark/>" + announcement(SecurityType=" Bill &amp; Note\n", CUSIP="", MaturityDate="2024-02-29", OfferingAmount="007.5") + "</AuctionData>"
    half = "<AuctionData>" + announcement(MaturityDate="2024-02-30") + announcement(OfferingAmount="1.234") + announcement(OfferingAmount="-2") + "</AuctionData>"
    docs = {i: good for i in range(300)} | {300: half, 301: "<AuctionData><a></AuctionData>"}
    text = "<documents>" + "".join(f'\n<document doc_id="{i}">{xml}</document>' for i, xml in docs.items())
    # Record 302 is cut off, record 7 comes twice, and one record has no number.
    text += f'<document doc_id="302"><Auction<document doc_id="7">{good}</document><document>{good}</document></documents>\n'
    (tmp_path / "stage" / "auctions").mkdir(parents=True)
    (tmp_path / "stage" / "auctions" / "all.xml").write_text(text)
    load = AuctionLoad(spark, str(tmp_path / "tables"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        load.run(str(tmp_path / "stage"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = {(r.doc_id, r.pos): r for r in load.announcements.read().collect()}
    assert set(rows) == {(i, 1) for i in range(300)} | {(300, 2)}
    r = rows[7, 1]
    assert (r.security_type, r.cusip, str(r.maturity_date), str(r.offering_amount)) == ("Bill & Note", None, "2024-02-29", "7.50")
    assert {r.doc_id for r in load.bad_documents.read().collect()} == {301, 302, None}
    assert sorted(r.pos for r in load.bad_announcements.read().collect()) == [0, 1]


def test_resent_files_replace_rows_only_if_changed(spark, tmp_path):
    def deliver(name, files):
        for file, lines in files.items():
            path = tmp_path / name / "trips" / file
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text("".join(f"{line}\n" for line in lines))
        return str(tmp_path / name)

    trips = ResentTrips(spark, str(tmp_path / "tables"))
    first = deliver("first", {"a.csv": ["1", "2", "bad"], "b.csv": ["3", "4"], "c.csv": ["5"]})
    # File b has the same lines in another order, file c lost all of them, and d is new.
    second = deliver("second", {"a.csv": ["1", "2", "bad"], "b.csv": ["4", "3"], "c.csv": [], "d.csv": ["6"]})
    assert trips.load(first) == 3 and trips.load(second) == 3
    want = [("a", 1, 1, 1), ("a", 2, 1, 2), ("b", 1, 2, 4), ("b", 2, 2, 3), ("d", 1, 2, 6)]
    for again in (False, True):
        assert not again or trips.load(second) == 0
        got = trips.read().select(F.substring("file_name", 7, 1), "file_row_number", "delivery", TRIP_FIELDS[0][0]).collect()
        assert sorted(tuple(r) for r in got) == want
    assert [r.line for r in trips.rejected().collect()] == ["bad"]


def test_backslash_escapes_any_character(spark):
    lines = spark.createDataFrame([("x\\\u2028y,z",), ("a\\,b\\\\,\"q\"\" \"",)], "line string")
    assert [r[0] for r in lines.select(clean_fields(F.col("line"))).collect()] == [["x\u2028y", "z"], ["a,b\\", 'q" ']]


def test_csv_types_are_the_narrowest_that_fit(spark):
    lines = ["1,1,2024-01-01 00:00:00,,x", "-2,1.5,2024-01-02T00:00:00,,1", "3,,2024-13-01 00:00:00", "99999999999999999999,2"]
    rows = csv_schema(spark.createDataFrame([(x,) for x in lines], "line string")).orderBy("position").collect()
    assert [(r.type, r.nullable, r.n_values) for r in rows] == [
        ("double", False, 4), ("double", True, 3), ("string", True, 3), ("string", True, 0), ("string", True, 2)]
    assert (rows[0].n_bigint, rows[2].n_timestamp) == (3, 2)


def test_json_paths_and_types(spark):
    docs = ['{"a": 1, "b": {"c": null}, "d": [1, "x", null]}', '{"a": 2.5, "b": {"c": null, "e": [[]]}, "d": []}', '{"a": 3, "b": {}, "f": true}']
    rows = json_schema(spark.createDataFrame([(d,) for d in docs], "t string").select(F.parse_json("t").alias("doc"))).collect()
    assert {r.path: (r.type, r.nullable, r.n_values) for r in rows} == {
        "a": ("double", False, 3), "b": ("object", False, 3), "b.c": (None, True, 0), "b.e": ("array", True, 1), "b.e[]": ("array", False, 1),
        "d": ("array", True, 2), "d[]": ("variant", True, 2), "f": ("boolean", True, 1)}


def test_curve_layout_keeps_rows_and_serves_both_columns(spark, tmp_path):
    table = spark.range(4000).select("id", (F.col("id") % 97).alias("day"), F.md5(F.col("id").cast("string")).alias("customer"))
    stored = spark.read.parquet(curve_rewrite(table, ["day", "customer"], str(tmp_path / "curve"), 64))
    assert stored.exceptAll(table).isEmpty() and stored.count() == 4000
    files = [(r.lo, r.hi) for r in stored.groupBy(F.col("_metadata.file_path")).agg(F.min("day").alias("lo"), F.max("day").alias("hi")).collect()]
    days = [r.day for r in table.collect()]
    share = read_share(stored, "day").first()
    assert (share.n_rows, share.n_files) == (4000, len(files))
    assert math.isclose(share.read_share, sum(lo <= d <= hi for d in days for lo, hi in files) / len(files) / len(days))
    assert share.read_share < 0.2 and read_share(stored, "customer").first().read_share < 0.2


def test_differences_of_a_copy(spark):
    schema = "k int, a string, b string, x double"
    rows = [(i, "a", None, float("nan")) for i in range(500)] + [(1, "twice", "b", 1.0)] * 2 + [(None, None, None, None)]
    source = spark.createDataFrame(rows, schema)
    assert different_rows(source, source.repartition(5), "k").isEmpty()
    # In the copy, row 7 has its value in the other column, one of two equal rows is lost, and a row without a key is added.
    changed = [(7, None, "a", float("nan")) if r[0] == 7 else r for r in rows[:-2]] + [rows[-1]] * 2
    got = different_rows(source, spark.createDataFrame(changed, schema), "k").collect()
    assert {tuple(r) for r in got} == {("7", 1, 1), ("1", 1, 0), (None, 0, 1)}


def test_numbering_never_shuffles_the_lines(spark):
    lines = spark.range(100).selectExpr("concat('f', id div 50) _path", "id div 25 _block", "id _rid")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = with_line_numbers(lines)
        assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
        assert {(r["_rid"], r["line_no"]) for r in numbered.collect()} == {(i, i % 50 + 1) for i in range(100)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
