"""Input that is valid but unusual, or nearly valid: all of it made up for the tests."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import dataset
from wharf.functions.convert import to_bigint, to_timestamp_ntz
from wharf.functions.csv import clean_fields
from wharf.functions.variant import parse_object
from wharf.functions.xml import parse_children
from wharf.operators.layout import cluster_rewrite
from wharf.operators.policies import JUNIOR_ROLE
from wharf.plans import reports, usage
from wharf.plans.store_sales import parse_sales_lines, sale_day
from wharf.sources.stage import Stage
from wharf.streaming.loads import run_available, stream_files



def test_long_quoted_field(spark):
    text = "a, b" * 50_000
    row = spark.createDataFrame([(f'1,"{text}",2',)], "line string").select(clean_fields(F.col("line")).alias("f")).first()
    assert row["f"] == ["1", text, "2"]


def test_numbers_and_times_are_strict(spark):
    df = spark.createDataFrame([("1\r",), ("12",)], "t string").select(to_bigint(F.col("t")).alias("v"))
    assert [r["v"] for r in df.collect()] == [None, 12]
    times = ["2024-01-01 00:00:00.5", "2024-01-01 00:00:00.1234567", "2024-01-01T00:00:00", "2024-01-01 00:00:00.125"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(to_timestamp_ntz(F.col("t")).isNotNull().alias("v"))
    assert [r["v"] for r in df.collect()] == [False, False, True, True]


def test_json_document_is_one_whole_object(spark):
    texts = ['{"id":1}', ' {"id":1}\n', '{"id":1} junk', '{"id":1}{"id":2}', '{"id":1},{"id":2}', '{"id":1}]', '[1]', '{"id":', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.to_json(parse_object(F.col("t"))).alias("v"))
    assert [r["v"] for r in df.collect()] == ['{"id":1}'] * 2 + [None] * 7


def test_declared_xml_encoding(spark):
    texts = [f'<?xml version="1.0" encoding="{e}"?><r><a><b>Ñandú</b></a></r>' for e in ("ISO-8859-1", "UTF-16", "UTF-8")]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_children(F.col("t"), ["b"]).alias("p"))
    assert [r["p"]["children"][0]["b"] for r in df.collect()] == ["Ñandú"] * 3


def test_sales_lines_that_do_not_conform_are_rejected(spark):
    # Lines made up for the test: quotes beside a comma, a word for a number, a text that is too long.
    lines = ['1,01/02/2024,7,"Joe ""J"", Bar"', "2,01/02/2024,seven", f"3,01/02/2024,7,{'x' * 256}"]
    rows = parse_sales_lines(spark.createDataFrame([(l,) for l in lines], "line string"), ()).collect()
    assert [r["rejected"] for r in rows] == [False, True, True]
    assert rows[0]["store_name"] == 'Joe "J", Bar' and rows[0]["sales"] is None
    assert rows[1]["reason"].startswith("store_number") and rows[2]["reason"].startswith("store_name")


def test_sale_days(spark):
    texts = ["02/29/2024", "2024-02-29", "02/30/2024", "2/3/2024", "2024-02-29 ", "", None]
    days = spark.createDataFrame([(t,) for t in texts], "t string").select(sale_day(F.col("t")).alias("d")).collect()
    assert [str(r["d"]) for r in days] == ["2024-02-29"] * 2 + ["None"] * 5


def test_old_files_are_loaded(spark, tmp_path):
    stage, seen = tmp_path / "stage", []
    stage.mkdir()
    for name, age in (("a", 0), ("b", 10), ("c", 0)):
        (stage / f"{name}.txt").write_text(name)
        time = (stage / f"{name}.txt").stat().st_mtime - age * 86_400
        os.utime(stage / f"{name}.txt", (time, time))
        run_available(stream_files(Stage(spark, str(stage)), "text", "", 1),
                      lambda batch, _: seen.extend(r["value"] for r in batch.collect()), str(tmp_path / "checkpoint"))
    assert sorted(seen) == ["a", "b", "c"]


def test_account_monitor_counts_its_own_warehouse_once(spark):
    metering = spark.sql("select 'W' warehouse_name, timestamp_ntz'2024-01-01 00:00:00' start_time, cast(10 as decimal(18,4)) credits_used")
    assignments = spark.createDataFrame([(1, None, "M"), (2, "w", "M")], "seq bigint, warehouse_name string, monitor_name string")
    rows = usage.monitor_hourly_usage(metering, assignments).collect()
    assert [(r["monitor_name"], r["credits"]) for r in rows] == [("M", 10)]


def test_price_keeps_its_digits(spark):
    rows = spark.range(1).select(usage.price(F.lit(Decimal("2.0000")), Decimal("12.125")).alias("p")).collect()
    assert rows[0]["p"] == Decimal("24.25")


def test_clone_keeps_every_mask(spark, tmp_path):
    source = reports.report_dataset(spark, dataset("sf0.01"))
    for ds in (source, reports.clone_dataset(spark, source, str(tmp_path / "clone"))):
        clear = ds.tables["customer"].select("c_custkey", F.col("c_acctbal").alias("clear"))
        seen = ds.read_as("customer", JUNIOR_ROLE).join(clear, "c_custkey")
        assert seen.where("c_acctbal = clear").count() < 0.01 * seen.count()


def test_one_date_spreads_over_files(spark, tmp_path):
    rows = spark.range(20_000).select(F.lit(1).alias("day"), F.col("id").cast("string").alias("key"))
    path = cluster_rewrite(rows, "day", str(tmp_path / "t"), pieces=8, within=("key",))
    assert len(spark.read.parquet(path).inputFiles()) >= 6
