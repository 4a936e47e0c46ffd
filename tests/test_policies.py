"""Role matrix of the report policies, masks and the clone."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wharf.functions.masks import MASKED_TEXT
from wharf.plans import reports


def root():
    return os.path.join(data_dir(), "sf0.01")


def test_role_matrix(spark):
    ds = reports.report_dataset(spark, root())
    seen = {role: ds.read_as("nation", role).count() for role in ("DBA_JUNIOR", "SLS_AMERICAS", "ACCOUNTADMIN")}
    assert seen == {"DBA_JUNIOR": 2, "SLS_AMERICAS": 2, "ACCOUNTADMIN": 0}
    names = ds.read_as("customer", "DBA_JUNIOR").select("c_name").distinct().collect()
    assert [r[0] for r in names] == [MASKED_TEXT]
    clear = ds.read_as("customer", "SLS_AMERICAS").exceptAll(ds.tables["customer"]).count()
    assert clear == 0


def test_hash_mask_properties(spark):
    # Made-up balances: repeated, NULL, negative zero.
    df = spark.createDataFrame([(1, 10.5), (2, 10.5), (3, None), (4, 0.0), (5, -0.0), (6, 99.25)],
                               "c_custkey bigint, c_acctbal double")
    gov = reports.customer_governance()
    masked = {r.c_custkey: r.c_acctbal for r in gov.read_as(
        df.withColumn("c_name", F.lit("x")), "DBA_JUNIOR").collect()}
    assert masked[1] == masked[2] and masked[3] is None and masked[4] == masked[5]
    assert masked[1] != 10.5 and masked[6] != masked[1]


def test_governed_customers_two_roles(spark):
    out = reports.governed_customers(spark, root())
    n = spark.read.parquet(f"{root()}/customer.parquet").count()
    assert out.where("role = 'DBA_JUNIOR'").count() == n
    assert out.where("role = 'SLS_AMERICAS'").drop("role").exceptAll(
        spark.read.parquet(f"{root()}/customer.parquet")).count() == 0
    assert reports.governed_preview(spark, root()).where(F.col("c_name") == MASKED_TEXT).count() == 10


def test_clone_is_independent_and_keeps_policies(spark, tmp_path):
    ds = reports.report_dataset(spark, root())
    clone = reports.clone_dataset(spark, ds, str(tmp_path / "clone"))
    before = reports.nation_sales(ds).orderBy("role", "n_nationkey").collect()
    assert reports.nation_sales(clone).orderBy("role", "n_nationkey").collect() == before
    ent_path = str(tmp_path / "clone" / "region_entitlements")
    reports.append_by_name(spark, ent_path, [("NATION_7", "DBA_JUNIOR")], "country string, sales_mgr_role string")
    clone2 = reports.bind_report_policies({**clone.tables, "region_entitlements": spark.read.parquet(ent_path)})
    assert clone2.read_as("nation", "DBA_JUNIOR").count() == 3
    assert ds.read_as("nation", "DBA_JUNIOR").count() == 2
