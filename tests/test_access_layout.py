"""Closure on cycles and diamonds; clustering laws; grant coverage rules."""

from __future__ import annotations

import datetime as dt
import os


from tests.conftest import data_dir
from wharf.operators.closure import transitive_closure
from wharf.operators.layout import cluster_rewrite, piece_ranges, pieces_overlapping
from wharf.plans import access, transactions


def test_closure_cycles_and_diamonds(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "c"), ("c", "a"), ("c", "d"), ("a", "b")],
                                  "src string, dst string")
    got = {(r.src, r.dst): r.depth for r in transitive_closure(edges).collect()}
    assert got[("a", "c")] == 1 and got[("a", "d")] == 2 and got[("a", "a")] == 2
    assert got[("b", "b")] == 3 and ("d", "a") not in got


def test_future_and_all_tables_and_usage(spark):
    # Made-up grant statements for the test.
    grants = spark.createDataFrame([
        (1, "USAGE", "DATABASE", "D", "ROLE", "r1"), (2, "USAGE", "SCHEMA", "D.S", "ROLE", "R1"),
        (5, "SELECT", "ALL_TABLES", "D.S", "ROLE", "R1"), (6, "INSERT", "FUTURE_TABLES", "D.S", "ROLE", "R1"),
        (7, "USAGE", "ROLE", "r1", "USER", "u1"), (8, "ALL", "TABLE", "D.S.OLD", "ROLE", "R2"),
        (9, "USAGE", "ROLE", "R2", "USER", "U2")],
        "seq bigint, privilege string, granted_on string, object_name string, granted_to string, grantee_name string")
    objects = spark.createDataFrame([
        (0, "D", "DATABASE", None), (0, "D.S", "SCHEMA", "D"), (3, "D.S.OLD", "TABLE", "D.S"),
        (10, "D.S.NEW", "TABLE", "D.S")], "created_seq bigint, object_name string, kind string, parent string")
    got = {tuple(r) for r in access.effective_privileges_from(grants, objects).collect()}
    assert ("USER", "U1", "D.S.OLD", "SELECT") in got and ("USER", "U1", "D.S.NEW", "INSERT") in got
    assert ("USER", "U1", "D.S.NEW", "SELECT") not in got and ("USER", "U1", "D.S.OLD", "INSERT") not in got
    assert not any(p[1] == "U2" for p in got)


def test_clustered_copy_same_rows_fewer_pieces(spark, tmp_path):
    root = os.path.join(data_dir(), "sf0.01")
    src = spark.read.parquet(f"{root}/txn_records.parquet")
    path = cluster_rewrite(src, "txn_date", str(tmp_path / "clustered"), pieces=8)
    new = spark.read.parquet(path)
    assert transactions.date_range(new).exceptAll(transactions.date_range(src)).count() == 0
    assert transactions.date_range(src).exceptAll(transactions.date_range(new)).count() == 0
    lo, hi = dt.date(2020, 9, 14), dt.date(2020, 10, 15)
    before = pieces_overlapping(piece_ranges(spark, f"{root}/txn_records.parquet", "txn_date", 1024), lo, hi).first()[0]
    after = pieces_overlapping(piece_ranges(spark, path, "txn_date", 1024), lo, hi).first()[0]
    assert after < before
    depth = {r.layout: r for r in transactions.txn_clustering_depth(spark, root).collect()}
    assert depth["after"].max_depth <= 2 < depth["before"].max_depth
