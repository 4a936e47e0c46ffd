"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import os

from tests.conftest import data_dir
from wharf.plans import items, reports, transactions, trips, usage


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def root():
    return os.path.join(data_dir(), "sf0.01")


def test_date_range_bounds_reach_the_scan(spark):
    p = plan(transactions.transactions_date_range(spark, root()))
    assert "GreaterThanOrEqual(txn_date,2020-09-14)" in p and "LessThanOrEqual(txn_date,2020-10-15)" in p


def test_masked_name_is_not_read(spark):
    scan = [l for l in plan(reports.governed_preview(spark, root())).splitlines() if l.startswith("ReadSchema")]
    assert scan and all("c_name" not in l for l in scan)


def test_jvm_only_parsing(spark):
    for df in (trips.accepted_trips(spark, root()), usage.quota_crossings(spark, root()),
               reports.governed_nation_sales(spark, root())):
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_parse_filter_stays_above_the_parse(spark):
    p = plan(trips.accepted_trips(spark, root()))
    scan_filters = [l for l in p.splitlines() if l.startswith("Condition") and "regexp_extract_all" in l]
    assert not scan_filters and "Generate" in p


def test_per_store_top_k_limits_before_the_shuffle(spark):
    assert "WindowGroupLimit" in plan(items.top_items_per_store(spark, root()))


def test_report_pre_aggregates_line_items(spark):
    p = plan(reports.governed_nation_sales(spark, root()))
    assert p.count("HashAggregate") >= 4
