"""Generated transactions: ranges, uniqueness and independence from partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wharf.plans.generate import generate_transactions, value_counts


def test_ranges_and_partition_independence(spark):
    a = generate_transactions(spark, 20000, seed=7, partitions=3)
    b = generate_transactions(spark, 20000, seed=7, partitions=11)
    assert a.exceptAll(b).count() == 0
    s = a.agg(F.min("txn_date"), F.max("txn_date"), F.min("quantity"), F.max("quantity"),
              F.min("price"), F.max("price"), F.count_distinct("txn_id"),
              F.min(F.length("country_cd")), F.max(F.length("country_cd"))).first()
    assert s[0] == dt.date(2020, 10, 15) - dt.timedelta(days=500)
    assert s[1] == dt.date(2020, 10, 14)
    assert (s[2], s[3], int(s[4]), int(s[5])) == (1, 10, 1, 200)
    assert s[6] == 20000 and s[7] == s[8] == 2
    assert a.where(~F.col("txn_id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).count() == 0
    assert generate_transactions(spark, 100, seed=8).exceptAll(generate_transactions(spark, 100, seed=7)).count() == 100


def test_value_counts_hold_values_of_either_table(spark):
    made, kept = generate_transactions(spark, 2000), generate_transactions(spark, 100, seed=7)
    counts = value_counts(made, kept)
    totals = counts.groupBy("column_name").agg(F.sum("n_generated"), F.sum("n_existing")).collect()
    assert {tuple(r)[1:] for r in totals} == {(2000, 100)} and len(totals) == 4
    assert counts.where("column_name = 'quantity'").count() == 10
