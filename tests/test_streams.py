"""Stream jobs: late metering rows move crossings; station counts survive restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from wharf.streaming.alerts import QuotaAlertFeed

SCHEMA = ("warehouse_id bigint, warehouse_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
          "credits_used decimal(18,4), credits_used_compute decimal(18,4), credits_used_cloud_services decimal(18,4)")


def rows(hours_credits):
    out = []
    for h, c in hours_credits:
        t = dt.datetime(2024, 1, 1, h)
        out.append((1, "wh_a", t, t + dt.timedelta(hours=1), Decimal(c), Decimal(c), Decimal("0")))
    return out


def test_alert_feed_reports_once_and_corrects_once(spark, tmp_path):
    # Made-up monitor setup: the account's quota is 100, with alerts at 50 and 90 percent.
    monitors = spark.createDataFrame([("M", 100)], "monitor_name string, credit_quota bigint")
    triggers = spark.createDataFrame([("M", 50, "notify"), ("M", 90, "suspend")], "monitor_name string, pct int, action string")
    assignments = spark.createDataFrame([(1, None, "M")], "seq bigint, warehouse_name string, monitor_name string")
    source = str(tmp_path / "metering")
    job = QuotaAlertFeed(spark, source, spark.createDataFrame([], SCHEMA).schema, str(tmp_path / "work"), monitors, triggers, assignments)

    def sent():
        job.run()
        return sorted((r.action, r.event, r.crossed_at.hour, r.used_at_crossing) for r in job.read().collect())

    spark.createDataFrame(rows([(3, "30"), (5, "30")]), SCHEMA).write.parquet(f"{source}/a")
    first = [("notify", "reached", 5, Decimal("60"))]
    assert sent() == first
    spark.createDataFrame(rows([(1, "25"), (9, "10")]), SCHEMA).write.parquet(f"{source}/b")
    second = [("notify", "moved", 3, Decimal("55")), *first, ("suspend", "reached", 9, Decimal("95"))]
    assert sent() == second
    assert sent() == second
