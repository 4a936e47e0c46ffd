"""Metering cost reports and resource-monitor quota analysis.

``metering_history`` holds hourly credit use per warehouse.  Monitors have a
credit quota per calendar month; triggers name a percent of quota and the
action due.  Assignments are statements in ``seq`` order: per warehouse
(names ignore case) the latest wins, and the latest assignment without a
warehouse names the account monitor, which counts all usage.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.dates import month_start
from wharf.operators.thresholds import first_crossings, running_totals
from wharf.sources.tables import read_table

# Assumed price of one credit, in dollars.
CREDIT_PRICE = Decimal("3.00")
# Reference time and look-back of the trailing-cost report.
TRAILING_AS_OF = "2024-03-01 00:00:00"
TRAILING_DAYS = 30


def price(credits: Column, credit_price: Decimal = CREDIT_PRICE) -> Column:
    return F.lit(credit_price) * credits


def cost_detail(spark: SparkSession, root: str, credit_price: Decimal = CREDIT_PRICE) -> DataFrame:
    """Every metering interval priced, newest first."""
    m = read_table(spark, root, "metering_history")
    return (m.select("warehouse_name", "start_time", "end_time", "credits_used",
                     price(F.col("credits_used"), credit_price).alias("dollars_used"))
            .orderBy(F.col("start_time").desc()))


def cost_trailing_30d(spark: SparkSession, root: str, as_of: str = TRAILING_AS_OF,
                      days: int = TRAILING_DAYS, credit_price: Decimal = CREDIT_PRICE) -> DataFrame:
    """Compute credits and dollars per warehouse since ``as_of`` minus ``days``."""
    m = read_table(spark, root, "metering_history")
    since = F.timestamp_add("DAY", F.lit(-days), F.lit(as_of).cast("timestamp_ntz"))
    return (m.where(F.col("start_time") >= since)
            .groupBy("warehouse_name")
            .agg(F.sum("credits_used_compute").alias("credits_used_compute_30days"))
            .withColumn("dollars_used_30days",
                        price(F.col("credits_used_compute_30days"), credit_price))
            .orderBy(F.col("credits_used_compute_30days").desc()))


def monthly_warehouse_cost(spark: SparkSession, root: str,
                           credit_price: Decimal = CREDIT_PRICE) -> DataFrame:
    m = read_table(spark, root, "metering_history")
    return (m.groupBy("warehouse_name",
                      F.trunc(F.col("start_time").cast("date"), "month").alias("month"))
            .agg(F.sum("credits_used").alias("credits_used"))
            .withColumn("dollars_used", price(F.col("credits_used"), credit_price)))


def daily_warehouse_credits(spark: SparkSession, root: str) -> DataFrame:
    m = read_table(spark, root, "metering_history")
    return (m.groupBy("warehouse_name", F.col("start_time").cast("date").alias("usage_date"))
            .agg(F.count(F.lit(1)).alias("metered_hours"),
                 F.sum("credits_used").alias("credits_used"),
                 F.sum("credits_used_compute").alias("credits_used_compute"),
                 F.sum("credits_used_cloud_services").alias("credits_used_cloud_services")))


def current_assignments(assignments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(warehouse key -> own monitor) and the one-row account monitor frame."""
    keyed = assignments.withColumn("wh_key", F.upper(F.col("warehouse_name")))
    own = (keyed.where(F.col("wh_key").isNotNull())
           .groupBy("wh_key").agg(F.max_by("monitor_name", "seq").alias("monitor_name")))
    account = (keyed.where(F.col("wh_key").isNull())
               .agg(F.max_by("monitor_name", "seq").alias("account_monitor")))
    return own, account


def month_of(ts: Column) -> Column:
    return month_start(ts)


def monitor_hourly_usage(metering: DataFrame, assignments: DataFrame) -> DataFrame:
    """Credits per (monitor, month, hour) for currently assigned monitors.

    Metering is summed per warehouse and hour before it meets the (small)
    assignment map, so the account monitor's all-rows share never becomes a
    hot shuffle key; the union then re-sums per monitor and hour.
    """
    return usage_of_monitors(warehouse_hourly_usage(metering), assignments)


def warehouse_hourly_usage(metering: DataFrame) -> DataFrame:
    """Credits per warehouse key and hour."""
    return (metering.groupBy(F.upper("warehouse_name").alias("wh_key"), "start_time")
            .agg(F.sum("credits_used").alias("credits")))


def usage_of_monitors(hourly: DataFrame, assignments: DataFrame) -> DataFrame:
    """Credits per (monitor, month, hour) from those per warehouse and hour."""
    own, account = current_assignments(assignments)
    # The account monitor already counts every warehouse, its own ones too.
    account_monitor = account.scalar()
    by_own = (hourly.join(own.where(~F.col("monitor_name").eqNullSafe(account_monitor)), "wh_key")
              .select("monitor_name", "start_time", "credits"))
    by_account = (hourly.groupBy("start_time").agg(F.sum("credits").alias("credits"))
                  .select(account_monitor.alias("monitor_name"), "start_time", "credits")
                  .where(F.col("monitor_name").isNotNull()))
    return (by_own.unionByName(by_account)
            .groupBy("monitor_name", "start_time").agg(F.sum("credits").alias("credits"))
            .withColumn("period_month", month_of(F.col("start_time"))))


def crossings_from_hourly(hourly: DataFrame, monitors: DataFrame, triggers: DataFrame) -> DataFrame:
    totals = running_totals(hourly, "monitor_name", "period_month", "start_time", "credits", "used")
    limits = (triggers.join(monitors, "monitor_name")
              .select("monitor_name", "pct", "action", "credit_quota"))
    reached = lambda used: used * 100 >= F.col("credit_quota") * F.col("pct")
    out = first_crossings(totals, limits, "monitor_name", "period_month", "start_time", "used", reached)
    return out.select("monitor_name", "period_month", "pct", "action",
                      F.col("start_time").alias("crossed_at"),
                      F.col("used").cast("decimal(28,4)").alias("used_at_crossing"))


def quota_crossings(spark: SparkSession, root: str) -> DataFrame:
    """First hour each monitor reaches each trigger in each calendar month."""
    hourly = monitor_hourly_usage(read_table(spark, root, "metering_history"),
                                  read_table(spark, root, "monitor_assignments"))
    return crossings_from_hourly(hourly, read_table(spark, root, "resource_monitors"),
                                 read_table(spark, root, "monitor_triggers"))


def quota_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Each metered warehouse with its own monitor (or NULL) and the account monitor."""
    m = read_table(spark, root, "metering_history")
    own, account = current_assignments(read_table(spark, root, "monitor_assignments"))
    per_wh = m.groupBy("warehouse_name").agg(F.sum("credits_used").alias("credits_used"))
    return (per_wh.withColumn("wh_key", F.upper("warehouse_name"))
            .join(own, "wh_key", "left")
            .select("warehouse_name", "monitor_name", account.scalar().alias("account_monitor"),
                    F.col("credits_used").cast("decimal(28,4)").alias("credits_used")))


def unmonitored_warehouses(spark: SparkSession, root: str) -> DataFrame:
    return (quota_coverage(spark, root).where(F.col("monitor_name").isNull())
            .select("warehouse_name", "credits_used"))


def monthly_monitor_usage(spark: SparkSession, root: str) -> DataFrame:
    hourly = monitor_hourly_usage(read_table(spark, root, "metering_history"),
                                  read_table(spark, root, "monitor_assignments"))
    monitors = read_table(spark, root, "resource_monitors")
    return (hourly.groupBy("monitor_name", "period_month")
            .agg(F.sum("credits").cast("decimal(28,4)").alias("credits_used"))
            .join(monitors, "monitor_name")
            .select("monitor_name", "period_month", "credits_used", "credit_quota",
                    (F.col("credits_used").cast("double") * 100
                     / F.col("credit_quota").cast("double")).alias("pct_used")))


def suspended_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Per assigned warehouse and month, when its monitor first required suspension."""
    crossings = quota_crossings(spark, root)
    own, _ = current_assignments(read_table(spark, root, "monitor_assignments"))
    suspend = (crossings.where(F.col("action").isin("suspend", "suspend_immediate"))
               .groupBy("monitor_name", "period_month")
               .agg(F.min(F.when(F.col("action") == "suspend", F.col("crossed_at"))).alias("suspend_at"),
                    F.min(F.when(F.col("action") == "suspend_immediate",
                                 F.col("crossed_at"))).alias("suspend_immediate_at")))
    return (own.join(suspend, "monitor_name")
            .select(F.col("wh_key").alias("warehouse_name"), "period_month", "monitor_name",
                    "suspend_at", "suspend_immediate_at"))


# Reference SQL (DuckDB, tables as views under their names) for the reports above.
COST_DETAIL_SQL = """
SELECT warehouse_name, start_time, end_time, credits_used,
       CAST(CAST(3.00 AS DECIMAL(3,2)) * credits_used AS DECIMAL(22,6)) AS dollars_used
FROM metering_history
"""

COST_TRAILING_30D_SQL = """
SELECT warehouse_name, CAST(SUM(credits_used_compute) AS DECIMAL(28,4)) AS credits_used_compute_30days,
       CAST(CAST(3.00 AS DECIMAL(3,2)) * SUM(credits_used_compute) AS DECIMAL(32,6)) AS dollars_used_30days
FROM metering_history
WHERE start_time >= TIMESTAMP '2024-03-01 00:00:00' - INTERVAL 30 DAY
GROUP BY warehouse_name
"""

MONTHLY_WAREHOUSE_COST_SQL = """
SELECT warehouse_name, CAST(date_trunc('month', start_time) AS DATE) AS month,
       CAST(SUM(credits_used) AS DECIMAL(28,4)) AS credits_used,
       CAST(CAST(3.00 AS DECIMAL(3,2)) * SUM(credits_used) AS DECIMAL(32,6)) AS dollars_used
FROM metering_history GROUP BY 1, 2
"""

DAILY_WAREHOUSE_CREDITS_SQL = """
SELECT warehouse_name, CAST(start_time AS DATE) AS usage_date, COUNT(*) AS metered_hours,
       CAST(SUM(credits_used) AS DECIMAL(28,4)) AS credits_used,
       CAST(SUM(credits_used_compute) AS DECIMAL(28,4)) AS credits_used_compute,
       CAST(SUM(credits_used_cloud_services) AS DECIMAL(28,4)) AS credits_used_cloud_services
FROM metering_history GROUP BY 1, 2
"""

CURRENT_ASSIGNMENTS_SQL = """
own AS (SELECT upper(warehouse_name) AS wh_key, arg_max(monitor_name, seq) AS monitor_name
        FROM monitor_assignments WHERE warehouse_name IS NOT NULL GROUP BY 1),
account AS (SELECT arg_max(monitor_name, seq) AS account_monitor
            FROM monitor_assignments WHERE warehouse_name IS NULL)
"""

MONITOR_USAGE_SQL = f"""
{CURRENT_ASSIGNMENTS_SQL},
usage AS (
  SELECT o.monitor_name, m.start_time, m.credits_used FROM metering_history m
  JOIN own o ON upper(m.warehouse_name) = o.wh_key
  WHERE o.monitor_name IS DISTINCT FROM (SELECT account_monitor FROM account)
  UNION ALL
  SELECT a.account_monitor, m.start_time, m.credits_used FROM metering_history m, account a
  WHERE a.account_monitor IS NOT NULL),
hourly AS (SELECT monitor_name, CAST(date_trunc('month', start_time) AS DATE) AS period_month,
                  start_time, SUM(credits_used) AS credits FROM usage GROUP BY 1, 2, 3)
"""

QUOTA_CROSSINGS_SQL = f"""
WITH {MONITOR_USAGE_SQL},
totals AS (SELECT *, SUM(credits) OVER (PARTITION BY monitor_name, period_month ORDER BY start_time
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS used FROM hourly),
hits AS (SELECT t.monitor_name, t.period_month, g.pct, g.action, t.start_time, t.used
         FROM totals t JOIN monitor_triggers g ON g.monitor_name = t.monitor_name
         JOIN resource_monitors r ON r.monitor_name = t.monitor_name
         WHERE t.used * 100 >= r.credit_quota * g.pct)
SELECT monitor_name, period_month, pct, action, MIN(start_time) AS crossed_at,
       CAST(arg_min(used, start_time) AS DECIMAL(28,4)) AS used_at_crossing
FROM hits GROUP BY 1, 2, 3, 4
"""

QUOTA_COVERAGE_SQL = f"""
WITH {CURRENT_ASSIGNMENTS_SQL}
SELECT m.warehouse_name, o.monitor_name, a.account_monitor, CAST(SUM(m.credits_used) AS DECIMAL(28,4)) AS credits_used
FROM metering_history m LEFT JOIN own o ON upper(m.warehouse_name) = o.wh_key CROSS JOIN account a
GROUP BY m.warehouse_name, o.monitor_name, a.account_monitor
"""

UNMONITORED_WAREHOUSES_SQL = f"""
SELECT warehouse_name, credits_used FROM ({QUOTA_COVERAGE_SQL}) WHERE monitor_name IS NULL
"""

MONTHLY_MONITOR_USAGE_SQL = f"""
WITH {MONITOR_USAGE_SQL}
SELECT h.monitor_name, h.period_month, CAST(SUM(h.credits) AS DECIMAL(28,4)) AS credits_used, r.credit_quota,
       CAST(SUM(h.credits) AS DOUBLE) * 100 / CAST(r.credit_quota AS DOUBLE) AS pct_used
FROM hourly h JOIN resource_monitors r ON r.monitor_name = h.monitor_name
GROUP BY h.monitor_name, h.period_month, r.credit_quota
"""

SUSPENDED_WAREHOUSES_SQL = f"""
WITH c AS ({QUOTA_CROSSINGS_SQL}),
{CURRENT_ASSIGNMENTS_SQL},
s AS (SELECT monitor_name, period_month,
             MIN(CASE WHEN action = 'suspend' THEN crossed_at END) AS suspend_at,
             MIN(CASE WHEN action = 'suspend_immediate' THEN crossed_at END) AS suspend_immediate_at
      FROM c WHERE action IN ('suspend', 'suspend_immediate') GROUP BY 1, 2)
SELECT o.wh_key AS warehouse_name, s.period_month, s.monitor_name, s.suspend_at, s.suspend_immediate_at
FROM own o JOIN s ON s.monitor_name = o.monitor_name
"""


def metering_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Metering rows stored more than once, with their copy count.

    Cost reports count every stored row, so a row loaded twice bills twice;
    this lists such rows (all columns equal) for review.
    """
    m = read_table(spark, root, "metering_history")
    return (m.groupBy(*m.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


METERING_DUPLICATES_SQL = """
SELECT *, COUNT(*) AS copies FROM metering_history GROUP BY ALL HAVING COUNT(*) > 1
"""
