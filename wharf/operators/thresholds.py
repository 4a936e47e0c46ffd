"""First crossing of cumulative thresholds within periods.

Given usage already summed per (entity, period, instant), a running sum over
the instants of each (entity, period) is compared with every threshold of the
entity; the crossing is the earliest instant whose running total reaches it.
The window only ever sees pre-aggregated rows (one per entity and instant),
so a hot entity costs one row per instant, not one per usage record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(usage: DataFrame, entity: str, period: str, instant: str,
                   amount: str, out: str = "used") -> DataFrame:
    w = (Window.partitionBy(entity, period).orderBy(instant)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return usage.withColumn(out, F.sum(amount).over(w))


def first_crossings(totals: DataFrame, thresholds: DataFrame, entity: str, period: str,
                    instant: str, used: str, reached) -> DataFrame:
    """One row per threshold row and period reached, with the first instant.

    ``reached(used_column)`` is the crossing condition; it may also refer to
    columns of ``thresholds``.  The earliest qualifying instant and its total
    are taken together as the minimum of an (instant, total) struct.
    """
    joined = totals.join(thresholds, entity).where(reached(F.col(used)))
    keys = [entity, period] + [c for c in thresholds.columns if c != entity]
    first = F.min(F.struct(F.col(instant).alias("at"), F.col(used).alias("used")))
    return (joined.groupBy(*keys).agg(first.alias("_first"))
            .select(*keys, F.col("_first.at").alias(instant), F.col("_first.used").alias(used)))
