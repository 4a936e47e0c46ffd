"""Top-k selection, globally and per group.

Global top-k is ``orderBy(...).limit(k)``, which Spark plans as a partial
top-k in every task followed by one merge of at most ``k`` rows per task.
Per-group top-k filters ``row_number() <= k``; Spark inserts a partial group
limit before the shuffle, so a hot group ships at most ``k`` rows per task.
Orderings must be total (break every tie) so results are repeatable.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))
