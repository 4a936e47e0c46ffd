"""Stop later filters from being re-derived below an expensive projection.

Catalyst pushes a filter below a projection by substituting the projected
expressions into the condition; for a costly parse (regular expressions over
every record) that evaluates the parse twice, and before any repartition.
Passing the rows through a one-element ``inline`` generator makes every
column a generator output, which a filter cannot be pushed beneath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
