"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4) if abs(v) < 1e12 else float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def assert_same(spark_df, con, sql: str, columns=None):
    cols = columns or spark_df.columns
    got = rows_of(tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect())
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    want = rows_of(tuple(r[i] for i in idx) for r in rel.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
