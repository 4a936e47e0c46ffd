"""Connected components of a large sparse graph, by alternating stars."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.session import materialize


#: Edges that one task links in memory.
TASK_EDGES = 1_000_000


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of one task by links from each vertex to its smallest one."""
    parent: dict[int, int] = {}

    def root(v: int) -> int:
        top = v
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[v] != top:
            parent[v], v = top, parent[v]
        return top

    names = None
    for batch in batches:
        names = batch.schema
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    if parent:
        yield _links(parent, root, names)


def _links(parent, root, schema) -> pa.RecordBatch:
    found = [(v, r) for v in list(parent) if (r := root(v)) != v]
    return pa.RecordBatch.from_arrays(
        [pa.array([v for v, _ in found], pa.int64()), pa.array([r for _, r in found], pa.int64())], schema=schema)


def components(edges: DataFrame) -> DataFrame:
    """Name each vertex's component by its smallest vertex.

    ``edges`` holds two bigint columns, in either order; loops and repeats are
    allowed.  Returns ``vertex``, ``component``, one row per vertex that differs
    from its component's name.

    Tasks of ``TASK_EDGES`` edges each first link what they see to its smallest
    vertex.  If there are several tasks, rounds follow that hang every vertex's
    larger and smaller neighbours on its smallest one.  Paths shrink
    geometrically; each round is written to shared storage, so neither lineage nor
    a lost executor repeats earlier rounds.
    """
    a, b = edges.columns
    down = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("vertex"), F.least(a, b).alias("component"))
    down = materialize(down, "edges")
    tasks = 1 + down.count() // TASK_EDGES
    state, before = materialize(down.coalesce(tasks).mapInArrow(_forest, "vertex bigint, component bigint"), "stars"), None
    if tasks == 1:
        return state
    while True:
        mark = state.agg(F.count("*"), F.bit_xor(F.xxhash64("vertex", "component"))).first()
        if mark == before:
            return state
        before = mark
        both = state.union(state.select("component", "vertex")).toDF("vertex", "other")
        lowest = both.groupBy("vertex").agg(F.least("vertex", F.min("other")).alias("component"))
        large = (both.join(lowest, "vertex").where("other > vertex")
                 .select(F.col("other").alias("vertex"), "component").distinct())
        least = large.groupBy("vertex").agg(F.min("component").alias("lowest"))
        small = large.join(least, "vertex").select(
            F.explode(F.array(F.struct("vertex", F.col("lowest").alias("component")),
                              F.struct(F.col("component").alias("vertex"), F.col("lowest").alias("component"))))
            .alias("link")).select("link.*").where("vertex != component").distinct()
        state = materialize(small, "stars")
