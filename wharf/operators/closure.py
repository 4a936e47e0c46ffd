"""Transitive closures of a directed graph: by shortest chain, and by earliest time.

For chain lengths, breadth-first expansion: each round joins the newest frontier to the edges
and keeps only (source, target) pairs not reached before (a left anti-join),
so every pair is found first at its fewest hops and cycles stop on their own.
The loop ends when a round adds nothing.  Each round's result is
checkpointed to the shared checkpoint folder, which keeps the plan short and
lets a lost executor recompute from the last round, not from the start.

For times, a chain holds from the time of its latest edge on, and a pair from the
earliest time of all its chains, however long they are.  A pair found may improve
later, so each round goes on from the pairs that the last one improved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.session import checkpoint_root


def transitive_closure(edges: DataFrame, src: str = "src", dst: str = "dst",
                       max_rounds: int | None = None) -> DataFrame:
    """All (src, dst, depth) with a path from src to dst; depth = fewest edges.

    ``edges`` holds (src, dst) pairs; duplicates are ignored.  ``max_rounds``
    only guards against runaway input and raises if reached, never truncates.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()
    e = e.checkpoint()
    frontier = e.withColumn("depth", F.lit(1)).checkpoint()
    steps = [frontier]
    depth = 1
    while True:
        depth += 1
        step = (frontier.select("src", F.col("dst").alias("mid"))
                .join(e.select(F.col("src").alias("mid"), "dst"), "mid")
                .select("src", "dst").distinct()
                .join(reduce(DataFrame.unionByName, steps), ["src", "dst"], "left_anti")
                .withColumn("depth", F.lit(depth))
                .checkpoint())
        if step.isEmpty():
            break
        steps.append(step)
        frontier = step
        if max_rounds is not None and depth >= max_rounds:
            raise RuntimeError(f"closure did not converge within {max_rounds} rounds")
    return reduce(DataFrame.unionByName, steps).select(F.col("src").alias(src), F.col("dst").alias(dst), "depth")


def earliest_closure(edges: DataFrame, src: str = "src", dst: str = "dst", since: str = "since") -> DataFrame:
    """All (src, dst, since) with a path from src to dst; since = when the first path was complete.

    ``edges`` holds (src, dst, since) rows in any number; a path is complete with its
    latest edge.  Every round only passes on improved pairs, and a pair's time can only
    fall to another edge's time, so cycles end on their own.
    """
    checkpoint_root(edges.sparkSession)
    e = (edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(since).alias("since"))
         .groupBy("src", "dst").agg(F.min("since").alias("since")).checkpoint())
    best = improved = e
    while True:
        found = (improved.select("src", F.col("dst").alias("mid"), F.col("since").alias("so_far"))
                 .join(e.select(F.col("src").alias("mid"), "dst", "since"), "mid")
                 .groupBy("src", "dst").agg(F.min(F.greatest("so_far", "since")).alias("found")))
        both = best.join(found, ["src", "dst"], "full").checkpoint()
        better = F.col("since").isNull() | (F.col("found") < F.col("since"))
        improved = both.where(better).select("src", "dst", F.col("found").alias("since"))
        if improved.isEmpty():
            return best.select(F.col("src").alias(src), F.col("dst").alias(dst), F.col("since").alias(since))
        best = both.select("src", "dst", F.least("since", "found").alias("since"))
