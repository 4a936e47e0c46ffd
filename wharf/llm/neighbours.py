"""Nearest vectors by cosine, through a permutation index.

A few vectors serve as pivots.  Every vector is represented by the order of the
pivots nearest to it, and each pivot has an inverted file: its place in the order
of every vector that it was posted for.  A query reads the files of its own
nearest pivots, ranks vectors by the footrule distance between the orders, and
reranks the best of them by their exact cosine.

The index is built in blocks of vectors and searched by blocks of queries, so
memory stays the same however many there are of either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.session import materialize
from wharf.sources.tables import read_table

#: Pivots, a bounded sample of the vectors, and how many of them a vector is posted under.
PIVOTS = 256
PREFIX = 64
#: Share of a block that is reranked, and the least number of vectors.
RERANKED = 0.2
LEAST_RERANKED = 400
#: Vectors and queries that meet in one block.
BLOCK = 16384
QUERIES = 16384


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _orders(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Place of each pivot (row) in each vector's order (column); PREFIX if not posted."""
    near = -(rows @ pivots.T)
    prefix = min(PREFIX, len(pivots))
    first = np.argpartition(near, prefix - 1, axis=1)[:, :prefix]
    first = np.take_along_axis(first, np.argsort(np.take_along_axis(near, first, 1), axis=1, kind="stable"), 1)
    places = np.full(near.shape, PREFIX, np.uint8)
    np.put_along_axis(places, first, np.arange(prefix, dtype=np.uint8)[None], 1)
    return np.ascontiguousarray(places.T)


def _search(pivots: np.ndarray, count: int) -> Callable:
    """Search each run of equal ``cell``: its queries come first, then its vectors."""

    def nearest(queries: tuple, ids: np.ndarray, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        names, wanted, wanted_files = queries
        rows = _unit(rows)
        files = _orders(rows, pivots)
        most = min(len(ids), max(LEAST_RERANKED, int(RERANKED * len(ids))))
        found: list[tuple[np.ndarray, ...]] = []
        for name, query, order in zip(names, wanted, wanted_files.T, strict=True):
            own = np.flatnonzero(order < PREFIX)
            far = np.maximum(files[own], order[own, None]).sum(0, dtype=np.int32)
            able = np.flatnonzero((far <= np.partition(far, most - 1)[most - 1]) & (ids != name))
            if not len(able):
                continue
            score = rows[able] @ query
            if len(able) > count:
                able = able[score >= np.partition(score, -count)[-count] - 1e-9]
            # Summed row by row, equal vectors get equal scores.
            score = (rows[able] * query).sum(1)
            best = np.lexsort((ids[able], -score))[:count]
            found.append((np.full(len(best), name), ids[able][best], score[best]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, queries = None, None
        held: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {True: [], False: []}

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal queries
            if held[True]:
                names, wanted = (np.concatenate(x) for x in zip(*held[True], strict=True))
                wanted = _unit(wanted)
                queries = names, wanted, _orders(wanted, pivots)
                held[True] = []
            if held[False] and queries:
                yield from nearest(queries, *(np.concatenate(x) for x in zip(*held[False], strict=True)))
            held[False] = []

        for batch in batches:
            cells, is_query, ids = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            rows = batch.column(3).flatten().to_numpy().reshape(len(batch), -1)
            marks = cells * 2 + ~is_query.astype(bool)
            cuts = [0, *(np.flatnonzero(marks[1:] != marks[:-1]) + 1).tolist(), len(batch)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                if cells[a] != cell:
                    yield from close()
                    cell, queries = cells[a], None
                held[bool(is_query[a])].append((ids[a:b], rows[a:b]))
                if sum(len(x) for x, _ in held[False]) >= BLOCK:
                    yield from close()
        yield from close()

    return work


def nearest_vectors(vectors: DataFrame, every: int = 50, count: int = 5) -> DataFrame:
    """The ``count`` nearest other vectors of each one whose ``vec_id`` ``every`` divides.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the cosine in double precision; ties go to
    the smaller id.  A query has fewer rows only if there are fewer candidates.

    Vectors that are null, zero, or hold nulls or numbers that aren't finite take
    no part, nor do rows without an id or with another length than most vectors
    have.  Rows that repeat an id count once; if their vectors differ, the smallest
    in array order counts.
    """
    values = F.col("embedding").cast("array<double>")
    whole = vectors.select(F.col("vec_id").cast("bigint").alias("id"), values.alias("vector")).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    common = whole.groupBy(F.size("vector").alias("size")).agg(F.count_distinct("id").alias("rows")).orderBy(F.desc("rows"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    # One row per id, or copies of a near vector would take the places of others.
    whole = materialize(whole.where(F.size("vector") == common["size"]).groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    sizes = whole.agg(F.count("*").alias("rows"), F.count_if(F.col("id") % every == 0).alias("queries")).first()
    sample = whole.orderBy(F.xxhash64("id", F.lit(1)), "id").limit(PIVOTS).toArrow()
    pivots = _unit(sample["vector"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1))

    # Each cell holds one part of the vectors and one part of the queries.
    parts, groups = -(-sizes["rows"] // BLOCK), max(1, -(-sizes["queries"] // QUERIES))

    def dealt(rows: DataFrame, own: int, others: int, cell: Callable, query: bool) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(own))
        return rows.select("id", "vector", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other")).select(
            cell(F.col("part"), F.col("other")).cast("bigint").alias("cell"), F.lit(query).alias("query"), "id", "vector")

    cells = dealt(whole, parts, groups, lambda p, g: p * groups + g, False).union(
        dealt(whole.where(F.col("id") % every == 0), groups, parts, lambda g, p: p * groups + g, True))
    found = (cells.repartition("cell").sortWithinPartitions("cell", F.desc("query"))
             .mapInArrow(_search(pivots, count), "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return materialize(found, "neighbours").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest_vectors(read_table(spark, sf_dir, "embeddings"))
