"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct five-word shingles.  Documents whose sets
have a Jaccard similarity of at least the threshold are linked, and linked
documents form groups.

The join grows independent trees.  A tree's first level puts each document under
one minwise token; two similar documents meet there with a probability equal to
their similarity.  A node with too many documents branches: its documents go on
under two further minwise tokens each, which keeps similar documents together and
parts those that only share a passage.  Small nodes are compared exhaustively on
sketches.

What branching has not made small is mostly one group of near copies.  Its documents
are dealt to blocks, and some pivots go to every block: what is similar to a pivot, or
to something that is, is one group from then on and needs no comparing with itself.
Only the documents left outside of the node's largest group still meet all others.
Last, pairs that could join two groups are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.components import components
from wharf.llm.words import Words, constants, distinct, mix, shingles_of, smallest, text_slices, words_of
from wharf.session import materialize
from wharf.sources.tables import read_table

#: Independent trees: a pair at similarity s is missed with probability (1 - s) ** TREES.
TREES = 8
#: Minwise tokens per document; those after the first TREES serve deeper levels.
TOKENS = 24
#: Documents compared exhaustively in one block.
NODE_SIZE = 1024
#: Levels of branching below the first before a node is compared in blocks.
DEPTH = 2
#: Documents of a large node that go to all of its blocks, about.
PIVOTS = 32
#: Sketch positions, each with the smallest hash of its share of the hash space.
BINS = 512

_FACTORS = constants(TOKENS, 3)
_SHIFT = np.uint64(64 - BINS.bit_length() + 1)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each document's values, modulo 2 ** 64."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _sketches(sets: Words) -> np.ndarray:
    """One byte per document and bin: 0 if empty, else a digest of the bin's smallest hash."""
    items, bounds = sets
    out = np.zeros((len(bounds) - 1, BINS), np.uint8)
    place = np.repeat(np.arange(len(out)) * BINS, np.diff(bounds)) + (items >> _SHIFT).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    out.ravel()[place[first]] = (mix(items[first]) % np.uint64(255)).astype(np.uint8) + 1
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for first, last, data, offsets in text_slices(batch.column(1)):
            items = shingles_of(words_of(data, offsets))
            tokens = smallest(items, _FACTORS).view(np.int64)
            rows, sets = last - first, distinct(items)
            sizes = np.diff(sets.bounds)
            prints, checks = (_sums(mix(x), sets.bounds) for x in (sets.hashes, sets.hashes ^ np.uint64(0x5851F42D4C957F2D)))
            sketches = [row.tobytes() if size else b"" for row, size in zip(_sketches(sets), sizes, strict=True)]
            yield pa.RecordBatch.from_arrays([
                ids.slice(first, rows), pa.array(sizes), pa.array(prints.view(np.int64)), pa.array(checks.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, rows * TOKENS + 1, TOKENS, dtype=np.int32)), pa.array(tokens.ravel())),
                pa.array(sketches, pa.binary())], ["id", "size", "print", "check", "tokens", "sketch"])


def _sets(texts: pa.Array) -> list[np.ndarray]:
    """The full shingle set of each text."""
    found = []
    for _, _, data, offsets in text_slices(texts):
        hashes, bounds = distinct(shingles_of(words_of(data, offsets)))
        found += np.split(hashes, bounds[1:-1])
    return found


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per run of equal values in the first column (``node``)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        node = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(node[1:] != node[:-1]) + 1).tolist(), len(node)]
        if held and held[-1].column(0)[-1].as_py() != node[0]:
            yield pa.Table.from_batches(held)
            held = []
        for first, last in zip(cuts, cuts[1:], strict=False):
            held.append(batch.slice(first, last - first))
            if last < len(node):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


class _Node:
    """The documents compared with each other: estimates of their similarity."""

    def __init__(self, run: pa.Table, threshold: float):
        self.ids, self.sizes = run["id"].to_numpy(), run["size"].to_numpy().astype(float)
        self.sketches = np.frombuffer(b"".join(run["sketch"].to_pylist()), np.uint8).reshape(len(self.ids), BINS)
        self.full = self.sketches > 0
        self.threshold = threshold

    def possible(self, i: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated similarities to ``others``, and which may reach the threshold.

        The margin is 4.5 standard errors of the estimate; where the sketch
        holds nearly all hashes of both documents, it is nearly exact.
        """
        mine, theirs = self.sketches[i], self.sketches[others]
        both = (self.full[i] | self.full[others]).sum(1)
        near = ((mine == theirs) & self.full[i]).sum(1) / both
        t, a, b = self.threshold, self.sizes[i], self.sizes[others]
        union = np.maximum((a + b) / (1 + t), both)
        margin = 4.5 * np.sqrt(t * (1 - t) / both * np.maximum(1 - both / union, 0.02)) + 1 / both
        return near, (near >= t - margin) & (np.minimum(a, b) >= t * np.maximum(a, b))


def _pairs(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = (np.array(x, np.int64) for x in zip(*rows, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _likeliest(threshold: float) -> Callable:
    """Per node, the spanning forest of the most similar possible pairs."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int]] = []
        for run in _runs(batches):
            if len(run) < 2:
                continue
            node = _Node(run, threshold)
            best, link = np.full(len(run), -1.0), np.zeros(len(run), np.int64)
            rest, i = np.arange(1, len(run)), 0
            while len(rest):
                near, able = node.possible(i, rest)
                better = able & (near > best[rest])
                best[rest[better]], link[rest[better]] = near[better], i
                at = int(np.argmax(best[rest]))
                i = int(rest[at])
                if best[i] >= 0 and node.ids[i] != node.ids[link[i]]:
                    found.append((int(node.ids[i]), int(node.ids[link[i]])))
                rest = np.delete(rest, at)
            if len(found) > 50_000:
                yield _pairs(found)
                found = []
        if found:
            yield _pairs(found)

    return work


def _undecided(threshold: float) -> Callable:
    """Per node, the documents that may be similar to one of another group."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            groups = run["component"].to_numpy()
            if (groups == groups[0]).all():
                continue
            node, open_ = _Node(run, threshold), np.zeros(len(run), bool)
            for i in range(len(run) - 1):
                others = i + 1 + np.flatnonzero(groups[i + 1:] != groups[i])
                if len(others):
                    others = others[node.possible(i, others)[1]]
                    open_[others] = True
                    open_[i] |= len(others) > 0
            if open_.any():
                yield from run.filter(pa.array(open_)).to_batches()

    return work


def _joined(threshold: float) -> Callable:
    """Per node, similar pairs that join its groups, confirmed on the full shingle sets."""
    percent = round(threshold * 100)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            groups, node, found, sets = run["component"].to_numpy().copy(), _Node(run, threshold), [], _sets(run["text"])
            for i in range(len(run) - 1):
                others = i + 1 + np.flatnonzero(groups[i + 1:] != groups[i])
                for j in others[node.possible(i, others)[1]] if len(others) else ():
                    if groups[i] != groups[j]:
                        shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                        if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                            found.append((int(node.ids[i]), int(node.ids[j])))
                            groups[groups == groups[j]] = groups[i]
            if found:
                yield _pairs(found)

    return work


def _similar(threshold: float) -> Callable:
    """Keep the pairs of texts whose full shingle sets reach the threshold."""
    percent = round(threshold * 100)

    def sets(column: pa.Array, ids: list[int], memory: dict[int, np.ndarray]) -> None:
        new = {v: i for i, v in enumerate(ids) if v not in memory}
        memory.update(zip(new, _sets(column.take(pa.array(list(new.values()), pa.int64()))), strict=True))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 512):
                batch = whole.slice(start, 512)
                a, b, memory = batch.column(0).to_pylist(), batch.column(1).to_pylist(), {}
                sets(batch.column(2), a, memory)
                sets(batch.column(3), b, memory)
                shared = np.array([len(np.intersect1d(memory[x], memory[y], assume_unique=True)) for x, y in zip(a, b, strict=True)], np.int64)
                total = np.array([len(memory[x]) + len(memory[y]) for x, y in zip(a, b, strict=True)], np.int64)
                near = pa.array(100 * shared >= percent * (total - shared))
                yield pa.RecordBatch.from_arrays([batch.column(0).filter(near), batch.column(1).filter(near)], ["a", "b"])

    return work


def _nodes(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node``, ``id``: the small nodes of all trees; and, with ``blocks``, those that stayed large."""
    branch = F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)),
                                   lambda k: F.xxhash64(k, F.element_at("tokens", k + 1))))
    level = materialize(found.select(branch.alias("node"), "id"), "nodes")
    leaves = None
    for depth in range(DEPTH + 1):
        counts = materialize(level.groupBy("node").agg(F.count("*").alias("count")).where("count > 1"), "counts")
        joined = level.join(counts, "node")
        small = joined.where(F.col("count") <= NODE_SIZE).select("node", "id")
        leaves = small if leaves is None else leaves.union(small)
        large = joined.where(F.col("count") > NODE_SIZE)
        if depth == DEPTH or counts.where(F.col("count") > NODE_SIZE).isEmpty():
            return leaves, large.select("node", "id", F.ceil(F.col("count") / NODE_SIZE).cast("int").alias("blocks"))
        # Two tokens per node, picked by the node's own hash from those no tree starts with.
        spare = TOKENS - TREES
        first = F.pmod(F.col("node"), F.lit(spare)).cast("int")
        picks = F.array(first, F.pmod(first + 1 + F.pmod(F.shiftright("node", 8), F.lit(spare - 1)).cast("int"), F.lit(spare)))
        below = F.explode(F.transform(picks, lambda k: F.xxhash64("node", k, F.element_at("tokens", k + TREES + 1))))
        level = materialize(large.select("node", "id").join(found.select("id", "tokens"), "id").select(below.alias("node"), "id"), "nodes")


def _dealt(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), blocks).cast("int")


def _pivoted(large: DataFrame) -> DataFrame:
    """Each document in a block of its node, and the node's pivots in all of them."""
    blocks = F.col("blocks")
    pivot = F.pmod(F.xxhash64("node", "id"), blocks * NODE_SIZE) < PIVOTS
    block = F.explode(F.when(pivot, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(_dealt(blocks))))
    return large.select("node", "id", block.alias("block")).select(F.xxhash64("node", "block").alias("node"), "id")


def _outside(large: DataFrame, groups: DataFrame) -> DataFrame:
    """Let what lies outside of a node's largest group meet all of the node.

    The outsiders make blocks of their own.  Each of these meets each block of the
    node, so that every outsider meets every other document once.
    """
    grouped = materialize(large.join(groups.withColumnRenamed("vertex", "id"), "id", "left")
                          .select("node", "id", "blocks", F.coalesce("component", "id").alias("component")), "large")
    sizes = grouped.groupBy("node", "component").agg(F.count("*").alias("size"))
    main = (sizes.groupBy("node").agg(F.max_by("component", F.struct("size", "component")).alias("main"), (F.sum("size") - F.max("size")).alias("others"))
            .where("others > 0").withColumn("parts", F.ceil(F.col("others") / NODE_SIZE).cast("int")))
    rows = grouped.join(materialize(main, "outsiders"), "node")
    blocks, parts = F.col("blocks"), F.col("parts")
    inside = rows.select("node", "id", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), _dealt(blocks).alias("block"))
    outside = (rows.where("component != main")
               .select("node", "id", _dealt(parts).alias("part"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block")))
    return inside.union(outside).select(F.xxhash64("node", "part", "block").alias("node"), "id")


def _same_id(described: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the texts that one id holds."""
    keys = ["size", "print", "check"]
    texts = described.where("size > 0 and id is not null").join(classes, keys).select("id", "first").distinct()
    several = texts.groupBy("id").agg(F.min("first").alias("a"), F.count("*").alias("texts")).where("texts > 1")
    return texts.join(several, "id").where("first != a").select("a", F.col("first").alias("b"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    threshold: float = 0.75) -> DataFrame:
    """Group documents whose shingle sets are similar.

    Returns one row per input row: the id, ``n_shingles`` (its number of distinct
    shingles), ``component_id`` (the smallest id of its group, itself included)
    and ``kept`` (it is that smallest one).

    A null or blank text has no shingles and is linked with nothing; a text of
    fewer than five words is one shingle.  Rows that repeat an id share its
    group, so an id that holds two texts links their groups.  A row without an id can't be named: it has no group and is kept.
    An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    described = materialize(texts.mapInArrow(
        _describe, "id bigint, size bigint, print bigint, check bigint, tokens array<bigint>, sketch binary"), "sketches")
    classes = materialize(described.where("size > 0 and id is not null").groupBy("size", "print", "check")
                          .agg(F.min("id").alias("first")), "classes")
    found = materialize(described.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
                        .where("size > 0").select("id", "size", "tokens", "sketch"), "sets")

    def sketched(rows: DataFrame) -> DataFrame:
        return materialize(rows.distinct().join(found.select("id", "size", "sketch"), "id").select("node", "id", "size", "sketch"), "leaves")

    small, large = _nodes(found)
    small, large = sketched(small), materialize(large, "large")
    nodes = small.union(sketched(_pivoted(large)))
    active = materialize(texts.join(nodes.select("id").distinct(), "id", "left_semi"), "texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        other = active.toDF("b", "text_b")
        both = (pairs.distinct().join(active.toDF("a", "text_a"), "a").join(other, "b")
                .select("a", "b", "text_a", "text_b"))
        return materialize(both.mapInArrow(_similar(threshold), "a bigint, b bigint"), "links")

    def by_node(rows: DataFrame) -> DataFrame:
        return rows.repartition("node").sortWithinPartitions("node")

    links = confirmed(by_node(nodes).mapInArrow(_likeliest(threshold), "a bigint, b bigint"))
    links = links.union(materialize(_same_id(described, classes), "links"))
    groups = components(links)
    nodes = small.union(sketched(_outside(large, groups)))
    named = nodes.join(groups.withColumnRenamed("vertex", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    columns = ["node", "id", "size", "sketch", "component"]
    left = materialize(by_node(named.select(columns)).mapInArrow(
        _undecided(threshold), "node bigint, id bigint, size bigint, sketch binary, component bigint"), "undecided")
    more = materialize(by_node(left.join(active, "id").select(*columns, "text"))
                       .mapInArrow(_joined(threshold), "a bigint, b bigint"), "links")
    groups = components(links.union(more))

    named = materialize(classes.join(groups, F.col("first") == F.col("vertex"), "left")
                        .select("size", "print", "check", F.coalesce("component", "first").alias("component")), "groups")
    group = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (described.select("id", "size", "print", "check").join(named, ["size", "print", "check"], "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), group.alias("component_id"),
                    F.coalesce(group == F.col("id"), F.lit(True)).alias("kept")))


def distinct_documents(documents: DataFrame, threshold: float = 0.75) -> DataFrame:
    """One document of each near-duplicate group.

    Rows that repeat a ``doc_id`` are one document if their texts are equal, and
    documents of their own if not.
    """
    repeated = materialize(documents.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        copies = materialize(near_duplicates(documents, threshold=threshold).where("not kept").select("doc_id").distinct(), "copies")
        return documents.join(copies, "doc_id", "left_anti").select(documents.columns)
    # One text of each repeated id goes by that id, the others by numbers above all usual ids.
    text = F.xxhash64("text")
    firsts = materialize(documents.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(text).alias("first_text")), "repeated")
    other = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    named = documents.join(firsts, "doc_id", "left").withColumn(
        "text_id", F.when(F.col("first_text") != text, other).otherwise(F.col("doc_id").cast("bigint")))
    copies = materialize(near_duplicates(named, "text_id", threshold=threshold).where("not kept").select("text_id").distinct(), "copies")
    left = named.join(copies, "text_id", "left_anti")
    return left.where("first_text is null").select(documents.columns).union(
        left.where("first_text is not null").dropDuplicates(["text_id"]).select(documents.columns))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
