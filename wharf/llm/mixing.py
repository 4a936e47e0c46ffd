"""Mix document sources to target weights.

Every source gets a target number of words from its weight; a small source stops at
a multiple of its size, and others take over what it can't give.  Its documents are
dealt at random to blocks of about equal size.  A source gives whole passes over its
blocks, then as many blocks of a last pass as its target asks for; the last of these
is cut between documents, so that the words taken come within a short document of
the target.

The blocks go to output shards by a splitting tree: each node shares its exact number
of blocks of every source between its two halves by a multivariate hypergeometric
draw, as if all blocks were shuffled and dealt.  A shard then draws its own range of
each source's blocks, and its documents are shuffled locally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wharf.session import materialize
from wharf.sources.tables import read_table

#: Words of a block, about; the tree deals whole blocks.
BLOCK_WORDS = 1 << 16
#: Words of an output shard, about.
SHARD_WORDS = 1 << 22


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def share_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``, the words to take from each source, as a double.

    ``sources`` holds ``source``, ``source_size`` and ``weight``.  All targets add up to
    ``share`` times all sizes.  They follow the weights, but none exceeds ``most``
    times its source's size: the excess is shared again by weight.
    """
    cap = F.col("source_size") * F.lit(float(most))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Sources reach their cap in this order as the level, the words per unit of weight, rises.
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    leveled = (sources.withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
               .withColumn("level", (F.col("budget") - full) / open_weight))
    return (leveled.withColumn("target", F.least(cap, F.max("level").over(everything) * F.col("weight")))
            .drop("budget", "level"))


def _deal(shards: int, seed: int) -> Callable:
    """Split every source's blocks among the shards, from the root of the tree down."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in batches if len(b)]
        if not table:
            return
        origins, quotas = (np.concatenate([b.column(i).to_numpy() for b in table]) for i in (0, 1))
        order = np.argsort(origins)
        origins, quotas = origins[order], quotas[order]
        stack = [(0, shards, quotas, np.zeros(len(quotas), np.int64))]
        while stack:
            low, high, blocks, first = stack.pop()
            if high - low > 1:
                middle = (low + high) // 2
                draw = np.random.default_rng((seed, low, high))
                left = draw.multivariate_hypergeometric(blocks, int(blocks.sum()) * (middle - low) // (high - low), method="marginals")
                stack += [(middle, high, blocks - left, first + left), (low, middle, left, first)]
            elif blocks.any():
                some = np.flatnonzero(blocks)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(origins[some]), pa.array(first[some]), pa.array(blocks[some]), pa.array(np.full(len(some), low))],
                    ["origin", "first", "blocks", "shard"])

    return work


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Draw the documents of each source's last block that still fit, the longest first."""
    origin, room = None, 0.0
    for batch in batches:
        fits = np.zeros(len(batch), np.int64)
        for i, (source, size, rest) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("origin", "size", "room")), strict=True)):
            if source != origin:
                origin, room = source, rest
            if size <= room:
                fits[i], room = 1, room - size
        yield batch.append_column("fits", pa.array(fits))


def source_targets(documents: DataFrame, weights: Callable[[Column], Column] | None = None,
                   share: float = 1.0, most: float = 2.0, words: Column | None = None) -> DataFrame:
    """One row per source: ``source``, ``source_size``, its rank ``origin``, ``weight`` and ``target``."""
    size = word_count(F.col("text")) if words is None else words
    sources = (documents.groupBy("source").agg(F.sum(size).alias("source_size"))
               .withColumn("origin", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("bigint")))
    weight = weights(F.col("origin")) if weights else F.lit(1)
    return share_targets(sources.withColumn("weight", weight.cast("double")), share, most)


def mix_documents(documents: DataFrame, weights: Callable[[Column], Column] | None = None, share: float = 1.0,
                  most: float = 2.0, words: Column | None = None, seed: int = 0,
                  shard_words: int = SHARD_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix: every document as often as it is drawn, with its shard.

    ``weights`` gives a source's weight from its rank among the sources, which count
    from 1 by code point, null last; without it, all weigh the same.  The mix holds
    ``share`` times the words of all documents, and takes no source (so no document)
    more than ``most`` times, rounded up.  ``words`` is a document's size, if it is
    known already; else the words of ``text`` are counted.

    Returns the input's columns in the struct ``document`` (so no names clash),
    ``size``, ``source_size``, ``target``, ``shard`` and ``place``, a random number
    to sort a shard by.  Runs over the same rows with the same seed agree.

    A null text has no words.  A null source is a source of its own.  Repeated rows,
    and rows without an id, are drawn one by one.  A document without words may be
    drawn or not; an empty table gives an empty mix.
    """
    targets = source_targets(documents, weights, share, most, words)
    passes = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("bigint")
    targets = materialize(
        targets.withColumn("passes", passes).withColumn("rest", F.col("target") - passes * F.col("source_size"))
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)).cast("bigint"))
        .withColumnRenamed("source", "of"), "mix-targets")
    inner = {name: f"c{i}" for i, name in enumerate(documents.columns)}
    size = word_count(F.col("text")) if words is None else words
    plain = documents.select(*[F.col(f"`{name}`").alias(c) for name, c in inner.items()], size.cast("bigint").alias("size"))
    placed = (plain.join(targets, F.col(inner["source"]).eqNullSafe(F.col("of"))).drop("of", "weight")
              .withColumn("key", F.xxhash64(F.lit(seed), F.col(inner["doc_id"]), "size"))
              .withColumn("block", F.pmod("key", F.col("blocks"))))

    # How far each source goes into its last pass: some whole blocks, then part of one.
    before = Window.partitionBy("origin").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    cuts = materialize(placed.groupBy("origin", "block").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
                       .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
                       .where("before < rest and before + words >= rest")
                       .select("origin", F.col("block").alias("cut"), (F.col("rest") - F.col("before")).alias("room")), "mix-cuts")
    placed = placed.join(cuts, "origin", "left")
    whole = (placed.where("cut is null or block != cut")
             .withColumn("fits", F.coalesce(F.col("block") < F.col("cut"), F.lit(False)).cast("bigint")))
    last = placed.where("block = cut").repartition("origin").sortWithinPartitions("origin", F.desc("size"), "key")
    last = last.mapInArrow(_fill, whole.schema)
    drawn = (whole.unionByName(last).withColumn("draws", F.col("passes") + F.col("fits")).where("draws > 0")
             .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("draws") - 1)))
             .withColumn("block", F.col("pass") * F.col("blocks") + F.col("block")))

    quotas = (targets.join(cuts, "origin", "left")
              .select("origin", (F.col("passes") * F.col("blocks") + F.coalesce(F.col("cut") + 1, F.lit(0))).alias("quota")))
    shards = max(1, round((targets.agg(F.sum("target")).first()[0] or 0) / shard_words))
    ranges = quotas.coalesce(1).mapInArrow(_deal(shards, seed), "origin bigint, first bigint, blocks bigint, shard bigint")
    dealt = materialize(ranges, "mix-shards").select(
        "origin", "shard", F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1)).alias("block"))
    return drawn.join(dealt, ["origin", "block"]).select(
        F.struct(*[F.col(c).alias(name) for name, c in inner.items()]).alias("document"),
        "size", "source_size", "target", "shard", F.xxhash64("key", "pass", "shard").alias("place"))


def write_shards(mix: DataFrame, path: str) -> None:
    """Write the mixed documents, one folder per shard, each in random order."""
    (mix.repartition("shard").sortWithinPartitions("shard", "place").select("shard", "document.*")
     .write.partitionBy("shard").parquet(path))


def cycle(*weights: float) -> Callable[[Column], Column]:
    """Weights that repeat over the ranks of the sources."""
    return lambda rank: F.element_at(F.array(*map(F.lit, weights)), (F.pmod(rank - 1, F.lit(len(weights))) + 1).cast("int"))


def document_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes that has half as many again as the corpus.

    Sources weigh 3, 1 and 2 in turn, and none is taken more than twice.
    """
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    documents, weights = materialize(documents, "sizes"), cycle(3, 1, 2)
    rules = dict(weights=weights, share=1.5, most=2.0, words=F.col("size"))
    taken = (mix_documents(documents, **rules).groupBy(F.col("document.doc_id").alias("doc_id"))
             .agg(F.sum("size").alias("taken")))
    targets = source_targets(documents, **rules).select(F.col("source").alias("of"), "source_size", "target")
    return (documents.join(targets, F.col("source").eqNullSafe(F.col("of"))).join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
