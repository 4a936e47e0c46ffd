"""Find the rows in which two large copies of a table differ.

Each copy is summed up by a tree of hashes.  Rows go to leaves by the hash of their key, a
leaf adds up the hashes of its rows, and a node those of its children.  The trees are
compared from the top, following only nodes that differ, so that equal tables are told by
a few sums.  Rows are read again in leaves that differ only, and compared there exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.session import materialize

#: Rows of a leaf, about, and levels that a step down the tree skips.
LEAF_ROWS = 5_000
STEP_BITS = 6
_SUMS = ["rows", "a", "b", "c", "d"]


def _leaf(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - bits)


def hash_leaves(df: DataFrame, key: str, bits: int) -> DataFrame:
    """``leaf``, the number of its rows and four sums over their hashes.

    A hash passes over NULLs, so it also takes in which columns hold them.  Sums, unlike
    exclusive ors, see repeated rows.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in columns])
    hashes = {"a": F.xxhash64(nulls, *columns), "c": F.xxhash64(F.lit(1), *reversed(columns), nulls)}
    low = F.lit((1 << 32) - 1)
    parts = {"a": hashes["a"].bitwiseAND(low), "b": F.shiftrightunsigned(hashes["a"], 32),
             "c": hashes["c"].bitwiseAND(low), "d": F.shiftrightunsigned(hashes["c"], 32)}
    return (df.select(_leaf(F.col(f"`{key}`"), bits).alias("leaf"), *[p.alias(n) for n, p in parts.items()])
            .groupBy("leaf").agg(F.count("*").alias("rows"), *[F.sum(n).alias(n) for n in parts]))


def differing_leaves(left: DataFrame, right: DataFrame, bits: int) -> DataFrame:
    """The leaves whose sums differ, found from the top of both trees down."""
    both = left.select("leaf", *_SUMS).unionByName(right.select("leaf", *[(-F.col(c)).alias(c) for c in _SUMS]))
    for level in [*range(STEP_BITS, bits, STEP_BITS), bits]:
        node = F.shiftrightunsigned("leaf", bits - level)
        off = both.groupBy(node.alias("node")).agg(*[F.sum(c).alias(c) for c in _SUMS]).where(" or ".join(f"{c} != 0" for c in _SUMS))
        both = materialize(both.withColumn("node", node).join(off.select("node"), "node", "left_semi").drop("node"), "differing")
        if both.isEmpty():
            break
    return both.select("leaf").distinct()


def different_rows(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Per key with unpaired rows: ``key`` as text, ``n_missing`` of the source's, ``n_extra`` of the copy's.

    Rows pair if all columns are equal, NULL with NULL and NaN with NaN.  Repeated rows
    pair one by one.  A changed row is missing and extra.
    """
    bits = max(1, (max(source.count(), copy.count()) // LEAF_ROWS).bit_length())
    trees = [materialize(hash_leaves(df, key, bits), "hash-leaves") for df in (source, copy)]
    leaves = materialize(differing_leaves(*trees, bits), "differing")
    columns = [F.col(f"`{c}`") for c in source.columns]

    def suspects(df: DataFrame, sign: int) -> DataFrame:
        named = df.select(*[c.alias(f"c{i}") for i, c in enumerate(columns)])
        own = named[f"c{source.columns.index(key)}"]
        return named.withColumn("leaf", _leaf(own, bits)).join(leaves, "leaf", "left_semi").drop("leaf").withColumn("sign", F.lit(sign))

    rows = suspects(source, 1).union(suspects(copy, -1))
    surplus = rows.groupBy([c for c in rows.columns if c != "sign"]).agg(F.sum("sign").alias("surplus")).where("surplus != 0")
    return (surplus.groupBy(F.col(f"c{source.columns.index(key)}").cast("string").alias("key"))
            .agg(F.sum(F.greatest("surplus", F.lit(0))).cast("bigint").alias("n_missing"),
                 F.sum(F.greatest(-F.col("surplus"), F.lit(0))).cast("bigint").alias("n_extra")))
