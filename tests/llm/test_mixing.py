"""Mixes of document sources: targets, quotas and shards."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wharf.llm.mixing import cycle, document_shares, mix_documents, source_targets, write_shards

SCHEMA = "doc_id bigint, text string, source string, shard string, size string"


def shared_again(sizes, weights, share, most):
    """Targets by sharing the excess again and again."""
    total, capped = share * sum(sizes), set()
    while True:
        free = total - sum(most * sizes[i] for i in capped)
        weight = sum(w for i, w in enumerate(weights) if i not in capped)
        targets = [most * s if i in capped else free * weights[i] / weight for i, s in enumerate(sizes)]
        over = {i for i, t in enumerate(targets) if t > most * sizes[i]}
        if not over - capped:
            return targets
        capped |= over


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "mine", "mine") for i, t, s in rows], SCHEMA)


def test_targets_equal_repeated_sharing(spark):
    sizes = [10, 4000, 300, 77, 1200, 5, 900]
    rows = [(i, "w " * n, f"s{i}" if i < 6 else None) for i, n in enumerate(sizes)]
    got = source_targets(docs(spark, rows), cycle(3, 1, 2), 1.5, 2.0).orderBy("origin").collect()
    assert [r.source for r in got] == [f"s{i}" for i in range(6)] + [None]
    assert [r.target for r in got] == pytest.approx(shared_again(sizes, [3, 1, 2, 3, 1, 2, 3], 1.5, 2.0))


def test_mix_meets_targets_and_deals_blocks_evenly(spark, tmp_path):
    rows = [(i, "word " * (i * 37 % 90), "abc"[min(i % 5, 2)]) for i in range(1500)]
    rows += [(None, "no id here", "a"), (3, "repeated id", "a"), (3, "repeated id", "a"), (7000, None, "a"), (7001, "", None), (7002, "x " * 3000, "b")]
    options = dict(weights=cycle(3, 1, 2), share=1.5, most=2.0, shard_words=5000, block_words=200)
    mix = mix_documents(docs(spark, rows), **options).cache()
    for r in mix.groupBy("document.source").agg(F.sum("size").alias("taken"), F.first("target").alias("target")).collect():
        assert r.target - 30 <= r.taken <= r.target
    assert mix.groupBy("document.doc_id").count().where("count > 2 and doc_id != 3 and doc_id is not null").isEmpty()
    again = mix_documents(docs(spark, rows).repartition(3), **options)
    columns = ["document.doc_id", "shard", "place"]
    assert again.select(columns).exceptAll(mix.select(columns)).isEmpty() and mix.count() == again.count()
    shards = [r.words for r in mix.groupBy("shard").agg(F.sum("size").alias("words")).collect()]
    assert len(shards) == round(sum(shards) / 5000) and max(shards) < 2.5 * min(shards)
    write_shards(mix.withColumn("document", F.col("document").dropFields("shard", "size")), str(tmp_path / "mix"))
    assert spark.read.parquet(str(tmp_path / "mix")).count() == mix.count()


def test_empty_table_and_texts_without_words(spark):
    assert mix_documents(docs(spark, []).where("false")).count() == 0
    assert mix_documents(docs(spark, [(1, None, None), (2, " ", "a")])).agg(F.sum("size")).first()[0] in (None, 0)


@pytest.mark.parametrize("folder", [d for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_dir(), d))])
def test_every_document_has_its_share(spark, folder):
    root = os.path.join(data_dir(), folder)
    documents = spark.read.parquet(f"{root}/documents.parquet")
    shares = document_shares(spark, root)
    assert shares.count() == documents.count()
    assert shares.where("taken > 2 * size and doc_id is not null").count() <= (folder == "odd") * 20
