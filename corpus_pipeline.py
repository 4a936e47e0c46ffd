"""From raw documents to training sequences, in stages.

Each stage takes what its predecessor kept.  It is written as Parquet and read
again before the next.  A run that is given a folder keeps its stages there; run
again with the same folder, it continues after the last stage that was completed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.decontaminate import without_leaks
from wharf.llm.near_dedup import distinct_documents
from wharf.llm.packing import pack_documents
from wharf.llm.quality import good_documents
from wharf.llm.secrets import mask_secrets
from wharf.session import new_work_dir
from wharf.sources.tables import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels, doesn't reject."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return distinct_documents(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secret values masked and their length counted anew."""
    hidden = docs.withColumn("text", mask_secrets(F.col("text")))
    return hidden.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences that hold all documents."""
    return pack_documents(docs)


STAGES = [
    ("quality", drop_poor),
    ("near-duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def _completed(spark: SparkSession, path: str) -> str | None:
    """The folder of an earlier attempt that wrote the stage whole: Spark then leaves a marker beside its files."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}-*/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return found[0].getPath().getParent().toString() if found else None


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the training sequences.

    ``folder`` must be shared storage that belongs to this run and its input; by
    default each run takes a new one.  Null and empty texts, repeated rows and an
    empty table pass through the stages as each of them defines.
    """
    folder = folder or new_work_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        done = _completed(spark, path)
        if done is None:
            # Each attempt has its own folder, so nothing is ever overwritten.
            done = f"{path}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, sf_dir).write.parquet(done)
        docs = spark.read.parquet(done)
    return docs
