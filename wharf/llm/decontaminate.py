"""Benchmark decontamination: training documents that hold test items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.llm.containment import contained_items
from wharf.session import materialize
from wharf.sources.tables import read_table


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Documents (``doc_id``) that hold a benchmark item (``item_id``), and how much of it.

    See ``contained_items`` for nulls, short texts and repeated rows.
    """
    return contained_items(documents, benchmark, "doc_id", "item_id", threshold=threshold)


def without_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.75) -> DataFrame:
    """The documents that hold no benchmark item; those without an id stay."""
    # Stored first, so that Spark knows their size and needn't shuffle all documents to drop a few.
    leaks = materialize(benchmark_leaks(documents, benchmark, threshold).select("doc_id").distinct(), "leaks")
    return documents.join(leaks, "doc_id", "left_anti").select(documents.columns)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with a benchmark item in it."""
    return benchmark_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
