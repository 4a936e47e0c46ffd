"""Session-level helpers: where jobs may write their own tables and state.

Jobs that must materialise something (a quarantine table, a clustered copy,
stream checkpoints) write below the shared folder named by the session's
``spark.checkpoint.dir``.  On a cluster that folder must be set to shared
storage; only a local-mode session without one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job-owned tables."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so jobs can write checkpoints and job-owned tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wharf-ckpt-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder (not yet created) below the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_parallelism(df, minimum: int | None = None):
    """Spread a CPU-heavy job over the cluster when its input has too few splits.

    A small landing file is one split and would be parsed by one task; such
    input is repartitioned round-robin to the session's default parallelism.
    Input that already has enough splits, as at scale, passes unchanged.
    """
    target = minimum or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def materialize(df, label: str, partition_by: tuple[str, ...] = ()):
    """Write ``df`` once to a fresh folder below the checkpoint root; read it back.

    Used where an expensive result feeds several writes: the work runs once,
    the lineage is cut at shared storage (so a lost executor costs a re-read,
    not a recompute), and readers get column pruning and partition pruning.
    """
    path = new_work_dir(df.sparkSession, label)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
