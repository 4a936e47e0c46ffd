"""A Parquet table written by micro-batches, one ``batch_id=<n>`` folder per batch.

Replaying a batch overwrites its own folder only, so a batch that ran half
way before a failure and runs again after restart is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def create(self) -> "BatchTable":
        """Create the table if missing; an existing one (a restart) is kept."""
        self.spark.createDataFrame([], self.schema).write.mode("ignore") \
            .parquet(f"{self.path}/batch_id=-1")
        return self

    def write(self, df: DataFrame, batch_id: int) -> None:
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        out.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        return self.spark.read.schema(full).parquet(self.path).select(*self.schema.fieldNames())


class LatestResult:
    """A result that is written anew as batches arrive, each time into a folder of its own.

    Readers get the newest complete one, so they never meet a half-written or
    missing result.  Older ones stay until the job's work folder is dropped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id:012d}")

    def _complete(self, batch: str = "*") -> list[str]:
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batch_id={batch}/_SUCCESS")
        files = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return [f.getPath().getParent().toString() for f in files or ()]

    def holds(self, batch_id: int) -> bool:
        """Whether the result of this batch was written whole."""
        return bool(self._complete(f"{batch_id:012d}"))

    def read(self, before: DataFrame) -> DataFrame:
        """The newest result; ``before``, an empty frame, if no batch has finished yet."""
        done = self._complete()
        return self.spark.read.schema(before.schema).parquet(max(done)) if done else before
