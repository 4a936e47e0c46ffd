"""Records of large XML files, read by their tag.

A file holds one element per record, such as ``<document doc_id="7">...</document>``,
whatever surrounds them.  Its text is cut after each end tag, so a file is read in splits
by many tasks and only one record at a time is in memory.  A record whose end tag is
missing ends where the next begins, which spares its neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.sources.stage import Stage


def tagged_records(spark: SparkSession, stage_root: str, tag: str, prefix: str | None = None,
                   files: Sequence[str] | None = None) -> DataFrame:
    """(file_name, attributes, content) of every ``<tag ...>`` element in staged files.

    ``attributes`` is the text of the start tag after its name, ``content`` all between
    start and end tag, as it stands.  Elements of this name can't be nested.
    """
    stage = Stage(spark, stage_root, record_delimiter=f"</{tag}>")
    start = rf"<{tag}(?=[\s>])"
    lines = stage.scan_lines(prefix=prefix, files=files)
    # What comes before the first start tag belongs to no record.
    pieces = F.slice(F.split("line", start), 2, F.size(F.split("line", start)))
    found = lines.select(stage.name_of(F.col("_path")).alias("file_name"), F.explode(pieces).alias("record"))
    end = F.instr("record", ">")
    return found.select("file_name", F.trim(F.substring("record", F.lit(1), end - 1)).alias("attributes"),
                        F.substring("record", end + 1, F.length("record")).alias("content"))
