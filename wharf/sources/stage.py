"""Staged files: listing, selecting by prefix or name, and reading with lineage.

A stage is a folder (any Hadoop-compatible URI).  Files are named by their
path relative to the stage root, e.g. ``trips/2024/01/part_0000.csv.gz``.
Selection by prefix turns into a path glob plus recursive lookup; selection
by name checks existence on the file system, so a name matching no file
loads nothing instead of failing, and a name listed twice loads once.

Spark scans pass over names that start with ``_`` or ``.``.  A stage refuses to
be read while it holds such files, since their rows would be missing unnoticed.
"""

from __future__ import annotations

import re
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Columns that place a row in the scan that read it: file, start of its split, row id.
SCAN_POSITION = ("_path", "_block", "_rid")


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def decoded_path(path: Column) -> Column:
    """A scan's ``_metadata.file_path`` is URI-encoded; give the plain path.

    A literal ``+`` is protected first, since URI encoding keeps it as is.
    """
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def scanned_files(scan: DataFrame) -> DataFrame:
    """One row per file of a scan, empty ones included: its URI-encoded ``path``.

    The scan holds this list already; it is passed on as one text, by one call.
    """
    jvm = scan.sparkSession.sparkContext._jvm
    listed = jvm.org.apache.hadoop.util.StringUtils.join("\n", scan._jdf.inputFiles())
    return (scan.sparkSession.createDataFrame([(listed,)], "listed string")
            .select(F.explode(F.split("listed", "\n")).alias("path")).where("path != ''"))


def relative_name(path: Column, stage_root_qualified: str) -> Column:
    """Stage-relative name of a plain (not URI-encoded) file path."""
    root = stage_root_qualified.rstrip("/") + "/"
    bare = root.split(":", 1)[1] if ":" in root else root
    bare = "/" + bare.lstrip("/")
    stripped = F.regexp_replace(path, r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "")
    stripped = F.regexp_replace(stripped, r"^/+", "/")
    return F.when(F.startswith(stripped, F.lit(bare)),
                  F.substring(stripped, F.lit(len(bare) + 1), F.length(stripped)))


def _refuse(names: list[str]) -> None:
    if names:
        raise ValueError(f"{len(names)} staged files have names that Spark passes over; rename them: {names[:20]}")


class Stage:
    """A named file location; text records end at ``record_delimiter``."""

    def __init__(self, spark: SparkSession, root: str, record_delimiter: str = "\n"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.record_delimiter = record_delimiter
        self.qualified_root = _qualified(spark, self.root)

    def prefix_path(self, prefix: str = "") -> str:
        if not prefix:
            return self.root
        if prefix.endswith("/"):
            return f"{self.root}/{prefix.rstrip('/')}"
        return f"{self.root}/{prefix}*"

    def scan_path(self, prefix: str = "") -> str:
        """The path of ``prefix`` for a scan, once nothing below it would be passed over."""
        _refuse(self.hidden(prefix))
        return self.prefix_path(prefix)

    def hidden(self, prefix: str = "") -> list[str]:
        """Names below ``prefix`` that Spark scans pass over, but for its own success marks.

        Each folder level is matched by the file system; only hits come back.
        """
        path_of = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path_of(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found, level = [], self.prefix_path(prefix)
        while fs.globStatus(path_of(level)):
            found += [f.getPath().toString() for f in fs.globStatus(path_of(f"{level}/[_.]*")) or ()]
            level += "/*"
        names = [f.removeprefix(self.qualified_root).lstrip("/") for f in found]
        return [n for n in names if not n.endswith("_SUCCESS")]

    def existing(self, names: Iterable[str]) -> list[str]:
        """Paths of the named files that exist, each once, in first-listed order.

        Characters that mean a pattern in a scan's path are escaped.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        seen, out = set(), []
        for name in names:
            if name in seen:
                continue
            seen.add(name)
            p = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            if p.getFileSystem(conf).isFile(p):
                out.append(f"{self.root}/" + re.sub(r"([\[\]{}*?\\])", r"\\\1", name))
        _refuse([name for name in seen if re.search(r"(^|/)[_.]", name)])
        return out

    def ensure_folder(self, prefix: str) -> str:
        """Create the folder of ``prefix`` if missing (a stream may start before files land)."""
        folder = f"{self.root}/{prefix.rstrip('/')}" if prefix.endswith("/") else self.root
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(folder)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)
        _refuse(self.hidden(prefix))
        return folder

    def list_files(self, prefix: str = "") -> DataFrame:
        """One row per staged file: name (stage path), size in bytes, modified time.

        A scan leaves out empty files, so they come from its list of files; their
        time isn't known.
        """
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(self.scan_path(prefix)))
        filled = files.select(relative_name(F.col("path"), self.qualified_root).alias("name"),
                              F.col("length").alias("size"),
                              F.col("modificationTime").alias("last_modified"))
        names = scanned_files(files).select(self.name_of(F.col("path")).alias("name"))
        return names.join(filled, "name", "left").withColumn("size", F.coalesce("size", F.lit(0)))

    def name_of(self, path: Column) -> Column:
        """Stage-relative name of a scan's ``_metadata.file_path``."""
        return relative_name(decoded_path(path), self.qualified_root)

    def read_lines(self, prefix: str | None = None, files: Sequence[str] | None = None) -> DataFrame:
        """Text lines of staged files with lineage: (file_name, line_no, line).

        Numbering reads the files a second time; a load that stores its lines
        anyway numbers the stored ones instead (``scan_lines``, ``numbered``).
        """
        return self.numbered(self.scan_lines(prefix, files)).select("file_name", "line_no", "line")

    def numbered(self, lines: DataFrame) -> DataFrame:
        """Add ``file_name`` and ``line_no`` to rows with the columns ``SCAN_POSITION``."""
        return with_line_numbers(lines).withColumn("file_name", self.name_of(F.col("_path")))

    def scan_lines(self, prefix: str | None = None, files: Sequence[str] | None = None) -> DataFrame:
        """Text lines of staged files and their place in the scan: ``SCAN_POSITION``, line.

        A line's number is the 1-based line position in its file, recovered without
        shuffling the lines: within a split, rows keep file order, so a line's
        number is its offset in the split plus the lines of the file's earlier
        splits.  Only the per-split counts (one row per split) are aggregated.
        """
        if files is not None:
            paths = self.existing(files)
            if not paths:
                return self.spark.createDataFrame([], "_path string, _block bigint, _rid bigint, line string")
            reader = self.spark.read
        else:
            paths = [self.scan_path(prefix or "")]
            reader = self.spark.read.option("recursiveFileLookup", "true")
        return reader.option("lineSep", self.record_delimiter).text(paths).select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_rid"),
            F.col("value").alias("line"))


def with_line_numbers(raw: DataFrame) -> DataFrame:
    """Add ``line_no`` to rows carrying (_path, _block, _rid) from one scan."""
    splits = raw.groupBy("_path", "_block").agg(F.min("_rid").alias("_first"),
                                                F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy("_path").orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # One row per split is small; told so, Spark never shuffles the lines to meet it.
    return (raw.join(F.broadcast(splits), ["_path", "_block"])
            .withColumn("line_no", (F.col("_rid") - F.col("_first") + F.col("_offset") + 1)))
