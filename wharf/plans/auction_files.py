"""Load staged XML auction files into a typed table of announcements.

A file holds any number of auction documents, each in a ``<document doc_id="...">``
element.  Documents are parsed one by one, so a file may be larger than a task's memory.
A document that isn't well-formed is quarantined whole, and an announcement with a bad
date or amount alone; everything else loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.xml import parse_children
from wharf.plans.auctions import ANNOUNCEMENT
from wharf.session import materialize, new_work_dir
from wharf.sources.typed_table import TypedTable
from wharf.sources.xml_records import tagged_records

AUCTION_PREFIX = "auctions/"
DOCUMENT = "document"
# Element tag -> column and type.
FIELDS = {"SecurityTermWeekYear": ("security_term", T.StringType()), "SecurityType": ("security_type", T.StringType()),
          "CUSIP": ("cusip", T.StringType()), "MaturityDate": ("maturity_date", T.DateType()),
          "OfferingAmount": ("offering_amount", T.DecimalType(18, 2)), "MatureSecurityAmount": ("mature_security_amount", T.DecimalType(18, 2))}
ANNOUNCEMENTS_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("pos", T.IntegerType())]
                                    + [T.StructField(name, kind) for name, kind in FIELDS.values()])
BAD_DOCUMENTS_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("doc_id", T.LongType()), T.StructField("content", T.StringType())])
BAD_ANNOUNCEMENTS_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("doc_id", T.LongType()), T.StructField("pos", T.IntegerType())]
                                        + [T.StructField(name, T.StringType()) for name, _ in FIELDS.values()])
_XML_SPACE = " \t\r\n"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_AMOUNT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return text
    return F.when(text.rlike(_DATE if isinstance(kind, T.DateType) else _AMOUNT), text.try_cast(kind))


class AuctionLoad:
    """The tables of one load below ``path``: announcements, and what was quarantined."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.announcements = TypedTable(spark, f"{path}/announcements", ANNOUNCEMENTS_SCHEMA).create()
        self.bad_documents = TypedTable(spark, f"{path}/bad_documents", BAD_DOCUMENTS_SCHEMA).create()
        self.bad_announcements = TypedTable(spark, f"{path}/bad_announcements", BAD_ANNOUNCEMENTS_SCHEMA).create()

    def run(self, stage_root: str, prefix: str = AUCTION_PREFIX, files=None) -> None:
        """Load the named files, or all under ``prefix``.

        A document without a number in ``doc_id`` is quarantined too.  One that is
        delivered several times counts once.
        """
        records = tagged_records(self.spark, stage_root, DOCUMENT, prefix, files)
        number = F.regexp_extract("attributes", r"""(?:^|\s)doc_id\s*=\s*["'](-?[0-9]+)["']""", 1).try_cast("bigint")
        parsed = records.select("file_name", number.alias("doc_id"), "content", parse_children(F.col("content"), list(FIELDS)).alias("_x"))
        good = F.col("_x.well_formed") & F.col("doc_id").isNotNull()
        parsed = materialize(parsed.withColumn("good", good).withColumn("content", F.when(~good, F.col("content"))), "auction-files", ("good",))
        self.bad_documents.append(parsed.where("not good").select("file_name", "doc_id", "content"))

        children = parsed.where("good").select("file_name", "doc_id", F.posexplode("_x.children").alias("pos", "_c")).where(F.col("_c.tag") == ANNOUNCEMENT)
        texts = {name: F.trim(F.col(f"_c.{tag}"), F.lit(_XML_SPACE)) for tag, (name, _) in FIELDS.items()}
        rows = children.select("file_name", "doc_id", "pos", *[F.when(text != "", text).alias(f"_{name}") for name, text in texts.items()])
        rows = rows.withColumns({name: _typed(F.col(f"_{name}"), kind) for name, kind in FIELDS.values()})
        bad = F.lit(False)
        for name in texts:
            bad = bad | (F.col(f"_{name}").isNotNull() & F.col(name).isNull())
        self.announcements.append(rows.where(~bad).dropDuplicates(["doc_id", "pos"]).select(*ANNOUNCEMENTS_SCHEMA.fieldNames()))
        self.bad_announcements.append(rows.where(bad).select("file_name", "doc_id", "pos", *[f"_{name}" for name in texts]))


def load_auction_files(spark: SparkSession, stage_root: str, files=None) -> DataFrame:
    """Load staged auction files into a new table; return its announcements."""
    load = AuctionLoad(spark, new_work_dir(spark, "auction-load"))
    load.run(stage_root, files=files)
    return load.announcements.read()
