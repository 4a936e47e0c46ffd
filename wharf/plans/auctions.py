"""Auction XML documents: quarantine, flattening and summaries.

Each ``auction_docs`` row holds one document whose root (``AuctionData``)
has child elements, mostly ``AuctionAnnouncement``.  Documents that are not
well-formed are quarantined; the rest flatten to one row per root child.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.xml import nth_child, parse_children
from wharf.session import ensure_parallelism, materialize, new_work_dir
from wharf.sources.tables import read_table

ANNOUNCEMENT = "AuctionAnnouncement"
# Announcement fields read from each child: element tag -> output column.
ANNOUNCEMENT_FIELDS = {"SecurityType": "security_type", "MaturityDate": "maturity_date",
                       "OfferingAmount": "offering_amount",
                       "MatureSecurityAmount": "mature_security_amount"}
AMOUNT_TYPE = "decimal(18,2)"


def parsed_documents(spark: SparkSession, root: str, fields: Iterable[str] = tuple(ANNOUNCEMENT_FIELDS)) -> DataFrame:
    docs = ensure_parallelism(read_table(spark, root, "auction_docs"))
    return docs.select("doc_id", "src_xml",
                       parse_children(F.col("src_xml"), list(fields)).alias("_x"))


def auction_invalid_docs(spark: SparkSession, root: str) -> DataFrame:
    """The documents that are not well-formed; no announcement field is read for that."""
    return (parsed_documents(spark, root, fields=()).where(~F.col("_x.well_formed"))
            .select("doc_id", "src_xml"))


def shred(parsed: DataFrame) -> DataFrame:
    rows = (parsed.where(F.col("_x.well_formed"))
            .select("doc_id", F.posexplode("_x.children").alias("pos", "c")))
    is_ann = F.col("c.tag") == ANNOUNCEMENT

    def field(tag: str):
        return F.when(is_ann, F.col(f"c.{tag}"))
    return rows.select(
        "doc_id", F.col("pos").cast("int").alias("pos"),
        field("SecurityType").alias("security_type"),
        F.try_to_date(field("MaturityDate"), "yyyy-MM-dd").alias("maturity_date"),
        field("OfferingAmount").try_cast(AMOUNT_TYPE).alias("offering_amount"),
        field("MatureSecurityAmount").try_cast(AMOUNT_TYPE).alias("mature_security_amount"))


def shred_auctions(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine malformed documents, then flatten the well-formed ones.

    Documents are parsed once and written with their parse; the quarantine
    and the flattened announcements are both derived from that table.
    """
    parsed = materialize(parsed_documents(spark, root), "auction-parse")
    work = new_work_dir(spark, "auctions")
    parsed.where(~F.col("_x.well_formed")).select("doc_id", "src_xml").write.parquet(f"{work}/quarantine")
    shred(parsed).write.parquet(f"{work}/announcements")
    return spark.read.parquet(f"{work}/announcements")


def auction_doc_summary(spark: SparkSession, root: str) -> DataFrame:
    parsed = parsed_documents(spark, root).where(F.col("_x.well_formed"))
    anns = F.filter("_x.children", lambda c: c["tag"] == ANNOUNCEMENT)
    return parsed.select(
        "doc_id",
        F.coalesce(F.array_size("_x.children"), F.lit(0)).cast("int").alias("n_children"),
        F.coalesce(F.array_size(anns), F.lit(0)).cast("int").alias("n_announcements"),
        nth_child(F.col("_x.children"), ANNOUNCEMENT, 0)["SecurityType"].alias("first_security_type"))


def auction_offering_by_type(spark: SparkSession, root: str) -> DataFrame:
    rows = shred(parsed_documents(spark, root)).where(F.col("security_type").isNotNull())
    return (rows.groupBy("security_type")
            .agg(F.count(F.lit(1)).alias("n_announcements"),
                 F.sum("offering_amount").cast("decimal(28,2)").alias("total_offering"),
                 F.sum("mature_security_amount").cast("decimal(28,2)").alias("total_mature")))
