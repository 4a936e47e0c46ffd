"""XML and JSON document handling on small hand-built documents."""

from __future__ import annotations

import datetime as dt
import os
import tracemalloc
import xml.dom.minidom
from decimal import Decimal

import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wharf.functions import variant as V
from wharf.functions.xml import child_records
from wharf.plans import auctions, people

# Made-up auction documents for the test, covering the awkward shapes.
DOCS = [
    (1, '<?xml version="1.0" encoding="UTF-8"?>\n<AuctionData>\n  <Remark>note</Remark>\n'
        '  <AuctionAnnouncement><MaturityDate>2030-01-02</MaturityDate><SecurityType>Bill &amp; Note</SecurityType>'
        '<OfferingAmount currency="USD">00012.50</OfferingAmount></AuctionAnnouncement>\n</AuctionData>'),
    (2, '<AuctionData/>'),
    (3, '<AuctionData><AuctionAnnouncement><SecurityType>A</SecurityType><SecurityType>B</SecurityType>'
        '<MatureSecurityAmount>7</MatureSecurityAmount></AuctionAnnouncement></AuctionData>'),
    (4, '<AuctionData><AuctionAnnouncement><SecurityType>cut'),
    (5, '<AuctionData></AuctionData>'),
]


def docs_frame(spark):
    return spark.createDataFrame(DOCS, "doc_id bigint, src_xml string")


def parsed(spark):
    return docs_frame(spark).select(
        "doc_id", "src_xml", auctions.parse_children(F.col("src_xml"), list(auctions.ANNOUNCEMENT_FIELDS)).alias("_x"))


def test_shred_handles_odd_documents(spark):
    rows = sorted(tuple(r) for r in auctions.shred(parsed(spark)).collect())
    assert rows == [
        (1, 0, None, None, None, None),
        (1, 1, "Bill & Note", dt.date(2030, 1, 2), Decimal("12.50"), None),
        (3, 0, "A", None, None, Decimal("7.00")),
    ]


def test_malformed_document_is_quarantined(spark):
    bad = parsed(spark).where(~F.col("_x.well_formed")).select("doc_id").collect()
    assert [r[0] for r in bad] == [4]


def _minidom_rows(docs):
    """Expected shredded rows computed with a second, independent XML parser."""
    def text(node):
        return "".join(t.data for t in node.childNodes if t.nodeType in (t.TEXT_NODE, t.CDATA_SECTION_NODE))

    out = []
    for doc_id, src in docs:
        try:
            dom = xml.dom.minidom.parseString(src.encode("utf-8"))
        except Exception:
            continue
        kids = [n for n in dom.documentElement.childNodes if n.nodeType == n.ELEMENT_NODE]
        for pos, k in enumerate(kids):
            vals = {}
            if k.tagName == "AuctionAnnouncement":
                for tag in auctions.ANNOUNCEMENT_FIELDS:
                    found = [n for n in k.childNodes if n.nodeType == n.ELEMENT_NODE and n.tagName == tag]
                    vals[tag] = text(found[0]) if found else None
            st, md, oa, ma = (vals.get(t) for t in auctions.ANNOUNCEMENT_FIELDS)
            try:
                md = dt.date.fromisoformat(md) if md else None
            except ValueError:
                md = None
            oa = Decimal(oa).quantize(Decimal("0.01")) if oa else None
            ma = Decimal(ma).quantize(Decimal("0.01")) if ma else None
            out.append((doc_id, pos, st, md, oa, ma))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shred_matches_independent_parser(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = sorted((tuple(r) for r in auctions.shred_auctions(spark, root).collect()), key=repr)
    docs = [(r.doc_id, r.src_xml) for r in spark.read.parquet(f"{root}/auction_docs.parquet").collect()]
    assert got == sorted(_minidom_rows(docs), key=repr)


def test_summary_counts_agree_with_shredded_rows(spark):
    root = os.path.join(data_dir(), "sf0.01")
    summary = auctions.auction_doc_summary(spark, root).groupBy("doc_id").agg(
        F.sum("n_children").alias("n"), F.sum("n_announcements").alias("a"))
    shredded = auctions.shred_auctions(spark, root).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("security_type").alias("with_type"))
    got = {r.doc_id: r.n for r in summary.collect()}
    want = {r.doc_id: r.n for r in shredded.collect()}
    assert {k: v for k, v in got.items() if v} == want


def test_json_rules(spark):
    # Made-up person documents: reordered keys, a case-different key, a bare
    # string in place of an array, padding, a string salary and bad text.
    raw = [("f", ' {"last_name": "L", "First_Name": "X", "prev_company": "Solo", "job": {"salary": "2.5"}} '),
           ("f", '{"id": 1, "first_name": "A", "spoken_languages": [{"level": "B", "language": "es"}], "city": null}'),
           ("f", '{"id": 2, "first'),
           ("f", '[1, 2]')]
    landed = spark.createDataFrame(raw, "file_name string, raw string")
    classified = people.classify_documents(landed)
    valid = people.raw_documents(classified)
    assert people.invalid_documents(classified).count() == 2
    shredded = sorted(people.shred(valid).collect(), key=lambda r: (r.id is not None, r.id))
    assert shredded[0].first_name is None and shredded[0].salary == Decimal("3")
    assert shredded[1].city is None and shredded[1].first_name == "A"
    langs = people.language_rows(valid).collect()
    assert [(r.pos, r.language, r.level) for r in langs] == [(0, "es", "B")]
    sizes = valid.select(V.array_length(F.col("doc"), "$.prev_company").alias("n")).collect()
    assert sorted((r.n is None) for r in sizes) == [True, True]


def test_to_array_and_epoch_units(spark):
    import datetime as dt
    from wharf.functions.dates import date_from_epoch
    df = spark.createDataFrame([('[1,2]',), ('"x"',), (None,)], "j string")
    out = [r.n for r in df.select(F.array_size(V.to_array(F.try_parse_json("j"))).alias("n")).collect()]
    assert out == [2, 1, None]
    e = spark.createDataFrame([(86_400 * 3 + 5,), (0,), (None,)], "s bigint")
    got = [r.d for r in e.select(date_from_epoch(F.col("s")).alias("d")).collect()]
    assert got == [dt.date(1970, 1, 4), dt.date(1970, 1, 1), None]
    ms = e.select(date_from_epoch(F.col("s") * 1000, "ms").alias("d")).first().d
    assert ms == dt.date(1970, 1, 4)


def test_nth_child_by_tag(spark):
    from wharf.functions.xml import nth_child
    p = parsed(spark).where("doc_id = 1")
    row = p.select(nth_child(F.col("_x.children"), "AuctionAnnouncement", 0)["SecurityType"].alias("a"),
                   nth_child(F.col("_x.children"), "AuctionAnnouncement", 1).alias("b"),
                   nth_child(F.col("_x.children"), "Remark", 0)["tag"].alias("c")).first()
    assert (row.a, row.b, row.c) == ("Bill & Note", None, "Remark")


def test_parsing_many_documents_at_once_takes_no_more_memory():
    # Made-up documents of 20 announcements each.
    parse = child_records(list(auctions.ANNOUNCEMENT_FIELDS)).func
    one = "<AuctionData>" + "<AuctionAnnouncement><SecurityType>Note {0}</SecurityType></AuctionAnnouncement>" * 20 + "</AuctionData>"
    peaks = []
    for count in (100, 2000):
        texts = pa.array([one.format(i) for i in range(count)])
        tracemalloc.start()
        parsed = parse(texts)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert len(parsed) == count and parsed[count - 1].as_py()["children"][19]["SecurityType"] == f"Note {count - 1}"
    assert peaks[1] < 2 * peaks[0]


def test_quarantine_reads_no_announcement_fields(spark, tmp_path):
    docs_frame(spark).write.parquet(str(tmp_path / "auction_docs.parquet"))
    bad = auctions.auction_invalid_docs(spark, str(tmp_path))
    assert [tuple(r) for r in bad.collect()] == [DOCS[3]]
    assert "MaturityDate" not in bad._jdf.queryExecution().analyzed().toString()
    parsed = auctions.parsed_documents(spark, str(tmp_path), fields=()).schema["_x"].dataType
    assert parsed["children"].dataType.elementType.fieldNames() == ["tag"]
