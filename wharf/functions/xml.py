"""XML documents to child records, parsed on executors with the standard library.

Spark's XPath functions need constant paths, fail the query on a malformed
document and lose the order of differently named children, and ``from_xml``
needs every child tag declared.  So each document is parsed once, in an
Arrow UDF, into a well-formedness flag and an array with one
struct per child element of the root: its tag and the text of the first
grandchild with each requested tag (entities decoded, attributes ignored).
Typing and flattening happen afterwards in Spark.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET
from typing import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Documents whose records are Python objects at the same time; those of others are Arrow data.
DOCUMENTS_AT_ONCE = 32


def child_record_type(fields: Sequence[str]) -> T.StructType:
    child = T.StructType([T.StructField("tag", T.StringType())]
                         + [T.StructField(f, T.StringType()) for f in fields])
    return T.StructType([T.StructField("well_formed", T.BooleanType()),
                         T.StructField("children", T.ArrayType(child))])


def child_records(fields: Sequence[str]):
    """A UDF: XML text -> struct<well_formed, children: array<struct<tag, fields...>>>."""
    fields = tuple(fields)

    def parse_one(text):
        if text is None:
            return None
        try:
            root = ET.fromstring(text)  # already decoded: a declared encoding no longer holds
        except (ET.ParseError, ValueError):
            return {"well_formed": False, "children": None}
        children = []
        for child in root:
            rec = {"tag": child.tag}
            for f in fields:
                el = child.find(f)
                rec[f] = None if el is None else "".join(el.itertext())
            children.append(rec)
        return {"well_formed": True, "children": children}

    texts_of = pa.struct([(name, pa.string()) for name in ("tag", *fields)])
    record = pa.struct([("well_formed", pa.bool_()), ("children", pa.list_(texts_of))])

    @F.arrow_udf(child_record_type(fields))
    def parse(texts: pa.Array) -> pa.Array:
        parts = [pa.array([parse_one(t) for t in texts.slice(i, DOCUMENTS_AT_ONCE).to_pylist()], record)
                 for i in range(0, len(texts), DOCUMENTS_AT_ONCE)]
        return pa.concat_arrays(parts) if parts else pa.array([], record)

    return parse


def parse_children(xml: Column, fields: Sequence[str]) -> Column:
    return child_records(fields)(xml)


def nth_child(children: Column, tag: str, n: int = 0) -> Column:
    """The ``n``-th (from 0) parsed child with ``tag``; NULL when there is none."""
    return F.get(F.filter(children, lambda c: c["tag"] == tag), n)
