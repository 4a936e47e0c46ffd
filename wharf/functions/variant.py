"""Helpers over Spark's VARIANT type for JSON documents.

Paths are case-sensitive literals (so Spark can push them into the scan);
a missing key, a JSON null, an out-of-range index and an impossible cast all
give SQL NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space of a document.
WHITESPACE = " \t\r\n"


def parse_object(raw: Column) -> Column:
    """The document as a variant when its text is one valid JSON object, else NULL.

    The parser stops after the first value, so the text is parsed inside an array
    that ends in a marker: only a single whole value leaves the marker second.
    """
    text = F.trim(raw, F.lit(WHITESPACE))
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]'))).try_cast("array<variant>")
    whole = lambda p: F.when((F.size(p) == 2) & (F.get(p, 1).try_cast("string") == "end"), F.get(p, 0))
    return F.when(F.startswith(text, F.lit("{")), F.get(F.transform(F.array(pair), whole), 0))


def get(v: Column, path: str, type_name: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_name)


def array_at(v: Column, path: str) -> Column:
    """The array at ``path`` as array<variant>; NULL when absent or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def array_length(v: Column, path: str) -> Column:
    """Element count of the array at ``path``; NULL when absent or not an array."""
    return F.array_size(array_at(v, path)).cast("int")


def to_array(v: Column) -> Column:
    """Keep an array, wrap any other value in a one-element array, keep NULL."""
    return F.when(v.isNotNull(), F.coalesce(v.try_cast("array<variant>"), F.array(v)))
