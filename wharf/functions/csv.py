"""CSV record splitting as JVM-side regular expressions.

Rules: a delimiter separates fields; a field enclosed in quotes may hold
delimiters, and a doubled quote inside it is one quote; in an unquoted field
a backslash makes the next character literal (so ``\\,`` is a comma); white
space is kept; an empty field or an empty quoted field is NULL.  Spark's CSV
reader has no switch for backslash escapes in unquoted fields, so records are
read as text lines and split here, still inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_pattern(delimiter: str = ",", quote: str = '"') -> str:
    """One field, matched after its leading delimiter (records get one prefixed).

    Quantifiers are possessive, so a field is scanned once without
    backtracking; a quoted field must end at a delimiter or the line end,
    otherwise the text is read as an unquoted field.
    """
    d, q = re.escape(delimiter), re.escape(quote)
    quoted = f"{q}(?:[^{q}]++|{q}{q})*+{q}(?={d}|\\z)"
    unquoted = f"(?:[^{d}\\\\]++|\\\\.)*+"
    return f"(?s){d}({quoted}|{unquoted})"  # an escaped character may be a line separator


def split_fields(line: Column, delimiter: str = ",", quote: str = '"') -> Column:
    """array<string> of the raw (still quoted or escaped) fields of a record."""
    return F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(field_pattern(delimiter, quote)), 1)


def clean_fields(line: Column, delimiter: str = ",", quote: str = '"') -> Column:
    """array<string> of every field of a record as text (NULL when empty).

    One array expression per record, so the split runs once however many
    fields are read from it afterwards with ``get``.  The full quoted-field
    pattern and the unescape only run on fields that need them.
    """
    q = re.escape(quote)

    def clean(raw: Column) -> Column:
        looks_quoted = F.startswith(raw, F.lit(quote)) & F.endswith(raw, F.lit(quote)) & (F.length(raw) >= 2)
        is_quoted = looks_quoted & raw.rlike(f"^{q}(?:[^{q}]++|{q}{q})*+{q}$")
        unquoted = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2),
                             F.lit(quote * 2), F.lit(quote))
        unescaped = F.when(F.contains(raw, F.lit("\\")), F.regexp_replace(raw, r"(?s)\\(.)", "$1")).otherwise(raw)
        text = F.when(is_quoted, unquoted).otherwise(unescaped)
        return F.when(text != "", text)

    return F.transform(split_fields(line, delimiter, quote), clean)
