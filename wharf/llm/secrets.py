"""Secret scans: fixed token formats and assignments to sensitive names.

Besides three fixed patterns, texts are read as source or configuration code:
each assignment or XML element gives a name and a literal or another name; joined
literals (``"ab" + "cd"``) count as one.  Names that stand for
a literal pass it on (``key = "..."``, ``password = key``), and a literal counts as
a secret when a sensitive name gets it and it looks like a real value.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.sources.tables import read_table

KINDS = ("assign", "access", "hex", "literal")
MASK = "[SECRET]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Parts of names that hold secrets, with their weight.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "apikey": 1.0, "privatekey": 1.0,
    "accesskey": 1.0, "signingkey": 1.0, "encryptionkey": 1.0, "credential": 0.9, "token": 0.9, "bearer": 0.8, "auth": 0.6, "salt": 0.5,
}
#: Parts of names that only describe a secret, such as where it lies.
HARMLESS = ("file", "path", "url", "name", "type", "length", "count", "expire", "policy", "field")
PLACEHOLDERS = re.compile(r"example|change_?me|placeholder|your[_-]|dummy|redacted|^(.)\1*$|^(true|false|null|none)$|^[<${%]", re.I)

_OPERATOR = re.compile(r"[:=]+>?")
_NAME_START = re.compile(r"[A-Za-z_]")
_NAME_PARTS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_.-")
_ELEMENT = re.compile(r"<([A-Za-z_][\w.:-]*+)(?:\s[^<>]*+)?>([^<>]++)</", re.A)
_VALUE = re.compile(r"""[ \t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([A-Za-z0-9+/_.~-]+=*))""", re.A)
#: A further literal joined to the one before.
_MORE = re.compile(r"""[ \t]*(?:[+.&][ \t]*(?:\\?\n[ \t]*)?|\\\n[ \t]*)?(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)')""")


def name_weight(name: str) -> float:
    """How sensitive a name is, from 0 to 1."""
    flat = re.sub(r"[^a-z0-9]", "", name.lower())
    weight = max((w for part, w in SENSITIVE.items() if part in flat), default=0.0)
    return weight * (0.3 if any(flat.endswith(part) for part in HARMLESS) else 1.0)


def literal_weight(value: str) -> float:
    """How much a literal looks like a secret value, from 0 to 1."""
    if len(value) < 6 or " " in value or PLACEHOLDERS.search(value):
        return 0.0
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, 0.25 * kinds + len(set(value)) / 24)


def _name_before(text: str, first: int, end: int) -> str:
    """The name that ends at ``end``, but for quotes, brackets and blanks; empty if there is none."""
    for passed in (" \t", "\"']"):
        while end > first and text[end - 1] in passed:
            end -= 1
    at = end
    while at > first and text[at - 1] in _NAME_PARTS:
        at -= 1
    start = _NAME_START.search(text, at, end)
    return text[start.start():end] if start else ""


def assignments(text: str) -> Iterator[tuple[str, str, list[tuple[int, int]], bool]]:
    """Name, value, the spans that make up the value, and whether it is a quoted literal."""
    end = 0
    for operator in _OPERATOR.finditer(text):
        line = text.rfind("\n", end, operator.start()) + 1 or end
        name = _name_before(text, line, operator.start())
        value = _VALUE.match(text, operator.end()) if name else None
        if value:
            kind = next(k for k in (1, 2, 3) if value[k] is not None)
            parts, spans = [value[kind]], [value.span(kind)]
            more = _MORE.match(text, value.end()) if kind < 3 else None
            while more:
                kind = 1 if more[1] is not None else 2
                parts.append(more[kind])
                spans.append(more.span(kind))
                more = _MORE.match(text, more.end())
            yield name, "".join(parts), spans, kind < 3
        end = operator.end()
    for element in _ELEMENT.finditer(text):
        yield element[1], element[2], [element.span(2)], True


def sensitive_literals(text: str, least: float = 0.45) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through constants."""
    literal: dict[str, tuple[str, list[tuple[int, int]]]] = {}
    found = set()
    for name, value, spans, quoted in assignments(text):
        if not quoted and value in literal:
            value, spans = literal[value]
        elif not quoted and not re.search(r"[0-9]", value):
            continue  # a bare word is a name or prose, not a value
        literal[name] = value, spans
        if name_weight(name) * literal_weight(value) >= least:
            found.update(spans)
    return sorted(found)


def secret_spans(text: str) -> list[tuple[int, int, int, int]]:
    """Start, kind, end and start of the secret value of every find, in order."""
    spans = [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    if ":" in text or "=" in text or "</" in text:
        spans += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        spans += [(a, 3, b, a) for a, b in sensitive_literals(text)]
    return sorted(spans)


def _written(spans: list[tuple[int, int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, written = [], [], []
        for text in batch.column(1):
            spans = secret_spans(text.as_py() or "")
            counts.append([sum(s[1] == k for s in spans) for k in range(4)])
            digests.append(hashlib.sha256(_written([s for s in spans if s[1] < 3]).encode()).hexdigest())
            written.append(_written(spans))
        columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(4)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns[:3], pa.array(digests, pa.string()), pa.array(written, pa.string()), columns[3]],
                                         ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_literal"])


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: counts by kind, a digest of the fixed-pattern spans, all spans.

    A span is ``kind:start:end`` in code points, end exclusive; spans are ordered
    by start, then kind, and joined by commas.  Null and empty texts have none.
    Repeated rows and rows without an id are scanned like any other.
    """
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _scan, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_literal bigint")


def masked(text: str) -> str:
    """The text with every secret value replaced by a mask; names stay."""
    parts, at = [], 0
    for first, end in sorted((s[3], s[2]) for s in secret_spans(text)):
        if first >= at:
            parts += [text[at:first], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(text: Column) -> Column:
    """``text`` with its secrets masked; null stays null."""

    @F.pandas_udf("string")
    def mask(texts):
        return texts.map(lambda t: None if t is None else masked(t))

    return mask(text)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets of every document."""
    return find_secrets(read_table(spark, sf_dir, "documents"))
