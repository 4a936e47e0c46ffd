"""Secret scans: fixed patterns against a plain search, joined and tagged literals, long words."""

import hashlib
import random
import time

import pytest

from wharf.llm.secrets import find_secrets, secret_spans, sensitive_literals

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VALUE = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")


def run(text, at, allowed):
    end = at
    while end < len(text) and text[end] in allowed:
        end += 1
    return end


def plain_spans(text):
    """The fixed patterns, character by character: (start, kind, end)."""
    found, flat = [], text.translate(LOWER)
    at = 0
    while at < len(text):
        name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if flat.startswith(n, at)), None)
        next_at = at + 1
        if name:
            for quote in (1, 0):
                value = at + len(name)
                if quote and text[value:value + 1] not in ("'", '"'):
                    continue
                value = run(text, value + quote, " ")
                if text[value:value + 1] in (":", "="):
                    value = run(text, value + 1, " ")
                    value += text[value:value + 1] in ("'", '"')
                    end = run(text, value, VALUE)
                    if end > value:
                        found += [(at, 0, end)] * (end - value >= 6)
                        next_at = end
                        break
        at = next_at
    for kind, start, allowed, least in ((1, "AKIA", set("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 20), (2, "", set("0123456789abcdef"), 24)):
        at = 0
        while at < len(text):
            end = run(text, at + len(start), allowed) if text.startswith(start, at) else at
            if end > at + len(start):
                found += [(at, kind, end)] * (end - at >= least)
            at = max(end if end > at + len(start) else at, at + 1)
    return sorted(found)


def test_fixed_patterns_equal_a_plain_search():
    random.seed(3)
    # Made-up pieces that look like credentials.
    pieces = ["password", "PassWd", "Token", "api_key", "APIKEY", " ", "  ", "=", ":", "'", '"', "abc", "Zx9+/=", "é", "AKIA", "AKIAQ7X2",
              "0123456789abcdef", "deadbeef", "\n", "secret", "K8D2W1", "."]
    for _ in range(4000):
        text = "".join(random.choices(pieces, k=random.randrange(1, 25)))
        assert [s[:3] for s in secret_spans(text) if s[1] < 3] == plain_spans(text), text


@pytest.mark.parametrize("text,values", [
    # Made-up credentials.
    ('password = "aB3$" + "xY9!kq"', ["aB3$", "xY9!kq"]),
    ("<db><password type='plain'>hunter2X9q</password></db>", ["hunter2X9q"]),
    ('"auth_token": "q1W2e3r4"\n"user": "someone"', ["q1W2e3r4"]),
    ("<b>abc123XYZ</b>", []),
])
def test_joined_literals_and_elements(text, values):
    assert [text[a:b] for a, b in sensitive_literals(text)] == values


def test_long_words_take_linear_time():
    before = time.process_time()
    secret_spans("a" * 200_000 + " b = 1")
    short = time.process_time() - before
    secret_spans("a" * 1_000_000 + " b = 1")
    assert time.process_time() - before < 20 * short + 1


def test_empty_tables_and_other_columns(spark):
    schema = "spans string, doc_id bigint, text string, n_hex string"
    assert find_secrets(spark.createDataFrame([], schema)).count() == 0
    row = find_secrets(spark.createDataFrame([("x", 1, None, "y")], schema)).first()
    assert (row.doc_id, row.n_hex, row.spans, row.base_sha256) == (1, 0, "", hashlib.sha256().hexdigest())
