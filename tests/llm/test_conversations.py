"""Prefix tries and structure repair of conversations, against plain versions."""

from __future__ import annotations

import hashlib
import itertools
from collections import defaultdict

import pytest

from wharf.llm import turn_repair
from wharf.llm.prefix_trie import prefix_trie
from wharf.llm.turn_repair import Audit, Edit, precedes, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def grouped(rows):
    """Each conversation's turns in order, as (role, text)."""
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in convs.items()}


def plain_trie(convs):
    """Every node from its list of members."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved, found = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[k] for k in below) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = sum(saved[k] for k in below) + (len(members[node]) - 1) * size
        if node:
            children[node[:-1]].append(node)
    for node, inside in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in inside if len(convs[c]) == len(node)))
        found.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(children[node]),
                   leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


# Made-up turns: copies, shared beginnings, a long shared chain, missing values, repeated rows.
TURNS = (
    [(c, t, "user" if t % 2 == 0 else "assistant", f"said {t}") for c in range(10, 22) for t in range(30 if c % 3 else 31)]
    + [(c, t, "user", "é" * (c % 4)) for c in range(40, 60) for t in range(c % 5)]
    + [(1, None, None, None), (1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, "user", ""), (None, 0, "user", "lost"), (3, 5, "a", "bc"), (4, 5, "ab", "c")])


@pytest.mark.parametrize("limit", [1, 40, 10_000])
def test_trie_equals_the_plain_one_however_containers_burst(spark, limit):
    turns = spark.createDataFrame(TURNS, SCHEMA)
    everyone = spark.createDataFrame([(c,) for c in (1, 2, 3, 4, 77, 78, None)], "conv_id bigint")
    convs = grouped(TURNS)
    everyone = everyone.union(turns.select("conv_id"))
    got = [tuple(r) for r in prefix_trie(turns, everyone, limit).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie({77: [], 78: [], **convs})


def test_no_conversations_make_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


ROLES = ["", "system", "user", "assistant", "tool"]


def every_audit(turns):
    """Cost, audit and repaired turns of all edits with at most two inserts in a row."""
    name = {"u": "user", "a": "assistant"}
    seen, faults = set(), []
    for role, text in turns:
        end = text.rstrip(turn_repair.SPACE)[-1:]
        faults.append("useless" if not end or (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    for inserts in itertools.product(range(3), repeat=len(turns) + 1):
        for edits in itertools.product("KRD", repeat=len(turns)):
            cost, audit, out = 3 * sum(inserts), "I" * inserts[0], [("", "")] * inserts[0]
            for (role, text), fault, edit, more in zip(turns, faults, edits, inserts[1:], strict=True):
                if edit != "D" and fault == "useless":
                    break
                cost += {"K": 0, "R": 3, "D": 4}[edit] + (3 if edit != "D" and fault else 0)
                audit += edit + "I" * more
                out += [(role if edit == "K" else "", text)] * (edit != "D") + [("", "")] * more
            else:
                system = bool(out) and out[0][0][:1] == "s"
                due = ["s"] * system + ["u", "a"] * ((len(out) - system) // 2)
                if len(due) == len(out) and due != ["s"] and all(not r or r[0] == d for (r, _), d in zip(out, due, strict=True)):
                    # A kept turn with an empty role has no place in a pair.
                    kept = [e for e in audit if e != "D"]
                    if all(r or e != "K" for (r, _), e in zip(out, kept, strict=True)):
                        yield cost, audit, [(r or name[d], t) for (r, t), d in zip(out, due, strict=True)]


def test_repair_is_the_cheapest_of_all_edits(spark):
    # Made-up turns, damaged on purpose.
    texts = ["Yes.", "Well", " ", "No!"]
    rows = []
    for conv in range(60):
        for turn in range(conv % 4):
            pick = conv * 7 + turn * 5 + conv // 9
            rows.append((conv, turn, ROLES[pick % 5], texts[(pick // 3) % 4]))
    rows += [(100, None, None, None), (100, 3, "user", "Hi."), (100, 3, "user", "Hi."), (None, 1, "user", "Lost.")]
    audits, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    after = defaultdict(list)
    for r in repaired.collect():
        after[r.conv_id].append((r.position, r.role, r.text))
    found = {r.conv_id: r for r in audits.collect()}
    convs = grouped(rows)
    assert set(found) == set(convs)
    for conv, turns in convs.items():
        cost, audit, result = min(every_audit(turns))
        assert (found[conv].cost, found[conv].audit) == (cost, audit)
        assert [t[1:] for t in sorted(after[conv])] == result


def test_report_counts_first_faults_gaps_and_illegal_neighbours(spark):
    # Made-up turns, damaged on purpose.
    rows = [(1, 0, "system", "Be kind."), (1, 2, "user", "And"), (1, 2, "user", "And"), (1, 7, "user", "\t"), (1, 8, "assistant", "Yes. ")]
    audits, _ = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    r = audits.first()
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.audit) == (5, 1, 1, 1, 2, "KKDDK")
    assert repair_conversations(spark.createDataFrame([], SCHEMA))[0].count() == 0


def chain(letters):
    node = Edit(None, "")
    for letter in letters:
        node = Edit(node, letter)
    return node


@pytest.mark.parametrize("modulus", [2, 5, (1 << 61) - 1])
def test_audits_compare_like_strings_even_if_hashes_collide(monkeypatch, modulus):
    monkeypatch.setattr(turn_repair, "_MODULUS", modulus)
    words = ["".join(w) for n in range(5) for w in itertools.product("DK", repeat=n)] + ["K" * 40 + "D", "K" * 41]
    nodes = [(w, chain(w)) for w in words]
    for (a, x), (b, y) in itertools.product(nodes, nodes):
        assert precedes(x, y) == (a < b)


def test_long_conversations_take_linear_time():
    audit = Audit()
    for i in range(60_000):
        audit.add("ua"[i % 2] if i % 11 else "u", i % 7 == 0, i % 5 == 0)
    cost, edits = audit.cheapest()
    assert cost > 0 and len(edits) >= 60_000
