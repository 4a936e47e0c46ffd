"""Histories from repeated exports, and the times since which privileges hold."""

from __future__ import annotations

import itertools
import json

from tests.compare import assert_same
from tests.conftest import duck
from wharf.operators.closure import earliest_closure
from wharf.plans.access import PRIVILEGE_SINCE_SQL, effective_privileges_from, privilege_since_from
from wharf.plans.people_history import PEOPLE_HISTORY_SQL, PeopleHistory


def person(day, number, **columns):
    return f"people/{day}/f.json", json.dumps({"id": number, **columns})


# Made-up exports: a change, a change back, a day with two documents, and documents without an id or day.
EXPORTS = [
    [person("2024-01-01", 1, city="A"), person("2024-01-01", 2)],
    [person("2024-01-02", 1, city="B"), person("2024-01-02", 2, first_name=None), ("people/2024-01-02/g.json", '{"id": 1, "city": "C"}')],
    [person("2024-01-04", 1, city="A"), person("2024-02-30", 1, city="D"), ("people/x.json", '{"id": 1}'), person("2024-01-04", None, city="E")],
]


def test_history_is_the_same_in_any_order_of_loading(spark, tmp_path):
    con = duck(str(tmp_path))
    con.execute("CREATE TABLE people_docs (file_name VARCHAR, raw VARCHAR)")
    con.executemany("INSERT INTO people_docs VALUES (?, ?)", [row for export in EXPORTS for row in export])
    for order in [(0, 1, 2), (2, 0, 1, 0)]:
        history = PeopleHistory(spark, str(tmp_path / "-".join(map(str, order))), buckets=3)
        assert history.read().count() == 0
        for export in order:
            history.load(spark.createDataFrame(EXPORTS[export], "file_name string, raw string"))
        assert_same(history.read(), con, PEOPLE_HISTORY_SQL)
        assert history.set_aside().count() == 3
    cities = [(r.city, str(r.valid_from), r.valid_to and str(r.valid_to)) for r in history.read().where("id = 1").orderBy("valid_from").collect()]
    assert cities == [("A", "2024-01-01", "2024-01-02"), ("C", "2024-01-02", "2024-01-04"), ("A", "2024-01-04", None)]


def test_earliest_closure_prefers_the_chain_completed_first(spark):
    edges = [("a", "b", 1), ("b", "c", 2), ("c", "d", 3), ("a", "d", 9), ("d", "a", 4), ("a", "b", 7), ("c", "c", 5)]
    want = {(s, d): t for s, d, t in edges[:3] + edges[4:5] + edges[6:]}
    want[("a", "d")] = 9
    for mid, s, d in itertools.product("abcd", repeat=3):
        if (s, mid) in want and (mid, d) in want:
            want[(s, d)] = min(want.get((s, d), 99), max(want[(s, mid)], want[(mid, d)]))
    got = earliest_closure(spark.createDataFrame(edges, "src string, dst string, since int"))
    assert {(r.src, r.dst): r.since for r in got.collect()} == want


# Made-up grants: a late short chain beside an early long one, a cycle, names in other case.
GRANTS = [
    (1, "SELECT", "TABLE", "D.S.OLD", "ROLE", "r1"), (2, "USAGE", "ROLE", "R1", "ROLE", "R2"), (3, "USAGE", "ROLE", "R2", "USER", "U"),
    (5, "USAGE", "SCHEMA", "D.S", "ROLE", "R1"), (6, "USAGE", "DATABASE", "D", "ROLE", "R2"), (7, "ALL", "FUTURE_TABLES", "d.s", "ROLE", "R2"),
    (8, "USAGE", "ROLE", "R1", "USER", "U"), (10, "INSERT", "ALL_TABLES", "D.S", "ROLE", "R1"), (11, "USAGE", "ROLE", "R2", "ROLE", "R1"),
    (12, "SELECT", "TABLE", "D.S.OLD", "ROLE", "R1"),
]
OBJECTS = [(0, "D", "DATABASE", None), (20, "D.S", "SCHEMA", "D"), (4, "D.S.OLD", "TABLE", "D.S"), (9, "D.S.NEW", "TABLE", "D.S")]


def test_privileges_hold_since_the_first_statement_that_gives_them(spark, tmp_path):
    grants = spark.createDataFrame(GRANTS, "seq bigint, privilege string, granted_on string, object_name string, granted_to string, grantee_name string")
    objects = spark.createDataFrame(OBJECTS, "created_seq bigint, object_name string, kind string, parent string")
    got = privilege_since_from(grants, objects)
    con = duck(str(tmp_path))
    for name, frame in (("grants", grants), ("catalog_objects", objects)):
        con.register(name, frame.toPandas())
    assert_same(got, con, PRIVILEGE_SINCE_SQL)
    # Replay the statements: each privilege must first appear at its time.
    since = {tuple(r)[:4]: r.since_seq for r in got.collect()}
    for now in (6, 9, 11, 12):
        held = effective_privileges_from(grants.where(f"seq <= {now}"), objects.where(f"created_seq <= {now} or kind != 'TABLE'"))
        assert {tuple(r) for r in held.collect()} == {k for k, first in since.items() if first <= now}
