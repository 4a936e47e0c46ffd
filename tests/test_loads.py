"""Load laws: reruns add nothing, refreshes never double, quarantine splits lines."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck
from wharf.plans import people, trips
from wharf.plans.items import infer_schema
from wharf.sources.stage import Stage
from wharf.streaming.loads import IncrementalTripLoad


def root():
    return os.path.join(data_dir(), "sf0.01")


def write_gzip(path, lines):
    import gzip
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as fh:
        fh.write("".join(l + "\n" for l in lines))


GOOD = "60,2024-01-01 10:00:00,2024-01-01 10:01:00,7,A,1.5,2.5,8,B,1.0,2.0,9,M,Subscriber,1980,1"
BAD = "6x,2024-01-01 10:00:00,2024-01-01 10:01:00,7,A,1.5,2.5,8,B,1.0,2.0,9,M,Subscriber,1980,1"


def test_incremental_rerun_adds_nothing(spark, tmp_path):
    stage = str(tmp_path / "stage")
    write_gzip(f"{stage}/trips/2024/01/a.csv.gz", [GOOD, BAD, GOOD])
    load = IncrementalTripLoad(spark, stage, str(tmp_path / "work"))
    load.run()
    assert load.trips.read().count() == 2 and load.quarantine.read().count() == 1
    load.run()
    assert load.trips.read().count() == 2
    write_gzip(f"{stage}/trips/2024/02/b.csv.gz", [GOOD])
    write_gzip(f"{stage}/other/c.csv.gz", [GOOD])
    load.run()
    assert load.trips.read().count() == 3
    q = load.quarantine.read().collect()
    assert [(r.file_name, r.line_no) for r in q] == [("trips/2024/01/a.csv.gz", 2)]


def test_truncate_reload_never_doubles(spark, tmp_path):
    stage = str(tmp_path / "stage")
    write_gzip(f"{stage}/trips/x.csv.gz", [GOOD, GOOD, BAD])
    earlier = trips.parse_trip_lines(spark.createDataFrame(
        [("old", 1, GOOD)] * 5, "file_name string, line_no bigint, line string"))
    out = trips.trips_truncate_reload(spark, stage, earlier, runs=3)
    assert out.count() == 2
    assert out.schema == trips.TRIP_SCHEMA


def test_named_files_and_listing(spark, tmp_path):
    stage = str(tmp_path / "stage")
    write_gzip(f"{stage}/trips/a.csv.gz", [GOOD])
    write_gzip(f"{stage}/elsewhere/b.csv.gz", [GOOD, GOOD])
    got = trips.load_trips_named_files(spark, stage, ["elsewhere/b.csv.gz", "elsewhere/b.csv.gz", "missing.csv.gz"])
    assert got.count() == 2 and {r.file_name for r in got.collect()} == {"elsewhere/b.csv.gz"}
    listed = {r.name: r.size for r in Stage(spark, stage).list_files().collect()}
    assert set(listed) == {"trips/a.csv.gz", "elsewhere/b.csv.gz"} and min(listed.values()) > 0


def test_line_numbers_across_many_files(spark, tmp_path):
    stage = str(tmp_path / "stage")
    for i in range(5):
        write_gzip(f"{stage}/trips/f{i}.csv.gz", [f"{j}" for j in range(1, 40 + i)])
    lines = Stage(spark, stage).read_lines(prefix="trips/").collect()
    assert all(int(r.line) == r.line_no for r in lines) and len(lines) == sum(39 + i for i in range(5))


def test_percentiles_within_rank_tolerance(spark):
    got = {r.usertype: r for r in trips.trip_duration_percentiles(spark, root()).collect()}
    con = duck(root())
    exact = con.sql(f"""SELECT usertype, list_sort(list(tripduration)) AS d FROM ({trips.ACCEPTED_TRIPS_SQL})
                        WHERE tripduration IS NOT NULL GROUP BY usertype""").fetchall()
    for usertype, durations in exact:
        n = len(durations)
        r = got[usertype]
        assert r.n_trips == n
        for p, value in ((0.5, r.p50), (0.95, r.p95)):
            lo = durations.index(value) + 1
            hi = n - durations[::-1].index(value)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def canonical(text: str) -> str:
    """JSON text compared by value: key order, white space and number form ignored."""
    def norm(v):
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        if isinstance(v, list):
            return [norm(x) for x in v]
        if isinstance(v, Decimal):
            return str(v.normalize())
        return v
    return json.dumps(norm(json.loads(text, parse_float=Decimal, parse_int=Decimal)), sort_keys=True)


def test_raw_documents_equal_source_json(spark, tmp_path):
    (tmp_path / "people").mkdir()
    landed = duck(root()).sql("SELECT raw FROM people_docs WHERE raw IS NOT NULL").fetchall()
    (tmp_path / "people" / "all.json").write_text("".join(raw + people.RECORD_SEPARATOR for raw, in landed))
    docs = people.load_people_json(spark, str(tmp_path))
    got = sorted(canonical(r.j) for r in docs.select(F.to_json("doc").alias("j")).collect())
    valid = duck(root()).sql(people.VALID_PEOPLE_SQL).fetchall()
    want = sorted(canonical(doc) for _, doc in valid)
    assert len(got) == len(want)
    assert got == want


def test_batch_failure_then_restart_counts_once(spark, tmp_path):
    stage = str(tmp_path / "stage")
    write_gzip(f"{stage}/trips/a.csv.gz", [GOOD, GOOD, BAD])

    class FailsOnce(IncrementalTripLoad):
        failed = False

        def _batch(self, batch, batch_id):
            super()._batch(batch, batch_id)
            if not FailsOnce.failed:
                FailsOnce.failed = True
                raise RuntimeError("simulated failure after the batch wrote its output")

    work = str(tmp_path / "work")
    first = FailsOnce(spark, stage, work)
    try:
        first.run()
    except Exception:
        pass
    assert FailsOnce.failed
    again = IncrementalTripLoad(spark, stage, work)
    again.run()
    again.run()
    assert again.trips.read().count() == 2 and again.quarantine.read().count() == 1


def test_names_with_spaces_and_symbols(spark, tmp_path):
    stage = tmp_path / "stage"
    (stage / "trips" / "a b").mkdir(parents=True)
    (stage / "trips" / "a b" / "f+1 %.csv").write_text("x\ny\n")
    s = Stage(spark, str(stage))
    assert {r.file_name for r in s.read_lines(prefix="trips/").collect()} == {"trips/a b/f+1 %.csv"}
    assert [r.name for r in s.list_files().collect()] == ["trips/a b/f+1 %.csv"]


def test_empty_files_are_listed_and_hidden_ones_refused(spark, tmp_path):
    stage = Stage(spark, str(tmp_path))
    (tmp_path / "trips" / "new").mkdir(parents=True)
    (tmp_path / "trips" / "new" / "a[1].csv").write_text("1\n2\n")
    (tmp_path / "trips" / "b c.csv").write_text("")
    (tmp_path / "trips" / "_SUCCESS").write_text("")
    assert {r["name"]: r["size"] for r in stage.list_files("trips/").collect()} == {"trips/new/a[1].csv": 4, "trips/b c.csv": 0}
    assert stage.read_lines(files=["trips/new/a[1].csv", "trips/none.csv"]).count() == 2
    (tmp_path / "trips" / "new" / "_late.csv").write_text("3\n")
    for read in (lambda: stage.list_files(), lambda: stage.read_lines("trips/"), lambda: stage.read_lines(files=["trips/new/_late.csv"])):
        with pytest.raises(ValueError, match="_late.csv"):
            read()


def test_columns_are_required_only_if_every_file_requires_them(spark, tmp_path):
    import pyarrow as pa
    from pyarrow import parquet
    for name, required in (("a b", (True, True)), ("c", (True, False))):
        schema = pa.schema([pa.field(c, pa.int64(), nullable=not r) for c, r in zip("xy", required)])
        parquet.write_table(pa.table({"x": [1], "y": [2]}, schema=schema), tmp_path / f"{name}.parquet")
    found = {r["column_name"]: (r["type"], r["nullable"]) for r in infer_schema(spark, str(tmp_path)).collect()}
    assert found == {"x": ("bigint", False), "y": ("bigint", True)}
