"""Operators on documents, against plain Python versions over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wharf.llm import components, near_dedup
from wharf.llm.decontaminate import benchmark_leaks, without_leaks
from wharf.llm.licenses import IMPLIED, TEMPLATES, license_notices
from wharf.llm.lm_score import corpus_scores
from wharf.llm.near_dedup import distinct_documents, near_duplicates
from wharf.llm.packing import pack, pack_documents
from wharf.llm.quality import good_documents, quality_scores

random.seed(7)
#: Other columns than id and text, named like columns the operators make.
EXTRA = ", lang string, id string, size int, component string, key string, score string"


def words(n):
    return [f"w{random.randrange(5000)}" for _ in range(n)]


def changed(text, times):
    out = text.split()
    for _ in range(times):
        out[random.randrange(len(out))] = "new" + str(random.randrange(1000))
    return " ".join(out)


BASE = [" ".join(words(120)) for _ in range(12)]
ITEM = " ".join(words(30))
TEXTS = [*BASE, BASE[0], BASE[0].upper().replace(" ", " \t"), *(changed(BASE[1], k % 4) for k in range(30)), changed(BASE[2], 20),
         None, "", " \n ", "one two", "One  two", "three", " ".join(words(30_000)) + " " + ITEM + " " + " ".join(words(3_000)), f"x {ITEM} y"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None, None, None, None, None) for i, t in enumerate(TEXTS, 10)]
    return spark.createDataFrame([*rows, rows[3], (None, BASE[4], *[None] * 6)], "doc_id bigint, text string" + EXTRA).repartition(3)


def shingles(text):
    own = (text or "").encode().lower().split()
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def true_groups():
    sets = {i: shingles(t) for i, t in enumerate(TEXTS, 10)}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group, sets


@pytest.mark.parametrize("node_size", [1024, 4])
def test_near_duplicates(docs, node_size, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_SIZE", node_size)
    group, sets = true_groups()
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        if r["doc_id"] is None:
            assert r["component_id"] is None and r["kept"]
        else:
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]], group[r["doc_id"]] == r["doc_id"])
    if node_size > 4:
        kept = distinct_documents(docs)
        assert kept.columns == docs.columns
        assert Counter(r["doc_id"] for r in kept.select("doc_id").collect()) == Counter({*group.values(), None})


def test_large_groups_of_near_copies_take_linear_work(spark, monkeypatch):
    for name, value in (("NODE_SIZE", 16), ("PIVOTS", 4), ("DEPTH", 0)):
        monkeypatch.setattr(near_dedup, name, value)
    base, made = " ".join(words(120)), []
    monkeypatch.setattr(near_dedup, "_outside", lambda *args, own=near_dedup._outside: made.append(own(*args)) or made[-1])
    for size in (150, 600):
        rows = [(i, changed(base, 1)) for i in range(size)] + [(size + i, " ".join(words(30))) for i in range(20)]
        groups = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
        assert sum(r.component_id == 0 for r in groups) == size and sum(r.kept for r in groups) == 21
    # Once the copies are one group, none has to meet the others again.
    assert [rows.count() for rows in made] == [0, 0]


def test_an_id_links_the_texts_it_holds(spark):
    one, other = " ".join(words(30)), " ".join(words(30))
    rows = [(1, one), (3, other), (5, one), (5, other), (7, " ".join(words(30)))]
    groups = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [r.component_id for r in sorted(groups)] == [1, 1, 1, 1, 7]


def test_repeated_ids_with_different_texts(spark):
    rows = [(1, BASE[0]), (2, changed(BASE[0], 1)), (2, BASE[1]), (2, BASE[1]), (3, BASE[2]), (3, BASE[3]), (4, BASE[3]), (None, BASE[0])]
    kept = distinct_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(r["text"] for r in kept) == Counter([*BASE[:4], BASE[0]])


def test_components_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_EDGES", 60)
    edges = [(i, i + 1) for i in range(100)] + [(300, 200 + i) for i in range(50)] + [(7, 7)]
    random.shuffle(edges)
    found = components.components(spark.createDataFrame(edges, "a bigint, b bigint").repartition(4)).collect()
    assert {r["vertex"]: r["component"] for r in found} == {i: 0 for i in range(1, 101)} | {i: 200 for i in [*range(201, 250), 300]}


def test_benchmark_leaks(spark, docs):
    items = spark.createDataFrame([(1, ITEM), (2, " ".join(words(40))), (3, None), (4, ""), (5, "one TWO"), (None, ITEM), (6, ITEM)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, items).collect()}
    held = {k: shingles(t) for k, t in ((1, ITEM), (5, "one TWO"), (6, ITEM))}
    assert found == {(i, k) for i, t in enumerate(TEXTS, 10) for k, s in held.items() if len(shingles(t) & s) >= 0.75 * len(s)} and len(found) == 6
    left = without_leaks(docs, items)
    assert left.columns == docs.columns and left.count() == len(TEXTS) + 2 - 4


def test_many_items_in_one_document(spark):
    items = [(i, " ".join(words(20))) for i in range(1500)]
    texts = [(1, " ".join(t for _, t in items)), (2, items[3][1]), (2, f"{items[4][1]} more"), (3, BASE[0]), (2, items[3][1])]
    found = benchmark_leaks(spark.createDataFrame(texts, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in found.collect()) == [*((1, i, 1) for i in range(1500)), (2, 3, 1), (2, 4, 1)]


def test_short_items_in_long_documents(spark):
    texts = [f"{BASE[0]} Blue  whale song {BASE[1]}", f"{BASE[0]} blue {BASE[1]} whale song", "blue whale song", "song", "whale", None]
    items = [(1, "blue whale song"), (2, "SONG"), (3, "song blue"), (4, ITEM)]
    found = benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in found.collect()) == [(0, 1, 1), (0, 2, 1), (1, 2, 1), (2, 1, 1), (2, 2, 1), (3, 2, 1)]


def test_license_notices(spark):
    texts = ["Some text.\nLicensed under CC BY-NC 4.0.", "this work is licensed under the GNU general public license version 3", "We talk of a license.", None]
    found = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(0, "CC-BY-NC-4.0"), (1, "GPL-3.0")}


def test_license_texts_against_plain_search(spark):
    def runs(text):
        own = re.findall("[^\\s!-/:-@\\[-`{-~]+", text.lower())
        return {tuple(own[i:i + 5]) for i in range(len(own) - 4)}

    texts = []
    for _, template in TEMPLATES:
        # The license amid other text, with other line breaks, some words changed, or cut in half.
        whole = " ".join(template.split())
        texts += [f"{BASE[0]} {whole} {BASE[1]}", "# " + whole.replace(" ", "\n# "), f"{BASE[2]} {changed(whole, 2)}", whole[:len(whole) // 2]]
    held = [(name, runs(t)) for name, t in TEMPLATES]
    expected = set()
    for i, text in enumerate(texts):
        own = runs(text)
        names = {name for name, r in held if r and len(r & own) >= 0.9 * len(r)}
        expected |= {(i, n) for n in names - {general for special, general in IMPLIED if special in names}}
    found = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    wanted = {(4 * k, name) for k, (name, _) in enumerate(TEMPLATES)}
    assert {(r["doc_id"], r["license"]) for r in found.collect()} == expected and len(expected & wanted) == len(wanted)


def test_language_model_scores(spark):
    texts = ["a b c d", "a b c e", "a b", "zz", None]
    rows = {r["doc_id"]: r for r in corpus_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert [rows[i]["n_words"] for i in range(5)] == [4, 4, 2, 1, 0]
    # "a b" among 9 other words: a twice, and b after it each time.
    assert rows[2]["log_score"] == pytest.approx(float(__import__("math").log(2 / 9 * 0.4 ** 2) + __import__("math").log(0.4)))
    assert rows[4]["log_score"] == 0 and rows[4]["word_score"] is None
    assert rows[3]["word_score"] < rows[2]["word_score"]


def test_packing_round_trip(docs):
    rows = pack_documents(docs.where("doc_id is not null"), (256, 1024, 4096)).collect()
    parts = defaultdict(set)
    for r in rows:
        assert r["used"] == sum(len(p["text"].encode()) + 1 for p in r["pieces"]) <= r["capacity"]
        assert r["capacity"] == min(c for c in (256, 1024, 4096) if c >= r["used"])
        for p in r["pieces"]:
            parts[p["doc_id"]].add((p["start"], p["end"], p["text"]))
    assert {i: "".join(t for _, _, t in sorted(p)) for i, p in parts.items()} == {i: t or "" for i, t in enumerate(TEXTS, 10)}
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert sum(c for c, _ in pack([random.randrange(1, 900) for _ in range(3000)], (1024, 2048))) < 1.02 * 3000 * 450 * 1.05


def test_quality_on_held_out_documents(spark):
    good = [" ".join(w.capitalize() if k % 9 == 0 else w for k, w in enumerate(words(80))) + "." for _ in range(300)]
    poor = [" ".join(w + "$$$" for w in words(80)) for _ in range(100)] + ["Again " * 80 for _ in range(100)]
    docs = spark.createDataFrame([*enumerate(good + poor), (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(500)] + [(900, None), (901, 7)], "doc_id bigint, quality int")
    rows = quality_scores(docs, labels).collect()
    judged = [r["predicted"] == (r["doc_id"] < 300) for r in rows if r["held_out"] and r["doc_id"] < 500]
    assert len(judged) > 60 and sum(judged) >= 0.98 * len(judged)
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert good_documents(docs, labels).where("doc_id < 500").count() == sum(r["predicted"] for r in rows if r["doc_id"] < 500)


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    items = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for found in (near_duplicates(none), benchmark_leaks(none, items), benchmark_leaks(docs, items), corpus_scores(none),
                  pack_documents(none), quality_scores(none, labels)):
        assert found.count() == 0
    assert quality_scores(docs, labels).count() == docs.count()
