"""The pipeline over a small made-up corpus: odd documents, an empty table, a stopped run."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def corpus(spark, tmp_path):
    draw = random.Random(5)

    def text(end):
        return " ".join(f"w{draw.randrange(3000)}{end}" for _ in range(60)) + "."

    good, poor = [text("") for _ in range(60)], [text("$$$") for _ in range(60)]
    # The password is made up.
    texts = [*good, *poor, good[0], f"{good[1]} password = abc123def", None, ""]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[5]], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, good[2])], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), good


def test_a_stopped_run_continues(spark, corpus, monkeypatch):
    folder, good = corpus
    stages, calls = corpus_pipeline.STAGES, []

    def traced(name, stage, fails):
        def work(*args):
            calls.append(name)
            if fails:
                raise RuntimeError("stopped")
            return stage(*args)
        return name, work

    monkeypatch.setattr(corpus_pipeline, "STAGES", [traced(*s, i == 2) for i, s in enumerate(stages)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, folder, f"{folder}/run")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [traced(*s, False) for s in stages])
    rows = corpus_pipeline.run(spark, folder, f"{folder}/run").collect()
    names = [name for name, _ in stages]
    assert calls == names[:3] + names[2:]
    texts = [p["text"] for r in rows for p in r["pieces"]]
    assert all(sum(g in t for t in texts) == (g != good[2]) for g in good)
    assert not any("abc123def" in t or "$$$" in t for t in texts)


def test_empty_table(spark, corpus, tmp_path):
    folder = f"{tmp_path}/none"
    spark.createDataFrame([], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
