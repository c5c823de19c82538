"""The corpus pipeline on a small folder of its own."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, _key string"


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=80)) + "." for _ in range(120)]
    texts += [texts[0], texts[1] + " more", None, ""]
    texts += ["### $$$ %%% " * 30 + words[i] for i in range(40)]
    rows = [(i, t, "en", "s", len(t or ""), None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 120), 0) for i in range(len(texts)) if i < 120 or i > 123]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0, name
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(120)) <= kept
    assert not kept & {120, 121, *range(124, len(texts))}


def test_copies_with_long_and_short_lines_stay_alike_and_leave_one(spark, tmp_path):
    rng = random.Random(9)

    def line(size):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(size))

    texts = ["\n".join(line(size) for size in (60, 12, 20, 8, 30, 20)) for _ in range(12)]
    texts += [t + " end" for t in texts[:6]] + texts[6:]
    rows = [(i, t, "en", "s", len(t), None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    stages = dict(corpus_pipeline.STAGES)
    cleaned = stages["line dedup"](spark, docs, str(tmp_path))
    assert {r.doc_id: r.text for r in cleaned.collect()} == dict(enumerate(texts))
    kept = stages["near dedup"](spark, cleaned, str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in kept} == dict(enumerate(texts[:12]))
