"""The stages one after another, on documents and tables that the test makes up."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))
    passage = text(30)
    rows = [(i, text(60), "en", f"s{i % 3}", 1) for i in range(300)]
    rows += [(1000, rows[5][1], "en", "s0", 1), (1001, rows[6][1] + " more", "en", "s1", 1), (1002, f"{text(30)} {passage} {text(30)}", "en", "s2", 1),
             (1003, None, None, None, None), (1004, "too short", "en", "s0", 1), (None, text(50), "en", "s1", 1), (1005, passage, "en", "s1", 1)]
    rows += [(2000 + i, f"{text(40)}\nSubscribe to our list number {i}", "en", "s2", 1) for i in range(20)]
    make = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    make("documents", rows, COLUMNS)
    make("labels", [(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    make("benchmark", [(1, passage), (2, None)], "item_id long, text string")
    docs, ids, texts = spark.read.parquet(f"{tmp_path}/documents.parquet"), [], []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns[:5] == docs.columns
        out.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        held = docs.collect()
        ids.append({r.doc_id for r in held})
        texts.append({r.doc_id: r.text for r in held})
    clean = set(range(300)) | {None, 1002} | set(range(2000, 2020))
    assert ids[0] == clean | {1000, 1001, 1005} and ids[1] == ids[0]
    assert [i for i in range(2000, 2020) if "Subscribe" in texts[1][i]] == [2000]
    assert ids[2] == clean | {1005} and ids[3] == clean
    assert passage in texts[2][1002] and not set(passage.split()) <= set(texts[3][1002].split())
    assert ids[4] <= clean


def test_run_over_empty_tables(spark, tmp_path):
    for name, schema in (("documents", COLUMNS), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
