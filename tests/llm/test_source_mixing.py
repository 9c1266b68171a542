"""Weights against the formulas, and what the mix holds of each source."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.llm.source_mixing import mix_sources, source_weights, words

SIZES = {"a": 4000, "b": 900, "c": 300, None: 60}


@pytest.fixture(scope="module")
def docs(spark):
    rows, i = [], 0
    for source, count in SIZES.items():
        for _ in range(count):
            rows.append((i, source, "w " * (1 + i % 7), "x"))
            i += 1
    rows += [(i + 1, "empty", None, "x"), (i + 2, "empty", " ", "x")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, mix_pass string")


@pytest.mark.parametrize("entropy, max_passes", [(0.9, 100.0), (1.0, 100.0), (0.1, 100.0), (0.95, 3.0)])
def test_weights_meet_the_target(docs, entropy, max_passes):
    found = source_weights(docs, words(), entropy=entropy, max_passes=max_passes).collect()
    assert {r.source for r in found} == set(SIZES)
    weights, total = [r.weight for r in found], sum(r.n_tokens for r in found)
    assert math.isclose(sum(weights), 1)
    reached = -sum(w * math.log(w) for w in weights) / math.log(4)
    natural = -sum(r.n_tokens / total * math.log(r.n_tokens / total) for r in found) / math.log(4)
    passes = max(r.budget / r.n_tokens for r in found)
    if max_passes == 3.0:
        assert math.isclose(passes, 3.0, rel_tol=1e-4) and reached < entropy
    else:
        assert math.isclose(reached, max(entropy, natural), rel_tol=1e-5)
    exponents = {round(math.log(a.weight / b.weight) / math.log(a.n_tokens / b.n_tokens), 6) for a in found for b in found if a.n_tokens > b.n_tokens}
    assert max(exponents) - min(exponents) < 1e-4


def test_mix_fills_every_budget(docs):
    want = {r.source: r for r in source_weights(docs, words(), entropy=0.9, max_passes=6.0).collect()}
    mixed = mix_sources(docs, blocks=64, entropy=0.9, max_passes=6.0).withColumn("n", words())
    got = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    assert set(got) == set(want)
    for source, row in want.items():
        assert abs(got[source] - row.budget) <= 0.1 * row.n_tokens
    copies = Counter(r.doc_id for r in mixed.collect())
    by_source = {r.doc_id: r.source for r in docs.collect()}
    for source, row in want.items():
        full = int(row.budget // row.n_tokens)
        assert {copies[i] for i, s in by_source.items() if s == source} <= {full, full + 1}
    assert mixed.select("doc_id", "mix_pass").distinct().count() == mixed.count()


def test_columns_named_like_those_inside(docs):
    names = ["passes", "row", "block", "of_block", "mix_source", "mix_block", "own", "n_tokens", "a`b"]
    odd = docs.select("*", *[F.lit(n).alias(n) for n in names])
    mixed = mix_sources(odd, blocks=16)
    assert mixed.columns == [c for c in odd.columns if c != "mix_pass"] + ["mix_pass", "mix_order"]
    assert mixed.select("doc_id", "mix_pass", "mix_order").exceptAll(mix_sources(docs, blocks=16).select("doc_id", "mix_pass", "mix_order")).isEmpty()
    assert [r.asDict() for r in mixed.select("passes", "row", "`a``b`").distinct().collect()] == [
        {"passes": "passes", "row": "row", "a`b": "a`b"}]


def test_empty_table(docs):
    assert mix_sources(docs.where("false")).count() == 0
