"""Runs in made-up texts against a comparison of every word at every distance."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from playmart.llm.periodic_runs import periodic_runs, run_digests


def all_runs(w: list[str], least: int = 24) -> list[tuple[int, int, int]]:
    found: dict = {}
    for q in range(1, len(w) // 3 + 1):
        start = 0
        for i in range(len(w) - q + 1):
            if i == len(w) - q or w[i] != w[i + q]:
                if i - start + q >= max(least, 3 * q):
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_words(rng: random.Random) -> list[str]:
    """Made-up words with stretches that repeat two to six times, at short and long periods."""
    out: list[str] = []
    letters = rng.choice([2, 3, 50, 1000])
    while len(out) < rng.choice([10, 200, 900]):
        period = rng.choice([1, 2, 5, 24, 32, 33, 48, 49, 72, 73, 108, 109, 200, 250])
        part = [str(rng.randrange(letters)) for _ in range(period)]
        out += [part[i % period] for i in range(int(period * rng.uniform(2.5, 6)))] if rng.random() < 0.6 else part[:20]
    return out


def test_runs_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [repetitive_words(rng) for _ in range(150)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    for i, words in enumerate(texts):
        runs = all_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs
        gone = {j for s, n, q in runs for j in range(s + q, s + n)}
        assert got[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in gone)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a " * 30), (4, "a " * 30), (None, "b\tc\n" * 12 + "b"), (5, "a " * 23)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumns({"runs": F.lit(1), "start": F.lit("x")})
    found = periodic_runs(docs)
    assert sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()) == [
        (0, 25, [(0, 25, 2)], "b c"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""),
        (4, 30, [(0, 30, 1)], "a"), (4, 30, [(0, 30, 1)], "a"), (5, 23, [], " ".join("a" * 23))]
    best = {r.doc_id: r for r in run_digests(found).collect()}
    assert (best[None].start, best[None].length, best[None].period, best[None].exponent_milli) == (0, 25, 2, 12500)
    assert best[1].exponent_milli is None and best[1].n_runs == 0
    assert periodic_runs(docs.limit(0)).count() == 0


def test_repeats_that_are_no_runs(spark):
    docs = spark.createDataFrame([(1, " ".join(["a"] * 20 + [str(i) for i in range(90)]))], "doc_id int, text string")
    assert periodic_runs(docs).first().runs == []
