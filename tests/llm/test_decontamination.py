"""Benchmark text in documents, against a search of every window in every document."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from playmart.llm.decontamination import FMIndex, benchmark_hits, without_benchmark_text

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text: str | None, items: list[tuple[int, str | None]], window: int) -> tuple[int, int, list[int], set[int]]:
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        want = words(passage)
        for i in range(max(len(want) - window, 0) + 1 if want else 0):
            part = want[i:i + window]
            for j in range(len(own)):
                if own[j:j + len(part)] == part:
                    hit.update(range(j, j + len(part)))
                    found.add(item)
    return len(own), len(hit), sorted(found), hit


def invented(seed: int) -> tuple[list[tuple[int, str | None]], list[tuple[int, str | None]]]:
    rng = random.Random(seed)
    vocabulary = ["the", "Of", "é", "a1", "zz"] + [f"w{i}" for i in range(40)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 4, 9, 15, 30]))) for i in range(5, 25)] + [(30, None), (31, ""), (32, "..."), (33, "q " * 40)]
    docs: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, "q " * 100), (3, "!")]
    for i in range(4, 90):
        parts = [rng.choice(items)[1] or "" if rng.random() < 0.4 else text(rng.randint(1, 30)) for _ in range(rng.randint(1, 5))]
        docs.append((i, (" " if rng.random() < 0.5 else " other ").join(parts).upper() if i % 9 == 0 else " x ".join(parts)))
    return docs, items


@pytest.mark.parametrize("window, options", [(10, {}), (4, {"shard_bytes": 900}), (6, {"slice_bytes": 400})])
def test_same_as_plain_search(spark, window, options):
    rows, items = invented(window)
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, hit string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(docs, benchmark, window=window, **options)
           .select("row.doc_id", "n_words", "n_hit", "items").collect()}
    want = {i: plain(t, items, window) for i, t in rows}
    assert got == {i: w[:3] for i, w in want.items()}
    left = {r.doc_id: r for r in without_benchmark_text(docs, benchmark, window=window, **options).collect()}
    for i, text in rows:
        n, n_hit, _, hit = want[i]
        assert (i in left) == (n_hit == 0 or n_hit < n)
        if i in left:
            assert words(left[i].text) == [w for j, w in enumerate(words(text)) if j not in hit] and left[i].hit == "x"
            assert n_hit or left[i].text == (text or "")


def test_no_benchmark_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_hits(docs, none).first().n_words == 2
    assert benchmark_hits(docs.where("false"), none).count() == 0


def test_index_finds_every_place():
    rng = np.random.default_rng(1)
    text = np.concatenate([np.append(0, rng.integers(1, 4, n)) for n in rng.integers(1, 60, 30)])
    index = FMIndex(text)
    for length in (1, 2, 5):
        phrases = np.unique([text[i:i + length] for i in range(len(text) - length) if (text[i:i + length] > 0).all()], axis=0)
        low, high = index.search(phrases, np.full(len(phrases), length))
        for phrase, a, b in zip(phrases, low, high, strict=True):
            want = [i for i in range(len(text) - length + 1) if (text[i:i + length] == phrase).all()]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == want
