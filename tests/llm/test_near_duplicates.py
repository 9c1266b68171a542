"""Near-duplicate classes against a comparison of all pairs of made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm.near_duplicates import groups_of, near_duplicates, order_minhash, shingles, similarity
from playmart.llm.text_arrays import Texts


def common_in_order(a: list, b: list) -> int:
    """Longest common subsequence, by the textbook table."""
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def smallest_connected(nodes: list[int], pairs: list[tuple[int, int]]) -> dict[int, int]:
    root = {n: n for n in nodes}
    for a, b in pairs:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    return root


def invented_copies(seed: int) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    word = lambda: f"w{rng.randint(0, 900)}"
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, "one two"), (4, "One, two!"), (5, "the " * 60), (6, "the " * 70)]
    shared = [word() for _ in range(60)]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(30, 200))]
        if rng.random() < 0.4:
            base += shared
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = word()
            if rng.random() < 0.1:
                copy = copy[len(copy) // 2:] + copy[:len(copy) // 2]
            rows.append((len(rows) + 10, " ".join(copy)))
    return rows


def test_same_classes_as_all_pairs(spark):
    rows = invented_copies(2)
    own = [s.tolist() for s in shingles(Texts.of(pa.array([t for _, t in rows])), 5)]
    pairs = []
    for i, a in enumerate(own):
        for j in range(i):
            shared = common_in_order(a, own[j]) if set(a) & set(own[j]) else 0
            total = len(a) + len(own[j]) - shared
            exact = shared / total if total else 1.0
            found = similarity(np.array(a, np.uint64), np.array(own[j], np.uint64), 0.8)
            assert found == exact if exact >= 0.8 else found < 0.8
            if exact >= 0.8:
                pairs.append((rows[i][0], rows[j][0]))
    want = smallest_connected([i for i, _ in rows], pairs)
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, digest string")
    got = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert got == want and len(set(want.values())) < len(rows) / 2


def test_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(1, 2), (2, 3), (3, 1), (5, 5), (259, 300)]
    nodes = sorted({n for p in links if p[0] != p[1] for n in p})
    got = {r.node: r.root for r in groups_of(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == smallest_connected(nodes, [p for p in links if p[0] != p[1]])


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (9, "d")], "doc_id long, text string")
    assert sorted((str(r.doc_id), str(r.class_id)) for r in near_duplicates(docs).collect()) == [("4", "4"), ("4", "4"), ("9", "9"), ("None", "None")]
    assert near_duplicates(docs.where("false")).count() == 0


def test_family_around_the_threshold(spark):
    """Most members of a made-up family are just too unlike each other, so its buckets are mixed."""
    rng = random.Random(3)
    base = [f"w{rng.randint(0, 9000)}" for _ in range(400)]
    texts = []
    for _ in range(150):
        edited = set(rng.sample(range(len(base)), rng.randint(3, 9)))
        texts.append(" ".join(f"x{rng.randint(0, 9000)}" if i in edited else w for i, w in enumerate(base)))
    own = shingles(Texts.of(pa.array(texts)), 5)
    pairs = [(i, j) for i in range(len(own)) for j in range(i) if similarity(own[i], own[j], 0.8) >= 0.8]
    want = smallest_connected(list(range(len(own))), pairs)
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == want and 10 < len(set(want.values())) < 140


def test_partners_among_texts_of_one_template(spark):
    """Made-up texts share a template that keeps them just below the threshold; each has one partner above it."""
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(10**6)}"
    template, texts = [word() for _ in range(176)], []
    for _ in range(400):
        own = [word() for _ in range(28)]
        texts += [" ".join(template + own), " ".join(template + own[:9] + [word() for _ in range(19)])]
    own = shingles(Texts.of(pa.array(texts)), 5)
    assert similarity(own[0], own[1], 0.8) >= 0.8 > 0.78 > similarity(own[0], own[2], 0.5)
    order = rng.sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame([(order[i], t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert got == {order[i]: min(order[i], order[i ^ 1]) for i in range(len(texts))}


@pytest.mark.parametrize("words, pairs", [(8, 20_000), (13, 20_000), (60, 3000), (1000, 300), (4000, 60)])
def test_pairs_at_the_threshold_share_a_sketch(words, pairs):
    """Made-up texts and their copies, edited until they are barely near duplicates."""
    rng, found, near = np.random.default_rng(words), 0, 0
    for _ in range(pairs):
        own = rng.integers(1, 2**63, words - 4, dtype=np.uint64)
        edits = max(1, int(len(own) * (0.11 if words > 13 else 0.25)))
        new = rng.integers(1, 2**63, edits, dtype=np.uint64)
        copy = np.append(own, new)
        if words > 13:
            copy = own.copy()
            copy[rng.choice(len(own), edits, replace=False)] = new
        if similarity(own, copy, 0.8) >= 0.8:
            near += 1
            found += bool(np.intersect1d(order_minhash(own, 32, 4, 256), order_minhash(copy, 32, 4, 256)).size)
    assert near == pairs and found >= near - 1
