"""Bytes cut from later documents, against a search over every string of the given depth."""

from __future__ import annotations

import pytest

from playmart.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.conftest import invented_documents


def plain_search(rows: list[tuple[int, str | None]], depth: int) -> dict[int, tuple[int, int, int, bytes]]:
    seen: set[bytes] = set()
    out = {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        own = [data[i:i + depth] for i in range(len(data) - depth + 1)]
        for i, key in enumerate(own):
            if key in seen:
                gone[i:i + depth] = b"\1" * depth
        seen.update(own)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("seed, depth, digit, block_bytes", [(1, 50, 20, 1 << 20), (2, 50, 20, 3000), (3, 12, 5, 2000)])
def test_same_as_plain_search(spark, seed, depth, digit, block_bytes):
    rows = invented_documents(seed) + [(1, "ab" * 300), (7000, "x" + "ab" * 80 + "y"), (7001, "b" * 130), (7002, "b" * 90)]
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, content string")
    got = remove_repeated_bytes(docs, depth=depth, digit=digit, block_bytes=block_bytes).collect()
    want = plain_search(rows, depth)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.content)) for r in got} == want
    assert len(got) == len(rows)


def test_rows_with_the_same_id(spark):
    """Such rows leave each other whole, in whatever order the stages see them."""
    rows = [(doc_id % 9, text) for doc_id, text in invented_documents(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = remove_repeated_bytes(docs, depth=12, digit=5, block_bytes=1500).collect()
    want = []
    for doc_id, text in rows:
        data = (text or "").encode()
        seen = {t[i:i + 12] for d, t in ((d, (t or "").encode()) for d, t in rows if d < doc_id) for i in range(len(t) - 11)}
        gone = {i + j for i in range(len(data) - 11) if data[i:i + 12] in seen for j in range(12)}
        want.append((doc_id, len(data), len(gone), bytes(b for i, b in enumerate(data) if i not in gone)))
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.content)) for r in got) == sorted(want)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
