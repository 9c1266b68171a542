"""Passages of words cut from later places, against a search over all pairs of windows."""

from __future__ import annotations

import re

import pytest

from playmart.llm.substring_dedup import remove_repeated_passages
from tests.llm.conftest import invented_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_search(rows: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, str]]:
    seen: set[tuple[str, ...]] = set()
    out = {}
    for doc_id, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("seed, window, shortest, block_bytes", [(1, 20, 5, 1 << 20), (2, 20, 5, 3000), (3, 8, 2, 2000),
                                                                 (4, 4, 4, 1500)])
def test_same_as_plain_search(spark, seed, window, shortest, block_bytes):
    rows = invented_documents(seed)
    docs = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, n_words string")
    got = remove_repeated_passages(docs, window=window, shortest=shortest, block_bytes=block_bytes).collect()
    want = plain_search(rows, window)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want
    assert len(got) == len(rows) and any(n for _, n, _ in want.values())


def test_a_text_that_repeats_itself_keeps_its_first_window(spark):
    docs = spark.createDataFrame([(1, "a " * 100)], "doc_id long, text string")
    row = remove_repeated_passages(docs).first()
    assert (row.n_words, row.n_removed, row.text) == (100, 99, "a")


def test_empty_table_and_bad_length(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_passages(docs, window=21)
