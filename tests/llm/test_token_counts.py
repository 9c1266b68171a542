"""Token counts against the tokenizer on whole texts, and what the cache spares."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from playmart.llm.token_counts import CACHE, count_tokens


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def invented_texts() -> list[str | None]:
    rng = random.Random(3)
    signs = [" ", " ", "  ", "\n", "\t", " ", "　", " ", "\u0085", "\x1c", "é", "日本", "'s", "'", "a", "Then", "12", "<|endoftext|>", "!?", "ß", "😀", " "]
    return [None, "", " ", "a" * 5000] + ["".join(rng.choice(signs) for _ in range(rng.randint(1, 60))) for _ in range(1500)] + ["same text"] * 50


def test_counts_and_cache(spark, model, tmp_path):
    texts, cache = invented_texts(), str(tmp_path / "cache")
    library = Tokenizer.from_file(model)
    want = {i: (len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 4) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    for part in (docs.where("doc_id % 2 = 0"), docs, docs):
        got = {r.doc_id: tuple(r)[1:] for r in count_tokens(part, model, cache, limit=4).collect()}
        assert got == {i: want[i] for i in got} and len(got) == part.count()
    stored = spark.read.schema(CACHE).parquet(cache)
    assert stored.count() == stored.select("text_digest").distinct().count() == len({t or "" for t in texts})
    assert count_tokens(docs.where("false"), model, str(tmp_path / "none")).count() == 0
