"""Finds licence notices in documents: fixed phrases, and blocks of text that contain a template.

The template search is an exact set-similarity join.  Tokens are ordered by how many documents
have them, rarest first.  A block that contains enough of a template must hold one of the
template's rarest tokens (its prefix), so only blocks around such tokens are looked at; blocks with
too few tokens, or too few left from the first shared token on, are dropped before the count.
Templates are a short list given by the caller and travel with the code; documents never move.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.text_arrays import ALPHANUMERIC, Texts, Words, slices, words_of
from playmart.sources.tables import table_path

#: Phrases that name a licence.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Sentences that licence notices use, and the label of each.
TEMPLATES = {
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license": "gpl",
    "this work is licensed under the gnu general public license": "gpl",
    "licensed under the apache license version 2 0": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "released under the mit license": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution international license": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
}
RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double")


def _hashes(text: str) -> np.ndarray:
    return words_of(Texts.of(pa.array([text])), ALPHANUMERIC, lower=True).hashes


def _places(words: Words, tokens: np.ndarray) -> np.ndarray:
    """Index of each word in the sorted ``tokens``, or -1."""
    at = np.minimum(np.searchsorted(tokens, words.hashes), len(tokens) - 1)
    return np.where(tokens[at] == words.hashes, at, -1)


def document_frequencies(docs: DataFrame, text: str, tokens: np.ndarray) -> np.ndarray:
    """In how many documents each of the sorted ``tokens`` occurs, over the whole table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(tokens), np.int64)
        for batch in slices(batches, 4 << 20, 0):
            words = words_of(Texts.of(batch.column(0)), ALPHANUMERIC, lower=True)
            at = _places(words, tokens)
            pairs = np.unique(words.texts[at >= 0] * len(tokens) + at[at >= 0])
            total += np.bincount(pairs % len(tokens), minlength=len(tokens))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(tokens))), pa.array(total)], ["token", "n"])

    found = docs.select(F.col(text).cast("string")).mapInArrow(count, "token long, n long")
    out = np.zeros(len(tokens), np.int64)
    for row in found.groupBy("token").agg(F.sum("n").alias("n")).collect():
        out[row.token] = row.n
    return out


class _Join:
    """Blocks of ``2 * step`` words, one every ``step`` words, against all templates."""

    def __init__(self, templates: Mapping[str, str], tokens: np.ndarray, frequency: np.ndarray, threshold: float, step: int):
        rank = np.empty(len(tokens), np.int64)
        rank[np.lexsort((tokens, frequency))] = np.arange(len(tokens))
        self.rank, self.step = rank, step
        self.sets = [np.unique(rank[np.searchsorted(tokens, _hashes(t))]) for t in templates]
        self.labels, self.least = list(templates.values()), [math.ceil(threshold * len(s) - 1e-9) for s in self.sets]

    def matches(self, words: Words, places: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(template, texts, share of its tokens) for the blocks that contain enough of a template."""
        known = np.flatnonzero(places >= 0)
        ranks, texts = self.rank[places[known]], words.texts[known]
        within = (known - words.firsts[texts]) // self.step
        blocks_of = -(-words.counts // self.step) + 1
        block = (np.cumsum(blocks_of) - blocks_of)[texts] + within
        # A word lies in the block that begins a stretch before its own and in the one that begins with it.
        blocks = np.concatenate([block, block + 1])
        ranks, texts = np.tile(ranks, 2), np.tile(texts, 2)
        for number, (tokens, least) in enumerate(zip(self.sets, self.least, strict=True)):
            prefix = tokens[:len(tokens) - least + 1]
            candidates = np.unique(blocks[np.isin(ranks, prefix)])
            if not len(candidates):
                continue
            mine = np.isin(blocks, candidates) & np.isin(ranks, tokens)
            pairs, at = np.unique(blocks[mine] * len(self.rank) + ranks[mine], return_index=True)
            found, first, shared = np.unique(pairs // len(self.rank), return_index=True, return_counts=True)
            left = len(tokens) - np.searchsorted(tokens, pairs[first] % len(self.rank))
            enough = (shared >= least) & (left >= least)
            yield number, texts[mine][at][first][enough], shared[enough] / len(tokens)


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: Mapping[str, str] = PHRASES,
                  templates: Mapping[str, str] = TEMPLATES, threshold: float = 0.8, step: int = 32) -> DataFrame:
    """Licence labels of every document.

    Words are runs of ASCII letters, digits and any characters beyond ASCII; A-Z are lower-cased.
    A phrase counts at each place where its words follow one another.  A template counts where a
    block of ``2 * step`` words holds at least ``threshold`` of its distinct words; blocks begin
    every ``step`` words, so a notice of up to ``step`` words always lies whole in one of them.

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word (their smallest
    and largest place, from 0; null without one), base_labels (of phrases), labels (of phrases and
    templates; both distinct, sorted and joined by commas, or empty) and score: the best share of a
    template found, 1 with a phrase, 0 with neither.  A null text counts as empty.  Repeated rows
    are judged one by one.  Other columns are ignored.
    """
    tokens = np.unique(np.concatenate([_hashes(t) for t in templates]))
    join = _Join(templates, tokens, document_frequencies(docs, text, tokens), threshold, step)
    sequences = [(_hashes(p), label) for p, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            words = words_of(Texts.of(batch.column(1)), ALPHANUMERIC, lower=True)
            n = batch.num_rows
            count, first, last, score = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1), np.zeros(n)
            base: list[set[str]] = [set() for _ in range(n)]
            more: list[set[str]] = [set() for _ in range(n)]
            for sequence, label in sequences:
                at = np.flatnonzero(words.hashes[:max(0, len(words.hashes) - len(sequence) + 1)] == sequence[0])
                for i, h in enumerate(sequence):
                    at = at[words.hashes[at + i] == h]
                texts = np.searchsorted(words.firsts, at, "right") - 1
                whole = at + len(sequence) <= words.firsts[texts + 1]
                at, texts = at[whole], texts[whole]
                place = at - words.firsts[texts]
                np.add.at(count, texts, 1)
                np.minimum.at(first, texts, place)
                np.maximum.at(last, texts, place)
                score[texts] = 1
                for t in np.unique(texts).tolist():
                    base[t].add(label)
            for number, texts, share in join.matches(words, _places(words, tokens)):
                np.maximum.at(score, texts, share)
                for t in np.unique(texts).tolist():
                    more[t].add(join.labels[number])
            joined = lambda sets: pa.array([",".join(sorted(s)) for s in sets], pa.string())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(words.counts), pa.array(count), pa.array(first, mask=count == 0),
                pa.array(last, mask=count == 0), joined(base), joined([a | b for a, b in zip(base, more, strict=True)]),
                pa.array(score)], [f.split()[0] for f in RESULT.split(", ")])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(scan, RESULT)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(spark.read.parquet(table_path(source_dir, "documents")))
