"""Removes byte passages that an earlier document already has, by a depth-limited radix sort.

To find strings of ``depth`` bytes that occur in several documents, suffixes need no full order:
it is enough to sort them through their first ``depth`` bytes, most significant digit first, and to
stop wherever a group has one member.  The digits here are hashes of byte groups, whose order is as
good as any, since only equal groups matter:

1. The first digit is the 20-byte string with the smallest hash in a window.  Neighbouring windows
   mostly share it, so one entry stands for a run of suffixes instead of one for each byte.
2. The second digit is the whole stretch that the windows of a run cover.  Equal stretches are
   equal window by window, and the run is decided at once.
3. Runs with equal first digits but different stretches, which is to say the ends of shared
   passages, are taken apart: each of their suffixes is compared through its full depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import shared_keys
from playmart.llm.text_arrays import (PIECE, Texts, byte_values, kept_bytes, mix, smallest, sums, whole_windows,
                                      windows)
from playmart.sources.tables import table_path

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, content binary"


@dataclass
class _Runs:
    """Runs of suffixes that share a first digit: first and last start, both digits, and the document's place."""

    first: np.ndarray
    last: np.ndarray
    lead: np.ndarray
    stretch: np.ndarray
    doc: np.ndarray


def _runs(texts: Texts, depth: int, digit: int) -> Iterator[tuple[int, np.ndarray, _Runs]]:
    """(place of the piece, hash of every suffix of it through its depth, runs) for pieces of the texts."""
    for doc, piece in texts.pieces(PIECE):
        at = np.flatnonzero(whole_windows(np.diff(piece.offsets), depth))
        if not len(at):
            continue
        values = byte_values(piece)
        full = mix(windows(values, depth))
        least = smallest(mix(windows(values, digit)), depth - digit + 1)[at]
        new = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)))
        length = np.diff(np.append(new, len(at)))
        parts = -(-length // depth)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(at[new], parts) + part * depth
        last = np.minimum(first + depth, np.repeat(at[new] + length, parts)) - 1
        stretch = mix(full[first] * np.uint64(3) + (full[last] ^ (last - first).astype(np.uint64)))
        yield int(texts.offsets[doc]), full, _Runs(first, last, mix(np.repeat(least[new], parts)), stretch,
                                                   doc + np.searchsorted(piece.offsets, first, "right") - 1)


class _Block:
    """Documents of one block in the order of their ids and texts, and what is known of their suffixes so far."""

    def __init__(self, table: pa.Table, depth: int, digit: int, bits: int):
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = Texts.of(self.table["text"])
        self.ids = self.table["doc_id"].combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        self.depth, self.digit, self.bits = depth, digit, bits

    @cached_property
    def pieces(self) -> list[tuple[int, np.ndarray, _Runs]]:
        return list(_runs(self.texts, self.depth, self.digit))

    def stretches(self) -> tuple[_Runs, np.ndarray, np.ndarray, np.ndarray]:
        """(runs, distinct stretches by first place, which one each run has, is it from an earlier document here)."""
        found = [_Runs(r.first + at, r.last + at, r.lead, r.stretch, r.doc)
                 for at, _, r in self.pieces]
        none = np.zeros(0, np.int64)
        runs = _Runs(*(np.concatenate([getattr(r, k) for r in found]) if found else none.astype(kind) for k, kind in
                       (("first", int), ("last", int), ("lead", np.uint64), ("stretch", np.uint64), ("doc", int))))
        _, own, which = np.unique(runs.stretch, return_index=True, return_inverse=True)
        ids = self.ids[runs.doc]
        return runs, own, which, ids > ids[own][which]

    def ask_stretches(self) -> pa.Table:
        runs, own, _, _ = self.stretches()
        order = np.sort(own)
        return shared_keys.sent(self.number, 0, runs.stretch[order], self.ids[runs.doc[order]], self.bits, runs.lead[order])

    def decided(self, answers: pa.Table) -> tuple[_Runs, np.ndarray, np.ndarray]:
        """(runs, is the whole run repeated, must its suffixes be compared one by one)."""
        runs, own, which, later = self.stretches()
        rank = np.empty(len(own), np.int64)
        rank[np.argsort(own)] = np.arange(len(own))
        open_, earlier = shared_keys.read(answers, 0, runs.lead[np.sort(own)], self.bits)
        repeated = later | earlier[rank][which]
        return runs, repeated, open_[rank][which] & ~repeated

    def suffixes(self, runs: _Runs, open_: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(start, distinct hash, which one each has, document id) of the suffixes in open runs."""
        starts, keys, docs, seen = [], [], [], 0
        for at, full, piece in self.pieces:
            mine = open_[seen:seen + len(piece.first)]
            seen += len(piece.first)
            length = (piece.last - piece.first + 1)[mine]
            start = np.repeat(piece.first[mine], length) + np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            starts.append(start + at)
            keys.append(full[start])
            docs.append(np.repeat(piece.doc[mine], length))
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        distinct, own, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        return np.concatenate(starts), distinct, which, self.ids[np.concatenate(docs)]

    def ask_suffixes(self, answers: pa.Table) -> pa.Table:
        runs, _, open_ = self.decided(answers)
        _, distinct, which, docs = self.suffixes(runs, open_)
        return shared_keys.sent(self.number, 1, distinct, _least(docs, which, len(distinct)), self.bits)

    def cut(self, answers: pa.Table) -> pa.Table:
        runs, repeated, open_ = self.decided(answers)
        starts, distinct, which, docs = self.suffixes(runs, open_)
        earlier = shared_keys.read(answers, 1, distinct, self.bits)[1]
        single = starts[(docs > _least(docs, which, len(distinct))[which]) | earlier[which]]
        size = len(self.texts.data)
        edges = np.zeros(size + 1, np.int32)
        np.add.at(edges, np.concatenate([runs.first[repeated], single]), 1)
        np.subtract.at(edges, np.concatenate([runs.last[repeated], single]) + self.depth, 1)
        gone = np.cumsum(edges, dtype=np.int32)[:size] > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edge = self.texts.offsets[:-1][np.diff(self.texts.offsets) > 0]
        begins[edge] = gone[edge]
        return pa.table({"doc_id": self.table["doc_id"], "n_bytes": np.diff(self.texts.offsets),
                         "n_removed": sums(gone, self.texts.offsets), "n_spans": sums(begins, self.texts.offsets),
                         "content": kept_bytes(self.texts, ~gone)})

    @property
    def number(self) -> int:
        return self.table["block"][0].as_py()


def _least(docs: np.ndarray, which: np.ndarray, count: int) -> np.ndarray:
    """Smallest document id of each distinct suffix."""
    least = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(least, which, docs)
    return least


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", depth: int = 50,
                          digit: int = 20, block_bytes: int = 8 << 20) -> DataFrame:
    """Every document without the bytes of strings that begin in a document with a smaller id.

    A byte goes if it lies in a string of ``depth`` bytes that also starts in a document with a
    smaller id.  Strings are judged on the texts as given and never reach from one text into the
    next; repeats within a document stay.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal runs of removed bytes) and content: the
    bytes left, which may begin or end inside a UTF-8 character.  A null text counts as empty, a
    text of fewer than ``depth`` bytes is kept whole, a null id counts as the largest, and rows
    with the same id don't remove bytes from each other.  Other columns are ignored.

    ``digit`` is the length of the strings that suffixes are first sorted by.  ``block_bytes``
    bounds the text that a task holds at once, but for single texts that are longer.
    """
    total = shared_keys.text_bytes(docs, text)
    bits = shared_keys.bucket_bits(total, 2 * block_bytes)
    blocks = shared_keys.dealt(docs, doc_id, text, total, block_bytes)
    block = lambda table: _Block(table, depth, digit, bits)
    stretches = shared_keys.answered(blocks.groupBy("block").applyInArrow(
        lambda table: block(table).ask_stretches(), shared_keys.SENT))
    suffixes = shared_keys.answered(blocks.groupBy("block").cogroup(stretches.groupBy("block")).applyInArrow(
        lambda table, answers: block(table).ask_suffixes(answers), shared_keys.SENT))
    return blocks.groupBy("block").cogroup(stretches.unionByName(suffixes).groupBy("block")).applyInArrow(
        lambda table, answers: block(table).cut(answers), RESULT)


def documents_without_shared_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document once strings of 50 bytes from documents with smaller ids are cut."""
    kept = remove_repeated_bytes(spark.read.parquet(table_path(source_dir, "documents")))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))
