"""Finds benchmark text in documents with an FM-index for each shard of the corpus.

Every shard of documents is indexed once, and all test phrases are looked up in it together: a
backward search narrows the range of suffixes that begin with a phrase, one word at a time, with
ranks from a wavelet matrix, and the places come from sampled suffix positions.  Words that no
phrase has can't be part of a match, so the index covers only stretches of benchmark words that are
long enough for one.  The benchmark travels to the documents in slices of bounded size; documents
never move.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.text_arrays import ALPHANUMERIC, Texts, kept_bytes, slices, sums, words_of
from playmart.sources.tables import table_path

#: Every so many places of the text, and every first one of a stretch, have their position stored.
SAMPLE = 8


class FMIndex:
    """Index of a text of symbols from 1 up, in which 0 parts the text into stretches.

    The text must begin with 0.  Phrases hold no 0, so a match never crosses one.
    """

    def __init__(self, text: np.ndarray):
        self.size, self.bits = len(text), max(1, int(text.max()).bit_length())
        self.suffixes = _sorted_suffixes(text)
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << self.bits))])
        before = text[self.suffixes - 1]
        self.before = before
        kept = (self.suffixes % SAMPLE == 0) | (before == 0)
        self.sampled, self.positions = kept, self.suffixes[kept]
        self.sample_rank = np.cumsum(kept) - 1
        self.levels = []
        for bit in range(self.bits - 1, -1, -1):
            ones = (before >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), self.size - int(ones.sum())))
            before = np.concatenate([before[~ones], before[ones]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol precedes one of the first ``places`` suffixes."""
        low, high = np.zeros(len(symbols), np.int64), places
        for bit, ones, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase (a row, filled up with 0 on the right)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for step in range(int(lengths.max(initial=0))):
            live = np.flatnonzero((lengths > step) & (low < high))
            symbols = phrases[live, lengths[live] - 1 - step]
            low[live], high[live] = (self.below[symbols] + self.rank(symbols, edge[live]) for edge in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Place in the text of each suffix: steps back to the nearest sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(open_ := np.flatnonzero(~self.sampled[rows])):
            symbols = self.before[rows[open_]]
            rows[open_] = self.below[symbols] + self.rank(symbols, rows[open_])
            steps[open_] += 1
        return self.positions[self.sample_rank[rows]] + steps


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling; every 0 counts as a symbol of its own, in text order."""
    zeros = text == 0
    rank = np.where(zeros, np.cumsum(zeros) - 1, text.astype(np.int64) + zeros.sum())
    size = 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-size] = rank[size:] + 1
        key = rank * (int(rank.max()) + 2) + np.where(zeros, 0, after)
        order = np.argsort(key, kind="stable")
        new = np.append(0, np.cumsum(key[order][1:] != key[order][:-1]))
        if new[-1] == len(text) - 1:
            return order
        rank = np.empty(len(text), np.int64)
        rank[order] = new
        zeros, size = np.zeros(len(text), bool), size * 2


@dataclass
class _Phrases:
    """Distinct windows of some benchmark items as symbols, and the items that have each of them."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]], window: int) -> _Phrases:
        words = words_of(Texts.of(pa.array([text for _, text in rows], pa.string())), ALPHANUMERIC, lower=True)
        vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
        found: dict[tuple[int, ...], set[int]] = {}
        for (item, _), first, count in zip(rows, words.firsts.tolist(), words.counts.tolist(), strict=False):
            own = (symbols[first:first + count] + 1).tolist()
            for i in range(max(count - window, 0) + 1 if count else 0):
                found.setdefault(tuple(own[i:i + window]), set()).add(item)
        table = np.zeros((len(found), window), np.int64)
        for row, phrase in zip(table, found, strict=True):
            row[:len(phrase)] = phrase
        sizes = np.array([len(s) for s in found.values()], np.int64)
        return cls(vocabulary, table, np.array([len(p) for p in found], np.int64), np.append(0, np.cumsum(sizes)),
                   np.array([i for s in found.values() for i in sorted(s)], np.int64))

    def occurrences(self, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place of its first word, window) of every occurrence in texts of the given word hashes."""
        none = np.zeros(0, np.int64)
        if not len(self.windows) or not len(hashes):
            return none, none
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        edge = np.ones(len(hashes) + 1, bool)
        edge[1:-1] = known[1:] != known[:-1]
        edge[firsts] = True
        start = np.flatnonzero(edge)
        length = np.diff(start)
        start, length = (x[known[start[:-1]] & (length >= self.lengths.min())] for x in (start[:-1], length))
        if not len(start):
            return none, none
        # Long enough stretches of benchmark words, each after a 0.
        places = np.repeat(start - 1, length + 1) + np.arange(length.sum() + len(length)) - np.repeat(
            np.cumsum(length + 1) - length - 1, length + 1)
        text = at[places] + 1
        text[np.cumsum(length + 1) - length - 1] = 0
        index = FMIndex(text)
        low, high = index.search(self.windows, self.lengths)
        count = np.maximum(high - low, 0)
        rows = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return places[index.locate(rows)], np.repeat(np.arange(len(count)), count)


def _search(phrases: _Phrases, shard_bytes: int):
    """Function of rows (row, text, n_words, n_hit, hit, items) that adds what these phrases hit."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, shard_bytes):
            words = words_of(Texts.of(batch.column(1)), ALPHANUMERIC, lower=True)
            places, windows = phrases.occurrences(words.hashes, words.firsts)
            hit = _bits(batch.column(4), words.firsts)
            edges = np.zeros(len(hit) + 1, np.int64)
            np.add.at(edges, places, 1)
            np.subtract.at(edges, places + phrases.lengths[windows], 1)
            hit |= np.cumsum(edges)[:-1] > 0
            size = phrases.firsts[windows + 1] - phrases.firsts[windows]
            item = np.repeat(phrases.firsts[windows], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            before = batch.column(5)
            of_text = np.concatenate([np.repeat(np.searchsorted(words.firsts, places, "right") - 1, size),
                                      np.repeat(np.arange(len(before)), before.value_lengths().to_numpy())])
            pairs = np.unique(np.stack([of_text, np.append(phrases.items[item], before.flatten().to_numpy())]), axis=1)
            bounds = np.searchsorted(pairs[0], np.arange(len(before) + 1)).astype(np.int32)
            n_hit = sums(hit, words.firsts)
            packed = [np.packbits(hit[a:b]).tobytes() if n else b"" for n, a, b in
                      zip(n_hit.tolist(), words.firsts[:-1].tolist(), words.firsts[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(words.counts), pa.array(n_hit), pa.array(packed, pa.binary()),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(pairs[1]))], batch.schema.names)

    return search


def _bits(column: pa.Array, firsts: np.ndarray) -> np.ndarray:
    """One flag for each word from the packed flags of each text; none where they are empty."""
    out = np.zeros(firsts[-1], bool)
    for i, bits in enumerate(column.to_pylist()):
        if bits:
            out[firsts[i]:firsts[i + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=firsts[i + 1] - firsts[i])
    return out


def _items(benchmark: DataFrame, item_id: str, text: str, slice_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """Benchmark items in slices of about ``slice_bytes``, one at a time."""
    items = benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(text).cast("string").alias("text")).dropna()
    count = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // slice_bytes))
    for i in range(count):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item"), F.lit(count)) == i).collect()]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = 10, shard_bytes: int = 8 << 20,
                   slice_bytes: int = 16 << 20) -> DataFrame:
    """Words of every document that lie in benchmark text.

    A document word is hit if it lies in an occurrence of ``window`` consecutive words of an item,
    or of a whole item that is shorter.  Words are runs of ASCII letters, digits and any characters
    beyond ASCII; A-Z are lower-cased.

    Returns row (a struct of the document's other columns), text, n_words, n_hit, hit (one bit for
    each word, most significant first; empty without a hit) and items (ids of the items found,
    ascending).  A null text has no words; items that are null or have no words match nothing;
    items with the same id count as one.  Repeated documents are searched one by one.

    ``shard_bytes`` of text share an index.  A benchmark of more than ``slice_bytes`` is applied
    slice by slice to the same rows.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    found = docs.select(F.struct(*others).alias("row"), F.col(text).cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.lit(0).cast("long").alias("n_hit"), F.lit(b"").alias("hit"), F.array().cast("array<long>").alias("items"))
    for items in _items(benchmark, item_id, item_text, slice_bytes):
        found = found.mapInArrow(_search(_Phrases.of(items, window), shard_bytes), found.schema)
    return found


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 4 << 20):
        texts = Texts.of(batch.column(1))
        words = words_of(texts, ALPHANUMERIC, lower=True)
        hit = np.flatnonzero(_bits(batch.column(2), words.firsts))
        follows = np.append((np.diff(hit) == 1) & (np.diff(words.texts[hit]) == 0), False)[:len(hit)]
        edges = np.zeros(len(texts.data) + 1, np.int64)
        np.add.at(edges, words.starts[hit], 1)
        np.subtract.at(edges, np.where(follows, words.starts[np.minimum(hit + 1, len(words.starts) - 1)], words.ends[hit]), 1)
        yield pa.RecordBatch.from_arrays([batch.column(0), kept_bytes(texts, np.cumsum(edges)[:-1] == 0, pa.string())], ["row", "text"])


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents, all columns as they were, without the stretches that :func:`benchmark_hits` finds.

    A document of which no word is left is dropped; one without a hit stays as it is.
    """
    found = benchmark_hits(docs, benchmark, text, **options).where("n_hit = 0 or n_hit < n_words")
    clean = found.select("row", "text", "hit").mapInArrow(_cut, found.select("row", "text").schema)
    return clean.select(*[F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document stem from benchmark items, and from which."""
    docs, benchmark = (spark.read.parquet(table_path(source_dir, name)) for name in ("documents", "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return benchmark_hits(docs.select("doc_id", "text"), benchmark).select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
