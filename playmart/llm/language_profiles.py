"""Tells the language of a text by how far its most frequent letter sequences are out of place.

A profile ranks the most frequent sequences of one to three letters, word edges included.  Each
language has one, learned from labelled documents.  A text goes to the language whose profile ranks
the text's own most frequent sequences most alike: the distance is the sum of the differences in
rank, where a sequence that the profile lacks counts as last.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.text_arrays import slices
from playmart.sources.tables import table_path

#: Sequences in a profile.
SIZE = 400
#: Rows that a task looks at together; leaves 16 bits of a key to number them.
ROWS = 1 << 14
#: More languages than this are taken for a wrong column, as every task gets all profiles.
MOST_LANGUAGES = 1000
EDGE = 1
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every character, 16 bits of its lower-case letter, or EDGE where it isn't one."""
    table = np.full(sys.maxunicode + 1, EDGE, np.uint64)
    for code in range(sys.maxunicode + 1):
        letter = chr(code)
        if letter.isalpha():
            table[code] = max(ord(letter.lower()[0]) & 0xFFFF, EDGE + 1)
    return table


def _sequences(texts: list[str | None], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(owner, sequence, how often) for all letter sequences of texts, in order of owner and sequence."""
    lengths = np.array([len(t or "") + 2 for t in texts])
    chars = np.frombuffer("".join(f" {t or ''} " for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes, owner = _letters()[chars], np.repeat(owners.astype(np.uint64) << np.uint64(48), lengths)
    kept = (codes != EDGE) | np.append(True, codes[:-1] != EDGE)
    kept[np.cumsum(lengths) - lengths] = True
    codes, owner = codes[kept], owner[kept]
    single = codes != EDGE
    pairs = codes[:-1] << np.uint64(16) | codes[1:]
    triples = codes[:-2] << np.uint64(32) | pairs[1:]
    # No sequence has a word edge inside, so none crosses from one text to the next.
    keys = np.concatenate([(owner | codes)[single], (owner[:-1] | pairs)[single[:-1] | single[1:]],
                           (owner[:-2] | triples)[single[1:-1]]])
    keys.sort()
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    found = keys[firsts]
    return ((found >> np.uint64(48)).astype(np.int64), (found & np.uint64((1 << 48) - 1)).astype(np.int64),
            np.diff(np.append(firsts, len(keys))))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 4 << 20):
        for first in range(0, batch.num_rows, ROWS):
            yield batch.slice(first, ROWS)


def language_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = SIZE) -> DataFrame:
    """(lang, sequence, rank): the ``size`` most frequent letter sequences of every language, ranked from 0.

    All texts count in full.  Rows without a language or text are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            langs = batch.column(0).dictionary_encode()
            owner, sequence, times = _sequences(batch.column(1).to_pylist(), langs.indices.to_numpy())
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(owner)), pa.array(sequence), pa.array(times)],
                                             ["lang", "sequence", "times"])

    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).dropna()
    totals = rows.mapInArrow(count, "lang string, sequence long, times long").groupBy("lang", "sequence").agg(
        F.sum("times").alias("times"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "sequence"))
    return totals.withColumn("rank", rank).where(F.col("rank") <= size).select("lang", "sequence", F.col("rank") - 1)\
        .toDF("lang", "sequence", "rank")


class _Profiles:
    """Ranks of all known sequences in every language."""

    def __init__(self, rows: list, size: int):
        self.size, self.langs = size, sorted({r.lang for r in rows})
        self.sequences = np.unique([r.sequence for r in rows]).astype(np.int64)
        # The last row stands for sequences that no profile has.
        self.ranks = np.full((len(self.sequences) + 1, len(self.langs)), size, np.int64)
        for r in rows:
            self.ranks[np.searchsorted(self.sequences, r.sequence), self.langs.index(r.lang)] = r.rank

    def nearest(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """(language, closeness from 0 to 1) of each text."""
        owner, sequence, times = _sequences(texts, np.arange(len(texts)))
        order = np.lexsort((sequence, -times, owner))
        owner, sequence = owner[order], sequence[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        owner, sequence, rank = (x[rank < self.size] for x in (owner, sequence, rank))
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not len(owner) or not self.langs:
            return names, scores
        at = np.searchsorted(self.sequences, sequence)
        at[self.sequences[np.minimum(at, len(self.sequences) - 1)] != sequence] = len(self.sequences)
        found, firsts = np.unique(owner, return_index=True)
        ranks = self.ranks[at]
        apart = np.where(ranks == self.size, self.size, np.abs(ranks - rank[:, None]))
        distance = np.add.reduceat(apart, firsts)
        best = distance.argmin(axis=1)
        worst = self.size * np.diff(np.append(firsts, len(owner)))
        scores[found] = 1 - distance[np.arange(len(found)), best] / worst
        for text, lang in zip(found.tolist(), best.tolist(), strict=True):
            names[text] = self.langs[lang]
        return names, scores


def identify_languages(docs: DataFrame, profiles: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       size: int = SIZE) -> DataFrame:
    """The nearest of the languages in ``profiles`` (see :func:`language_profiles`) for every document.

    Returns doc_id, lang_pred and score, the closeness to that language's profile from 0 to 1.  A null
    text, one without a letter, and any text when there are no profiles give ``und`` and 0.  Of equally
    near languages the first by name is taken.  Repeated rows are judged one by one; other columns are
    ignored.
    """
    rows = profiles.limit(MOST_LANGUAGES * size + 1).collect()
    if len(rows) > MOST_LANGUAGES * size:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    known = _Profiles(rows, size)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            names, scores = known.nearest(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text).cast("string")).mapInArrow(
        judge, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark, source_dir: str) -> DataFrame:
    """Languages of all documents, learned from the four fifths of them that aren't held out.

    A document is held out if the CRC-32 of its id as text is divisible by 5.
    """
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(docs, language_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
