"""Removes word passages that an earlier document already has, by level-wise doubling.

A window of ``window`` words can only repeat if the shorter windows in it repeat.  So the search
starts with windows of ``shortest`` words, and only where those occur again does it go on with
windows of twice the length, until the full length is reached or no candidate survives.  On the
short levels one sub-window stands for each full window: the one with the smallest hash, which is
the same wherever the full window occurs.  That keeps the levels exact and their exchange small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import shared_keys
from playmart.llm.text_arrays import (SPACED, Texts, Words, covered, joined_words, mix, smallest, sums, whole_windows,
                                      windows, words_of)
from playmart.sources.tables import table_path

RESULT = "doc_id long, n_words long, n_removed long, text string"


@dataclass
class _Block:
    """Documents of one block in the order of their ids, with the whole windows in them."""

    table: pa.Table
    texts: Texts
    words: Words
    starts: np.ndarray
    window: int

    @classmethod
    def of(cls, table: pa.Table, window: int) -> _Block:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = Texts.of(table["text"])
        words = words_of(texts, SPACED)
        return cls(table, texts, words, np.flatnonzero(whole_windows(words.counts, window)), window)

    def repeated(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hash, start) of the first occurrence of every window in the block, and the starts of the later ones."""
        keys = mix(windows(self.words.hashes, self.window))[self.starts] if len(self.starts) else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        first = np.append(True, keys[order][1:] != keys[order][:-1])[:len(keys)]
        firsts = np.sort(order[first])
        return keys[firsts], self.starts[firsts], self.starts[order[~first]]

    def stand_ins(self, length: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct stand-ins of ``length`` words for the windows at ``starts``, and which one each window has."""
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        least = smallest(mix(windows(self.words.hashes, length)), self.window - length + 1)[starts]
        runs = np.append(True, least[1:] != least[:-1])
        keys, which = np.unique(least[runs], return_inverse=True)
        return mix(keys), which[np.cumsum(runs) - 1]

    def docs(self, starts: np.ndarray) -> np.ndarray:
        """Document id of each window; a missing id counts as larger than all others."""
        ids = self.table["doc_id"].combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        return ids[np.searchsorted(self.words.firsts, starts, "right") - 1]


def _survivors(block: _Block, answers: pa.Table | None, lengths: list[int], bits: int):
    """First windows of the block that are still candidates after the answered levels, and the later ones."""
    keys, starts, later = block.repeated()
    for level, length in enumerate(lengths):
        sent, which = block.stand_ins(length, starts)
        alive = shared_keys.read(answers, level, sent, bits)[0][which]
        keys, starts = keys[alive], starts[alive]
    return keys, starts, later


def _ask(lengths: list[int], level: int, window: int, bits: int):
    """Function of a block that asks for the windows of one level, given the answers of the levels before."""

    def of_block(documents: pa.Table, answers: pa.Table | None) -> pa.Table:
        number = documents["block"][0].as_py() if documents.num_rows else 0
        block = _Block.of(documents, window)
        keys, starts, _ = _survivors(block, answers, lengths[:level], bits)
        if level == len(lengths):
            return shared_keys.sent(number, level, keys, block.docs(starts), bits)
        return shared_keys.sent(number, level, block.stand_ins(lengths[level], starts)[0], None, bits)

    return of_block if level else lambda documents: of_block(documents, None)


def _cut(lengths: list[int], window: int, bits: int):
    def of_block(documents: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block.of(documents, window)
        keys, starts, later = _survivors(block, answers, lengths, bits)
        earlier = shared_keys.read(answers, len(lengths), keys, bits)[1]
        removed = covered(np.concatenate([starts[earlier], later]), window, len(block.words.starts))
        return pa.table({"doc_id": block.table["doc_id"], "n_words": block.words.counts,
                         "n_removed": sums(removed, block.words.firsts),
                         "text": joined_words(block.texts, block.words, ~removed)})

    return of_block


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 20,
                             shortest: int = 5, block_bytes: int = 16 << 20) -> DataFrame:
    """Every document without the words of passages that begin earlier elsewhere.

    A word goes if it lies in a window of ``window`` words whose words also stand, in the same
    order, at an earlier place: in a document with a smaller id, or further up in the same one.
    Words are runs without ASCII white space.  Windows are judged on the texts as given.

    Returns doc_id, n_words, n_removed and text: the words left, joined by one space.  A null or
    empty text has no words and an empty result; a text shorter than a window is kept whole; a
    null id counts as the largest; of rows with the same id, the one with the smaller text comes
    first.  Other columns are ignored.

    ``window`` must be ``shortest`` times a power of two.  ``block_bytes`` bounds the text that a
    task holds at once, but for single texts that are longer.
    """
    lengths = [shortest]
    while lengths[-1] < window:
        lengths.append(lengths[-1] * 2)
    if lengths.pop() != window:
        raise ValueError(f"{window} is not {shortest} times a power of two")
    total = shared_keys.text_bytes(docs, text)
    bits = shared_keys.bucket_bits(total, 2 * block_bytes)
    blocks = shared_keys.dealt(docs, doc_id, text, total, block_bytes)
    answers = None
    for level in range(len(lengths) + 1):
        ask = _ask(lengths, level, window, bits)
        if answers is None:
            asked = blocks.groupBy("block").applyInArrow(ask, shared_keys.SENT)
            answers = shared_keys.answered(asked)
        else:
            asked = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(ask, shared_keys.SENT)
            answers = answers.unionByName(shared_keys.answered(asked))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_cut(lengths, window, bits), RESULT)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document once passages of 20 words repeated from earlier text are cut."""
    kept = remove_repeated_passages(spark.read.parquet(table_path(source_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
