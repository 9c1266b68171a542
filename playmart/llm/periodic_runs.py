"""Finds stretches of a text that repeat with one period, and keeps the first period of each.

A run is a stretch of words with smallest period p, at least three periods and ``least_words`` long,
that can't be extended on either side.  Every task looks at the documents it has, many at a time:

* Periods up to ``SHORT`` are found by comparing each word with the one that many places on.
* Longer ones are found scale by scale.  A scale covers the periods in (low, width] and hashes every
  ``width`` consecutive words.  Inside a run of such a period, equal hashes stand a whole number of
  periods apart, and the minima of windows of hashes repeat with the period, so two successive
  equal minima give the period.  Each such pair is extended by comparing the words themselves.

The windows of a scale are short enough that every run of its periods holds one and, a period later,
its copy, so no run is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.text_arrays import SPACED, Texts, Words, joined_words, mix, slices, smallest, windows, words_of

#: Longest period that is found by direct comparison.
SHORT = 32
RUNS = "array<struct<start: long, length: long, period: long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _parted(words: Words, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes of the chosen texts, each followed by a value of its own, first place of each text)."""
    counts = words.counts[texts]
    firsts = np.cumsum(counts + 1) - counts - 1
    out = np.empty(int(counts.sum()) + len(texts), np.uint64)
    ends = firsts + counts
    inner = np.ones(len(out), bool)
    inner[ends] = False
    out[inner] = words.hashes[np.repeat(words.firsts[:-1][texts] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]
    out[ends] = mix(texts.astype(np.uint64) + np.uint64(1 << 40))
    return out, firsts


def _short_runs(ids: np.ndarray, least_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(starts, lengths, period) of stretches that repeat with a period of up to ``SHORT``."""
    for lag in range(1, min(SHORT, len(ids) - 1) + 1):
        same = np.flatnonzero(ids[lag:] == ids[:-lag])
        if len(same):
            first = np.flatnonzero(np.append(True, np.diff(same) != 1))
            lengths = np.diff(np.append(first, len(same))) + lag
            enough = lengths >= max(least_words, 3 * lag)
            yield same[first[enough]], lengths[enough], lag


def _repeated_minima(ids: np.ndarray, low: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance to the next equal one) of hashes of ``width`` words that are minima of some window."""
    window = 2 * low - width + 1
    if len(ids) < width + window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = mix(windows(ids, width))
    edge = np.full(window - 1, ~np.uint64(0))
    highest = ~smallest(np.concatenate([edge, ~smallest(hashes, window), edge]), window)
    places = np.flatnonzero(hashes == highest)
    places = places[np.argsort(hashes[places], kind="stable")]
    distance = np.diff(places)
    pairs = (np.diff(hashes[places]) == 0) & (distance >= low) & (distance <= width)
    return places[:-1][pairs], distance[pairs]


def _reach(left: np.ndarray, right: np.ndarray, step: int) -> int:
    """How many leading values of two arrays are equal."""
    done, end = 0, min(len(left), len(right))
    while done < end:
        differ = left[done:min(done + step, end)] != right[done:min(done + step, end)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = min(done + step, end), step * 2
    return end


def _long_runs(ids: np.ndarray, low: int, width: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of runs with a period from ``low`` to ``width``."""
    places, distances = _repeated_minima(ids, low, width)
    ends: dict[int, int] = {}
    for i in np.lexsort((places, distances)).tolist():
        at, lag = int(places[i]), int(distances[i])
        if at < ends.get(lag, 0):
            continue
        after = at + _reach(ids[at:], ids[at + lag:], width)
        before = at - _reach(ids[:at][::-1], ids[:at + lag][::-1], width)
        ends[lag] = after
        if after + lag - before >= 3 * lag:
            yield before, after + lag - before, lag


def find_runs(words: Words, least_words: int = 24) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in this order; starts count words from 0 in each text."""
    found = []

    def add(firsts: np.ndarray, texts: np.ndarray, starts, lengths, periods) -> None:
        starts = np.asarray(starts, np.int64)
        at = np.searchsorted(firsts, starts, "right") - 1
        found.append(np.stack([texts[at], starts - firsts[at], np.asarray(lengths, np.int64),
                               np.broadcast_to(np.asarray(periods, np.int64), starts.shape)], axis=1))

    texts = np.flatnonzero(words.counts >= max(least_words, 3))
    if len(texts):
        ids, firsts = _parted(words, texts)
        for starts, lengths, lag in _short_runs(ids, least_words):
            add(firsts, texts, starts, lengths, lag)
    low, width = SHORT + 1, SHORT * 3 // 2
    while len(texts := texts[words.counts[texts] >= max(least_words, 3 * low)]):
        ids, firsts = _parted(words, texts)
        runs = [r for r in _long_runs(ids, low, width) if r[1] >= least_words]
        if runs:
            add(firsts, texts, *zip(*runs, strict=True))
        low, width = width + 1, width * 3 // 2
    runs = np.concatenate([np.zeros((0, 4), np.int64), *found])
    if not len(runs):
        return runs
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch found with several periods has the smallest; the others are multiples of it.
    runs = runs[np.append(True, np.any(np.diff(runs[:, :3], axis=0) != 0, axis=1))]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapsed(words: Words, runs: np.ndarray) -> np.ndarray:
    """Which words stay: all but those of a run after its first period."""
    text, start, length, period = runs.T
    edges = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edges, words.firsts[text] + start + period, 1)
    np.add.at(edges, words.firsts[text] + start + length, -1)
    return np.cumsum(edges)[:-1] == 0


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = 24) -> DataFrame:
    """Runs of every document and its text without their repetitions.

    Words are stretches without ASCII white space, compared as they are.  Returns doc_id, n_words,
    runs (start, length and period in words, by start, then period) and collapsed: the words outside
    of runs and those of each run's first period, joined by one space.  A null or empty text has no
    words and no runs.  Repeated rows are judged one by one, and other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            texts = Texts.of(batch.column(1))
            words = words_of(texts, SPACED)
            runs = find_runs(words, least_words)
            offsets = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
            fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words.counts), pa.ListArray.from_arrays(pa.array(offsets), fields).cast(_RUNS),
                 joined_words(texts, words, _collapsed(words, runs))], ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text).cast("string")).mapInArrow(
        scan, f"doc_id {kind}, n_words long, runs {RUNS}, collapsed string")


def run_digests(runs: DataFrame) -> DataFrame:
    """One row per row of :func:`periodic_runs` with its strongest run and digests of all runs and the text left.

    The strongest run has the most periods (then the smallest start and period); its columns start,
    length, period and exponent_milli (1000 periods, rounded down) are null without a run.
    runs_sha256 is that of a line ``start,length,period`` for each run, collapsed_sha256 that of the text.
    """
    # Two different quotients of word counts below 2**26 differ as doubles too.
    best = F.expr("""array_min(transform(runs, r -> named_struct(
        'rank', -(r.length / r.period), 'start', r.start, 'period', r.period, 'length', r.length)))""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return runs.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
