"""Words, windows and hashes of many texts at once, as numpy arrays over Arrow string buffers.

The functions work on whole Arrow columns inside a task: one pass over the UTF-8 bytes finds
every word, and hashes of consecutive words or bytes are built by doubling. Nothing crosses the
border between two texts, and a null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial hashes.
BASE = 0x9E3779B97F4A7C15


def _table(*ranges: tuple[int, int]) -> np.ndarray:
    """True for every byte outside the given (first, last) ranges."""
    inside = np.ones(256, dtype=bool)
    for first, last in ranges:
        inside[first:last + 1] = False
    return inside


#: Bytes of words split at ASCII white space, kept as they are.
SPACED = _table((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words of letters and digits, where every byte beyond ASCII counts as a letter.
ALPHANUMERIC = _table((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

_RANDOM = np.random.Generator(np.random.PCG64(20240101)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = _RANDOM.copy()
_LOWERED[0x41:0x5B] = _RANDOM[0x61:0x7B]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit hash over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Texts:
    """UTF-8 bytes of several texts end to end; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.cast(pa.large_string()).chunks or [pa.array([], pa.large_string())])
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets, data = column.buffers()
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        places = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(held[places[0]:places[-1]], places - places[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def pieces(self, size: int) -> Iterator[tuple[int, Texts]]:
        """(first text, texts) of runs of whole texts of about ``size`` bytes; a longer text is alone."""
        first = 0
        while first < len(self):
            last = max(first + 1, int(np.searchsorted(self.offsets, self.offsets[first] + size, "right")) - 1)
            at = self.offsets[first:last + 1]
            yield first, Texts(self.data[at[0]:at[-1]], at - at[0])
            first = last


def slices(batches: Iterator[pa.RecordBatch], size: int, column: int = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text in ``column``; a longer text is alone."""
    for batch in batches:
        for first, piece in Texts.of(batch.column(column)).pieces(size):
            yield batch.slice(first, len(piece))


@dataclass
class Words:
    """Words of several texts: byte spans, 64-bit hashes, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    @property
    def texts(self) -> np.ndarray:
        """Index of the text of each word."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts)


#: Bytes of text that one step of a byte-wise computation takes, to bound its temporary arrays.
PIECE = 1 << 20


def words_of(texts: Texts, letters: np.ndarray, lower: bool = False) -> Words:
    """Every maximal run of ``letters`` in each text; ``lower`` hashes A-Z as a-z."""
    parts, at, held = [], 0, 0
    for _, piece in texts.pieces(PIECE):
        w = _piece_words(piece, letters, lower)
        parts.append(Words(w.starts + at, w.ends + at, w.hashes, w.firsts[:-1] + held))
        at, held = at + len(piece.data), held + len(w.starts)
    if not parts:
        return _piece_words(texts, letters, lower)
    joined = [np.concatenate([getattr(w, k) for w in parts]) for k in ("starts", "ends", "hashes", "firsts")]
    return Words(*joined[:3], np.append(joined[3], held))


def _piece_words(texts: Texts, letters: np.ndarray, lower: bool) -> Words:
    data, offsets, n = texts.data, texts.offsets, len(texts.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    inside = letters[data]
    before, after = np.empty(n, bool), np.empty(n, bool)
    before[0], before[1:], after[-1], after[:-1] = False, inside[:-1], False, inside[1:]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, _word_hashes(data, inside, starts, ends, lower), np.searchsorted(starts, offsets))


def _word_hashes(data: np.ndarray, inside: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    powers = np.full(int(lengths.max()), BASE, np.uint64).cumprod(dtype=np.uint64)
    within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = (_LOWERED if lower else _RANDOM)[data[inside]] * powers[within]
    return mix(np.add.reduceat(values, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def byte_values(texts: Texts) -> np.ndarray:
    """A random 64-bit value for each byte, to build window hashes from."""
    return _RANDOM[texts.data]


def windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive values, built from windows of half the width; not mixed."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    size, power, total, done = 1, values, None, 0
    while True:
        if width & size:
            part = power[done:done + len(values) - width + 1]
            total = part.copy() if total is None else total * np.uint64(pow(BASE, size, 2**64)) + part
            done += size
        if done == width:
            return total
        power = power[:-size] * np.uint64(pow(BASE, size, 2**64)) + power[size:]
        size *= 2


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def whole_windows(lengths: np.ndarray, width: int) -> np.ndarray:
    """For every window start over all texts of the given lengths: does the window end in its text?"""
    total = int(lengths.sum())
    fits = np.ones(max(total - width + 1, 0), bool)
    ends = np.cumsum(lengths)
    edges = np.zeros(total + 1, np.int64)
    np.add.at(edges, np.maximum(ends - width + 1, ends - lengths), 1)
    np.add.at(edges, ends, -1)
    return fits & (np.cumsum(edges)[:len(fits)] == 0)


def covered(starts: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in a window of ``width`` that begins at one of ``starts``."""
    edges = np.zeros(total + width + 1, np.int32)
    edges[:total + 1] += np.bincount(starts, minlength=total + 1).astype(np.int32)
    edges[width:] -= edges[:total + 1].copy()
    return np.cumsum(edges)[:total] > 0


def sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each text, whose first places are ``firsts``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[firsts[1:]] - total[firsts[:-1]]


def kept_bytes(texts: Texts, keep: np.ndarray, kind: pa.DataType = pa.binary()) -> pa.Array:
    """Each text without the bytes where ``keep`` is False."""
    places = np.concatenate([[0], np.cumsum(keep, dtype=np.int64)])[texts.offsets]
    return pa.Array.from_buffers(kind, len(texts), [None, pa.py_buffer(places.astype(np.int32)),
                                                   pa.py_buffer(texts.data[keep])])


def joined_words(texts: Texts, words: Words, keep: np.ndarray) -> pa.StringArray:
    """The kept words of each text, joined by one space."""
    starts, ends = words.starts[keep], words.ends[keep]
    in_text = words.texts[keep]
    data = texts.data.copy()
    follows = np.append(in_text[1:] == in_text[:-1], False) if len(in_text) else np.zeros(0, bool)
    data[ends[follows]] = 0x20
    edges = np.zeros(len(data) + 2, np.int8)
    edges[starts] += 1
    edges[ends + follows] -= 1
    return kept_bytes(Texts(data, texts.offsets), np.cumsum(edges, dtype=np.int8)[:len(data)] > 0, pa.string())
