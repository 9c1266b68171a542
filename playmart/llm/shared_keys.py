"""Finds which 64-bit keys of one block of documents other documents hold too.

Documents are dealt into blocks by a hash of their id.  A block sends each of its keys once, packed
with the id of the first document that has it; buckets of the key space compare what all blocks
sent and answer with two bits for each key.  A key that a third of all documents share thus costs
one entry per block, and neither a block nor a bucket grows with how often a key occurs.

Both sides of the exchange are deterministic, so lost tasks are simply computed again, and a block
that computes its keys once more reads the answers in the order in which it sent the keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENT = "bucket int, block int, round int, short boolean, keys binary, docs binary, leads binary"
ANSWERS = "block int, round int, bucket int, elsewhere binary, earlier binary"


def text_bytes(docs: DataFrame, text: str) -> int:
    """UTF-8 bytes of a column over the whole table."""
    return int(docs.agg(F.sum(F.octet_length(text))).first()[0] or 0)


def dealt(docs: DataFrame, doc_id: str, text: str, total_bytes: int, block_bytes: int) -> DataFrame:
    """(block, doc_id, text): documents in blocks of about ``block_bytes`` of text."""
    blocks = max(1, -(-total_bytes // block_bytes))
    return docs.select(F.pmod(F.xxhash64(F.col(doc_id)), F.lit(blocks)).cast("int").alias("block"),
                       F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))


def bucket_bits(total_bytes: int, bucket_bytes: int) -> int:
    """Leading key bits that name a bucket: one bucket for about ``bucket_bytes`` of text, a power of two."""
    return max(1, int(np.ceil(np.log2(max(1, total_bytes / bucket_bytes)))))


def _slices(keys: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, places of its keys in order) for every bucket that has keys."""
    buckets = (keys >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32)
    order = np.argsort(buckets, kind="stable")
    found, first = np.unique(buckets[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]), strict=False)


def _short(keys: np.ndarray, bits: int) -> bytes:
    """The 32 bits of each key that follow those of its bucket."""
    return ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32).tobytes()


def sent(block: int, round_: int, keys: np.ndarray, docs: np.ndarray | None, bits: int,
         leads: np.ndarray | None = None) -> pa.Table:
    """Rows that ask about ``keys``, each given once.

    Without ``docs`` only 32 bits beyond the bucket are compared, which is enough to rule keys
    out.  Keys with the same one of ``leads`` go to the same bucket.
    """
    rows = []
    for bucket, at in _slices(keys if leads is None else leads, bits):
        if docs is None:
            rows.append((bucket, True, _short(keys[at], bits), b"", b""))
        else:
            rows.append((bucket, False, keys[at].tobytes(), docs[at].tobytes(),
                         b"" if leads is None else _short(leads[at], bits)))
    column = lambda i, kind: pa.array([r[i] for r in rows], kind)
    same = lambda value: pa.array([value] * len(rows), pa.int32())
    return pa.table({"bucket": column(0, pa.int32()), "block": same(block), "round": same(round_),
                     "short": column(1, pa.bool_()), "keys": column(2, pa.binary()), "docs": column(3, pa.binary()),
                     "leads": column(4, pa.binary())})


def groups(order: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(group of each entry, first place of each group in ``order``), where equal entries stand side by side."""
    new = np.append(True, np.any([v[order][1:] != v[order][:-1] for v in values], axis=0))
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return group, np.flatnonzero(new)


def _verdicts(keys: np.ndarray, docs: np.ndarray | None, leads: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of every key that a bucket has; see :func:`answered`."""
    order = np.argsort(keys) if leads is None else np.lexsort((keys, leads))
    group, firsts = groups(order, keys)
    if docs is None:
        return (np.diff(np.append(firsts, len(keys))) > 1)[group], np.zeros(len(keys), bool)
    earlier = docs > np.minimum.reduceat(docs[order], firsts)[group]
    if leads is None:
        return (np.diff(np.append(firsts, len(keys))) > 1)[group], earlier
    lead, firsts = groups(order, leads)
    differ = np.minimum.reduceat(keys[order], firsts) != np.maximum.reduceat(keys[order], firsts)
    differ &= np.minimum.reduceat(docs[order], firsts) != np.maximum.reduceat(docs[order], firsts)
    return differ[lead] & ~earlier, earlier


def _compare(asked: pa.Table) -> pa.Table:
    rows = asked.to_pylist()
    flat = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in rows])
    ends = np.cumsum([len(r["keys"]) // (4 if r["short"] else 8) for r in rows])
    keys = flat("keys", np.uint32 if rows[0]["short"] else np.uint64)
    docs = None if rows[0]["short"] else flat("docs", np.int64)
    elsewhere, earlier = _verdicts(keys, docs, flat("leads", np.uint32) if rows[0]["leads"] else None)
    packed = lambda bits: pa.array([np.packbits(x).tobytes() for x in np.split(bits, ends[:-1])], pa.binary())
    return pa.table({"block": asked["block"], "round": asked["round"], "bucket": asked["bucket"],
                     "elsewhere": packed(elsewhere), "earlier": packed(earlier)})


def answered(asked: DataFrame) -> DataFrame:
    """Two bits for each key sent: another block sent it too; a document with a smaller id has it.

    With leads, the first bit says instead that nobody earlier has the key, while another document
    has its lead with a different key.
    """
    return asked.groupBy("bucket").applyInArrow(_compare, ANSWERS)


def read(answers: pa.Table, round_: int, keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each key; ``keys`` are those that named the buckets, in the order in which they were sent."""
    rows = {r["bucket"]: r for r in answers.to_pylist() if r["round"] == round_}
    out = np.zeros((2, len(keys)), bool)
    for bucket, at in _slices(keys, bits):
        for held, name in zip(out, ("elsewhere", "earlier"), strict=True):
            held[at] = np.unpackbits(np.frombuffer(rows[bucket][name], np.uint8), count=len(at)).astype(bool)
    return out[0], out[1]
