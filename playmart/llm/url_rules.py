"""Allows or blocks page addresses by rules for hosts and paths, with a sorted digest array.

The rules lie in one file: their 64-bit digests in order, and their full strings.  Each executor
fetches the file once and its workers map it into memory, so a list of many millions of rules is
held once per machine.  A batch of addresses is probed with one vectorised binary search, and a
hit counts only if the stored string is the same.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from playmart.session import checkpoint_dir
from playmart.sources.tables import table_path

#: Rules of the page crawl: verdict, then host and start of the path.
CRAWL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
RESULT = "page_id long, host string, path string, rule string, verdict string"
_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
_AFTER_SCHEME = re.compile(r"([^/?#]*)([^?#]*)")


def digest_array(rules: Iterable[tuple[str, str]]) -> bytes:
    """Rules as one file: count, sorted digests, ends of the strings, verdicts (1 blocks), strings.

    A rule is a host and the start of a path, like ``example.com/en/``.  Of two rules with the
    same string, the last one holds.
    """
    held = {rule.encode(): verdict == "block" for verdict, rule in rules}
    if any(b"/" not in rule for rule in held):
        raise ValueError("a rule needs a host and a path that starts with /")
    ordered = sorted(held, key=xxhash.xxh64_intdigest)
    return b"".join([np.array([len(ordered)], np.int64).tobytes(),
                     np.array([xxhash.xxh64_intdigest(r) for r in ordered], np.uint64).tobytes(),
                     np.cumsum([len(r) for r in ordered], dtype=np.int64).tobytes(),
                     np.array([held[r] for r in ordered], np.uint8).tobytes(), *ordered])


class DigestArray:
    """The file of :func:`digest_array`, mapped into memory."""

    def __init__(self, path: str):
        held = np.memmap(path, np.uint8, "r")
        n = int(held[:8].view(np.int64)[0])
        self.digests, self.ends = held[8:8 + 8 * n].view(np.uint64), held[8 + 8 * n:8 + 16 * n].view(np.int64)
        self.blocks, self.strings = held[8 + 16 * n:8 + 17 * n], held[8 + 17 * n:]
        paths = {len(self.string(i).partition("/")[2]) + 1 for i in range(n)}
        self.path_lengths = sorted(paths)

    def string(self, i: int) -> str:
        return self.strings[self.ends[i - 1] if i else 0:self.ends[i]].tobytes().decode()

    def find(self, probes: list[str]) -> np.ndarray:
        """Place of each probe among the rules, or -1."""
        if not probes or not len(self.digests):
            return np.full(len(probes), -1)
        keys = np.fromiter((xxhash.xxh64_intdigest(p.encode()) for p in probes), np.uint64, len(probes))
        at = np.searchsorted(self.digests, keys)
        found = np.full(len(probes), -1)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == keys):
            place = int(at[i])
            while place < len(self.digests) and self.digests[place] == keys[i]:
                if self.string(place) == probes[i]:
                    found[i] = place
                    break
                place += 1
        return found


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    _, scheme, rest = (url or "").partition("://")
    return (m := _AFTER_SCHEME.match(rest))[1].translate(_LOWER) if scheme else "", m[2] if scheme else ""


def _fitting(host: str, path: str, lengths: list[int]) -> Iterator[str]:
    """Every rule string that would fit the address: each of its domains with each start of its path."""
    starts = [path[:n] for n in lengths if n <= len(path)]
    while host and starts:
        yield from (host + start for start in starts)
        _, dot, host = host.partition(".")


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], page_id: str = "page_id", url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """The verdict on every page address.

    A rule fits its host and all subdomains of it, if the path starts with the rule's path.  The
    longest fitting rule decides; without one the verdict is ``otherwise``.

    Returns page_id, host, path, rule (null if none fits) and verdict.  A null address, or one
    without ``://``, has an empty host and path, which no rule fits.  Rows are judged one by one,
    so repeated pages give repeated rows.  Other columns are ignored.
    """
    spark = pages.sparkSession
    content = digest_array(rules)
    name = f"url-rules-{hashlib.sha256(content).hexdigest()}"
    _share(spark, name, content)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = DigestArray(SparkFiles.get(name))
        for batch in batches:
            split = [host_and_path(u) for u in batch.column(1).to_pylist()]
            probes = [(i, p) for i, (host, path) in enumerate(split) for p in _fitting(host, path, held.path_lengths)]
            best: dict[int, tuple[str, int]] = {}
            for (i, probe), place in zip(probes, held.find([p for _, p in probes]).tolist(), strict=True):
                if place >= 0 and len(probe) > len(best.get(i, ("",))[0]):
                    best[i] = probe, place
            found = [best.get(i) for i in range(len(split))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([h for h, _ in split], pa.string()), pa.array([p for _, p in split], pa.string()),
                pa.array([f and f[0] for f in found], pa.string()),
                pa.array([("block" if held.blocks[f[1]] else "allow") if f else otherwise for f in found], pa.string()),
            ], ["page_id", "host", "path", "rule", "verdict"])

    return pages.selectExpr(f"cast(`{page_id}` as long) page_id", f"cast(`{url}` as string) url").mapInArrow(judge, RESULT)


def _share(spark: SparkSession, name: str, content: bytes) -> None:
    """Puts a file into the shared folder, from where every executor fetches it once."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark)}/{name}")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = files.create(path, True)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(files.makeQualified(path).toString())


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    return judge_urls(spark.read.parquet(table_path(source_dir, "pages")), CRAWL_RULES)
