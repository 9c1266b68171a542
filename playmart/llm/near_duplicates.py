"""Groups documents that are copies of each other but for small edits, by Order MinHash.

A sketch of a text takes the few labelled shingles (five words and the count of earlier equal
shingles) with the smallest hashes and keeps them in text order, so moved text changes it as well as
edited text.  Texts that share a sketch are candidates.  An alignment of their shingles within the
band that the threshold allows then decides.

Exact copies are united before anything else, and each text is aligned with one first member of its
buckets.  The members of buckets that still hold several groups are then searched exactly.  Two texts
at the threshold must share one of their rarest shingles, early enough in both that what follows can
still make up the rest, and their bitmaps may differ little.  In rounds, each member is aligned with one
drawn from another group that it meets so, and groups are united after each round; a family of near
copies thus grows together at a cost in proportion to its members.  When a round finds few links, all
pairs of different groups that are left are aligned, so no link is lost.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.text_arrays import ALPHANUMERIC, Texts, mix, slices, windows, words_of
from playmart.session import checkpoint_dir
from playmart.sources.tables import table_path

_ODD = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Rounds end once one draws or links no more than this part of the pairs that the largest one drew.
WORTH = 0.1
#: Words of the bitmap that sums up a text's shingles.
BITS = [f"bits{i}" for i in range(16)]
#: Numbers of shingles of texts that can be near duplicates by one shingle left out, at a similarity of 0.8 or more.
FEW = (4, 9)


def shingles(texts: Texts, size: int) -> list[np.ndarray]:
    """Hashes of every text's shingles in text order, each labelled with how often it came before."""
    words = words_of(texts, ALPHANUMERIC, lower=True)
    hashes = mix(windows(words.hashes, size))
    out = []
    for first, count in zip(words.firsts.tolist(), words.counts.tolist(), strict=False):
        own = hashes[first:first + count - size + 1] if count >= size else mix(windows(words.hashes[first:first + count], max(count, 1)))
        order = np.argsort(own, kind="stable")
        place = np.arange(len(own))
        start = np.maximum.accumulate(np.where(np.append(True, own[order][1:] != own[order][:-1])[:len(own)], place, 0))
        seen = np.empty(len(own), np.uint64)
        seen[order] = place - start
        out.append(mix(own + seen * np.uint64(0xC2B2AE3D27D4EB4F)))
    return out


def order_minhash(own: np.ndarray, sketches: int, picks: int, sample: int) -> np.ndarray:
    """One key for each sketch: the ``picks`` smallest shingles under its order of hashes, in text order.

    Of a long text, the ``sample`` shingles with the smallest hashes stand for all.  Texts of few
    shingles share few sketches, but there a near duplicate has just one shingle more or less, so they
    also get keys of all their shingles and of all but one.
    """
    if not len(own):
        return np.zeros(0, np.uint64)
    if len(own) > sample:
        own = own[np.sort(np.argpartition(own, sample)[:sample])]
    keys = np.arange(1, sketches + 1, dtype=np.uint64)
    if len(own) > picks:
        ranks = mix(own[None, :] * _ODD[:sketches, None])
        chosen = own[np.sort(np.argpartition(ranks, picks, axis=1)[:, :picks], axis=1)]
    else:
        chosen = np.broadcast_to(own, (sketches, len(own)))
    keys = _in_order(keys, chosen.T)
    if FEW[0] <= len(own) <= FEW[1]:
        keys = np.append(keys, _in_order(np.zeros(1, np.uint64), own[:, None]))
        if len(own) > FEW[0]:
            keys = np.append(keys, _in_order(np.zeros(len(own), np.uint64), np.stack([np.delete(own, i) for i in range(len(own))], axis=1)))
    return keys


def _in_order(keys: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Hashes that continue ``keys`` by one shingle from each of the ``columns``."""
    for column in columns:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Shared shingles in the same order as a part of all shingles, aligned within the band of the threshold.

    Below the threshold, the true value may be higher than the one returned, but never reaches it.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    least = threshold * (len(a) + len(b)) / (1 + threshold)
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(at_a) < least - 1e-9:
        return 0.0
    band = max(len(a), len(b)) - least + 1e-9
    near = np.abs(at_a - at_b) <= band
    path = at_b[near][np.argsort(at_a[near])]
    if len(path) and not (np.diff(path) > 0).all():
        tails: list[int] = []
        for place in path.tolist():
            if (i := bisect_left(tails, place)) == len(tails):
                tails.append(place)
            else:
                tails[i] = place
        path = np.array(tails)
    return len(path) / (len(a) + len(b) - len(path))


def stored(table: DataFrame) -> DataFrame:
    """The table, written to the shared folder and read back.

    Its size is then known and its small files are read together.  So Spark sends a small table to the
    others instead of shuffling them, and a round costs few tasks and files.
    """
    spark = table.sparkSession
    path = f"{checkpoint_dir(spark)}/near-duplicates-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.parquet(path)


def groups_of(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that it is connected to.

    Neighbours are hung below the smallest one they know, from larger and from smaller nodes in
    turn, until nothing moves.  Links stay in the shared folder; only their count and a checksum
    reach the driver.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("root"))
        small = hung.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root").unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now


def _sketch(size: int, sketches: int, picks: int, sample: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            keys = [order_minhash(own, sketches, picks, sample) for own in shingles(Texts.of(batch.column(1)), size)]
            ends = np.append(0, np.cumsum([len(k) for k in keys])).astype(np.int32)
            flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                                             ["doc_id", "digest", "keys"])

    return sketch


def _align(size: int, threshold: float):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 << 20, 2):
            left, right = (shingles(Texts.of(batch.column(i)), size) for i in (2, 3))
            near = pa.array([similarity(a, b, threshold) >= threshold for a, b in zip(left, right, strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(near)

    return align


def _parts(size: int):
    """(doc_id, n, shingle) for every shingle of a text that has n."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            own = shingles(Texts.of(batch.column(1)), size)
            counts = np.array([len(o) for o in own], np.int64)
            flat = np.concatenate(own).view(np.int64) if own else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.repeat(np.arange(len(own)), counts))),
                                              pa.array(np.repeat(counts, counts)), pa.array(flat)], ["doc_id", "n", "shingle"])

    return parts


def _compare(size: int, threshold: float):
    """Links (a, b) between the groups of a cell's pairs; pairs that earlier links connect are not aligned."""

    def compare(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        own = dict(zip(texts["doc_id"].to_pylist(), shingles(Texts.of(texts["text"]), size), strict=True))
        above: dict[int, int] = {}

        def top(group: int) -> int:
            while (up := above.get(group, group)) != group:
                above[group] = group = above.get(up, up)
            return group

        links = []
        for a, b, root_a, root_b in zip(*[pairs[c].to_pylist() for c in ("a", "b", "root_a", "root_b")], strict=True):
            x, y = top(root_a), top(root_b)
            if x != y and similarity(own[a], own[b], threshold) >= threshold:
                above[max(x, y)] = min(x, y)
                links.append((x, y))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return compare


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, threshold: float = 0.8,
                    sketches: int = 32, picks: int = 4, sample: int = 256) -> DataFrame:
    """(doc_id, class_id) for every document: the smallest id among its near duplicates.

    Two texts are near duplicates if the shingles of ``size`` words that they share in the same
    order make up at least ``threshold`` of all their shingles, and classes are what such pairs
    connect.  Words are runs of ASCII letters, digits and any characters beyond ASCII, A-Z
    lower-cased.  Texts of fewer words have one shingle.  Equal texts are always in one class; null
    counts as empty.  Repeated rows are all returned; a document without an id gets no class.  Other
    columns are ignored.

    A pair at the threshold shares a sketch with a probability of about ``threshold ** picks``, so
    with the defaults at most a few in a million such pairs have no sketch in common.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    sketched = rows.withColumn("digest", F.md5(F.col("text").cast("binary"))).mapInArrow(
        _sketch(size, sketches, picks, sample), "doc_id long, digest string, keys array<long>").checkpoint()
    copies = sketched.groupBy("digest").agg(F.min("doc_id").alias("first"))
    own = sketched.join(copies, "digest").where("doc_id = first").dropDuplicates(["doc_id"])
    members = own.select("doc_id", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = members.join(shared, "key").checkpoint()

    def aligned(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs)
        left = pairs.join(rows.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        right = rows.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")).join(pairs.select("b"), "b", "left_semi")
        return stored(left.join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(_align(size, threshold), "a long, b long"))

    def searched(roots: DataFrame) -> tuple[DataFrame, int]:
        """The rarest shingles of members of mixed buckets, by which those that may reach the threshold meet.

        Every row also has what rules out most other pairs: how many shingles follow, how many only this
        text has, and a bitmap of the others.
        """
        placed = members.join(roots, "doc_id")
        mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
        open_ = stored(placed.join(mixed, "key").select("doc_id").distinct())
        parts = stored(rows.join(open_, "doc_id", "left_semi").mapInArrow(_parts(size), "doc_id long, n long, shingle long"))
        held = parts.groupBy("shingle").agg(F.count("*").alias("of")).where("of > 1")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright("shingle", 8), F.lit(64)).cast("int"))
        bits = [F.bit_xor(F.when(F.pmod("shingle", F.lit(len(BITS))) == i, bit).otherwise(0)).alias(b) for i, b in enumerate(BITS)]
        # Shingles of one text alone come first in its order; only their number matters.
        ordered = parts.join(held, "shingle").groupBy("doc_id", "n").agg(
            F.array_sort(F.collect_set(F.struct("of", "shingle"))).alias("common"), *bits)
        placed = ordered.select("*", F.posexplode("common").alias("at", "part"), (F.col("n") - F.size("common")).alias("alone"))
        early = placed.select("part.shingle", "doc_id", "n", "alone", (F.size("common") - F.col("at")).alias("left"), *BITS)
        return stored(early.where(F.col("left") >= threshold * F.col("n") - 1e-9)), parts.count()

    def alike(a: str, b: str) -> Column:
        """May two texts reach the threshold?  Every differing bit takes a shingle that only one of them has."""
        of = lambda c: (F.col(f"{a}.{c}"), F.col(f"{b}.{c}"))
        enough = F.least(*of("left")) >= threshold / (1 + threshold) * sum(of("n")) - 1e-9
        differ = sum((F.bit_count(x.bitwiseXOR(y)) for x, y in map(of, BITS)), sum(of("alone")))
        return enough & (differ <= (1 - threshold) / (1 + threshold) * sum(of("n")) + 1e-9)

    def drawn(early: DataFrame, number: int) -> DataFrame:
        """(a, b, root_a, root_b): for each member one of another group that may be near it, drawn anew in each round."""
        member = F.struct(F.xxhash64("doc_id", "shingle", F.lit(number)).alias("draw"), *early.columns)
        ends = early.groupBy("shingle").agg(F.min(member).alias("low"), F.max(member).alias("high"),
                                            F.min("root").alias("first"), F.max("root").alias("last")).where("first < last")
        other = F.when(F.col("low.root") != F.col("own.root"), F.col("low")).when(F.col("high.root") != F.col("own.root"), F.col("high"))
        met = early.select("shingle", F.struct(*early.columns).alias("own")).join(ends, "shingle").select("own", other.alias("other"))
        one = met.where(alike("own", "other")).groupBy("own.doc_id", "own.root").agg(
            F.min(F.struct("other.draw", "other.doc_id", "other.root")).alias("other"))
        return one.select(F.col("other.doc_id").alias("a"), F.col("doc_id").alias("b"), F.col("other.root").alias("root_a"), F.col("root").alias("root_b"))

    def apart(early: DataFrame) -> DataFrame:
        """(a, b, root_a, root_b): all pairs of different groups that may reach the threshold."""
        pairs = early.alias("a").join(early.alias("b"), "shingle").where("a.doc_id < b.doc_id and a.root != b.root").where(alike("a", "b"))
        return pairs.select(*[F.col(f"{end}.{c}").alias(name.format(end)) for c, name in (("doc_id", "{}"), ("root", "root_{}")) for end in "ab"]).distinct()

    def compared(pairs: DataFrame, total: int) -> DataFrame:
        """Links between groups.  Texts are dealt into blocks, and go once to each pair of blocks that has pairs of them."""
        blocks = total // 200_000 + 1
        block = lambda end: F.pmod(F.xxhash64(end), F.lit(blocks))
        pairs = stored(pairs.withColumn("cell", F.least(block("a"), block("b")) * blocks + F.greatest(block("a"), block("b"))))
        wanted = pairs.select("cell", F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        texts = rows.join(stored(wanted), "doc_id").select("cell", "doc_id", "text")
        return stored(texts.groupBy("cell").cogroup(pairs.groupBy("cell")).applyInArrow(_compare(size, threshold), "a long, b long"))

    def united(roots: DataFrame, links: DataFrame) -> DataFrame:
        """``roots`` after joining the groups that ``links`` connect."""
        moved = groups_of(links).select(F.col("node").alias("root"), F.col("root").alias("moved"))
        return stored(roots.join(moved, "root", "left").select("doc_id", F.coalesce("moved", "root").alias("root")))

    # First one link for each document, then those whose ends are still apart.
    firsts = members.groupBy("key").agg(F.min("doc_id").alias("a"))
    links = aligned(members.join(firsts, "key").groupBy(F.col("doc_id").alias("b")).agg(F.min("a").alias("a")).where("a < b"))
    roots = united(members.select("doc_id", F.col("doc_id").alias("root")).distinct(), links)
    early, total = searched(roots)
    most = 0
    for number in count():
        pairs = stored(drawn(early.join(roots, "doc_id"), number))
        most = max(most, tried := pairs.count())
        if tried <= most * WORTH:
            break
        links = stored(aligned(pairs.select("a", "b")).join(pairs, ["a", "b"]).select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
        if (found := links.count()):
            roots = united(roots, links)
        if found <= most * WORTH:
            break
    roots = united(roots, compared(apart(early.join(roots, "doc_id")), total))
    classes = copies.join(roots, F.col("first") == F.col("doc_id"), "left").select("digest", F.coalesce("root", "first").alias("class_id"))
    return sketched.select("doc_id", "digest").join(classes, "digest").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(table_path(source_dir, "documents")))
