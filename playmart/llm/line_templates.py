"""Drops lines whose template recurs across documents, with a log-template tree.

Lines are parsed by a tree of fixed depth: first by how many tokens they have, then by their leading
tokens.  Tokens with a digit are variable fields from the start.  Within a leaf, a token is part of
the template if enough documents have it at its place, and a variable field otherwise.  So "Page 3 of
9" and "Posted by Ann" fall together with their like, while a line that shares its leaf by chance
keeps its own form.

A long line says too much to recur by chance, so its own form counts from the second document on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.text_arrays import SPACED, Texts, kept_bytes, mix, slices, sums, words_of
from playmart.session import checkpoint_dir
from playmart.sources.tables import table_path

_FIELD = np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Lines:
    """Lines with a token in several texts: text, first token, number of tokens, leaf and form of each."""

    def __init__(self, texts: Texts, depth: int):
        self.words = words = words_of(texts, SPACED)
        digits = np.append(0, np.cumsum((texts.data >= 0x30) & (texts.data <= 0x39)))
        self.tokens = np.where(digits[words.ends] > digits[words.starts], _FIELD, words.hashes)
        self.breaks = np.append(0, np.cumsum(texts.data == 0x0A))
        line = self.breaks[words.starts] + words.texts  # the end of a text ends its line
        self.first = np.flatnonzero(np.append(True, line[1:] != line[:-1])[:len(line)])
        self.count = np.diff(np.append(self.first, len(line)))
        self.text = words.texts[self.first]
        place = np.arange(len(line)) - np.repeat(self.first, self.count)
        weighed = mix(self.tokens + place.astype(np.uint64) * _STEP)
        added = lambda values: np.add.reduceat(values, self.first) if len(self.first) else np.zeros(0, np.uint64)
        self.form = mix(added(weighed) + self.count.astype(np.uint64))
        self.leaf = mix(added(np.where(place < depth, weighed, np.uint64(0))) + self.count.astype(np.uint64))


def _parse(depth: int, long_line: int):
    """(doc_id, copy, leaf, form, long), once for each form in a document; long lines have ``long_line`` tokens without digits."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            lines = _Lines(Texts.of(batch.column(1)), depth)
            _, at = np.unique(mix(lines.form + lines.text.astype(np.uint64) * _STEP), return_index=True)
            long = sums(lines.tokens != _FIELD, np.append(lines.first, len(lines.tokens))) >= long_line
            yield pa.RecordBatch.from_arrays([*[batch.column(i).take(pa.array(lines.text[at])) for i in (0, 2)], pa.array(lines.leaf[at].view(np.int64)),
                                              pa.array(lines.form[at].view(np.int64)), pa.array(long[at])], ["doc_id", "copy", "leaf", "form", "long"])

    return parse


def _asked(lines: _Lines, column: pa.Array) -> np.ndarray:
    """Is the form of each line in its text's list?"""
    texts = np.repeat(np.arange(len(column)), column.fill_null([]).value_lengths().to_numpy())
    forms = column.fill_null([]).flatten().to_numpy().view(np.uint64)
    key = lambda form, text: mix(form + text.astype(np.uint64) * _STEP)
    return np.isin(key(lines.form, lines.text), key(forms, texts))


def _tokens(depth: int):
    """(form, place, token) for the forms asked for in each document."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            lines = _Lines(Texts.of(batch.column(1)), depth)
            at = np.flatnonzero(_asked(lines, batch.column(2)))
            _, once = np.unique(lines.form[at], return_index=True)
            first, count = lines.first[at[once]], lines.count[at[once]]
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(lines.form[at[once]], count).view(np.int64)), pa.array(place.astype(np.int32)),
                pa.array(lines.tokens[np.repeat(first, count) + place].view(np.int64))], ["form", "place", "token"])

    return tokens


def _drop(depth: int):
    """Texts without the lines whose forms are listed, with the number of lines and of those dropped."""

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            texts = Texts.of(batch.column(1))
            lines = _Lines(texts, depth)
            gone = _asked(lines, batch.column(2))
            per_text = np.searchsorted(lines.text, np.arange(len(texts) + 1))
            # Bytes belong to a line through its line feed.
            of_byte = lines.breaks[:-1] + np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
            dropped = np.zeros(int(of_byte[-1]) + 1 if len(of_byte) else 0, bool)
            dropped[of_byte[lines.words.starts[lines.first[gone]]]] = True
            keep = ~dropped[of_byte]
            yield pa.RecordBatch.from_arrays([batch.column(0), kept_bytes(texts, keep, pa.string()), pa.array(np.diff(per_text)),
                                              pa.array(sums(gone, per_text))], ["row", "text", "n_lines", "n_dropped"])

    return drop


def drop_template_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", depth: int = 3, min_docs: int = 10,
                        similarity: float = 0.6, long_line: int = 10) -> DataFrame:
    """The documents without lines whose template at least ``min_docs`` documents have.

    A line with at least ``long_line`` tokens without digits also goes if a second document has its
    own form; equal texts count as one document there, and are left whole for a removal of copies.
    The document with the smallest id keeps its lines of a template or form, so nothing
    vanishes from the corpus.  ``depth`` is the number of leading tokens in the tree.  A line joins a generalised
    template if at least ``similarity`` of its tokens are part of it; else its template is its own
    form, with only the tokens with digits left open.

    Returns row (a struct of the other columns), text, n_lines (lines with a token) and n_dropped.
    A null text counts as empty.  Documents without an id stay as they are, and rows with the same
    id count once towards a template.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    lines = rows.dropna(subset=["doc_id"]).withColumn("copy", F.xxhash64("text")).mapInArrow(
        _parse(depth, long_line), "doc_id long, copy long, leaf long, form long, long boolean").checkpoint()
    forms = lines.groupBy("leaf", "form", "long").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"),
                                                      F.min_by("copy", "doc_id").alias("kept"), (F.min("copy") != F.max("copy")).alias("apart"))
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("in_leaf")).where(F.col("in_leaf") >= min_docs)
    found = forms.join(leaves.select("leaf", F.lit(True).alias("wide")), "leaf", "left").where("wide or (long and apart)").checkpoint()
    held = found.where("wide").select("leaf", "form", "n", "first")
    repeated = found.where("long and apart").select("leaf", "form", F.col("first").alias("keeper"), "kept")

    wanted = held.groupBy(F.col("first").alias("doc_id")).agg(F.collect_list("form").alias("forms"))
    tokens = rows.join(wanted, "doc_id").select("doc_id", "text", "forms").mapInArrow(_tokens(depth), "form long, place int, token long")
    tokens = tokens.dropDuplicates(["form", "place"]).join(held, "form").select("leaf", "form", "n", "place", "token").checkpoint()
    fixed = tokens.groupBy("leaf", "place", "token").agg(F.sum("n").alias("of")).where(F.col("of") >= min_docs).drop("of")
    parts = tokens.join(fixed.withColumn("fixed", F.lit(True)), ["leaf", "place", "token"], "left")
    part = F.when(F.col("fixed"), F.xxhash64("place", "token")).otherwise(F.xxhash64("place"))
    general = parts.groupBy("leaf", "form").agg(F.bit_xor(part).alias("template"), (F.count("fixed") / F.count("*")).alias("share"))
    template = F.when(F.col("share") >= similarity, F.struct("leaf", "template")).otherwise(F.struct("leaf", F.col("form").alias("template")))
    named = held.join(general.select("leaf", "form", template.alias("template")), ["leaf", "form"])
    recurring = named.groupBy("template").agg(F.sum("n").alias("docs"), F.min("first").alias("keeper")).where(F.col("docs") >= min_docs)
    keepers = named.join(recurring, "template").select("leaf", "form", "keeper").unionByName(repeated, allowMissingColumns=True)
    dropped = lines.join(keepers, ["leaf", "form"]).where("doc_id != keeper and (kept is null or copy != kept)")
    lists = dropped.groupBy("doc_id").agg(F.collect_list("form").alias("forms"))

    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row")
    given = docs.select(F.col(doc_id).cast("long").alias("doc_id"), others, F.col(text).cast("string").alias("text")).join(lists, "doc_id", "left")
    result = given.selectExpr("row", "text", "0L n_lines", "0L n_dropped").schema
    return given.select("row", "text", "forms").mapInArrow(_drop(depth), result)


def documents_without_template_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, dropped lines and a digest of what is left of each document."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    return drop_template_lines(docs).select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
