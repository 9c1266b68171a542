"""Token counts of documents, with a lasting cache of counts by content.

A count depends only on the text and the tokenizer, so it is stored under the digests of both.  A
run joins the digests of its documents to the cache, encodes each missing text once, appends the
new counts, and reads all counts from the cache.  Copies and texts of earlier runs cost a join row.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.text_arrays import Texts, slices
from playmart.session import checkpoint_dir
from playmart.sources.tables import table_path

CACHE = "text_digest string, tokenizer string, n_tokens long"
#: First bytes of characters that are no white space anywhere in Unicode.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True
_SOLID[0xC3:] = True
_SOLID[0xE1:0xE4] = False
#: Texts that the tokenizer encodes in one call.
_CALL = 10_000


def counted(tokenizer, column: pa.Array) -> np.ndarray:
    """Tokens of each text under a byte-level tokenizer that splits words before their leading space.

    Such a tokenizer always begins anew at a space before a visible character.  So the texts are
    cut there, each distinct piece is encoded once, and the counts are added up.
    """
    texts = Texts.of(column)
    data = texts.data
    cut = np.zeros(len(data) + 1, bool)
    cut[:max(0, len(data) - 1)] = (data[:-1] == 0x20) & _SOLID[data[1:]]
    cut[texts.offsets] = True
    edges = np.flatnonzero(cut)
    pieces = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data))
    coded = pieces.dictionary_encode()
    distinct = coded.dictionary
    sizes = np.concatenate([np.zeros(0, np.int64)] + [
        np.array([len(e.ids) for e in tokenizer.encode_batch_fast(distinct[i:i + _CALL].to_pylist(), add_special_tokens=False)])
        for i in range(0, len(distinct), _CALL)])
    total = np.concatenate([[0], np.cumsum(sizes[coded.indices.to_numpy()] if len(edges) > 1 else [], dtype=np.int64)])
    return np.diff(total[np.searchsorted(edges, texts.offsets)])


def _encode(model: str, tokenizer: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer

        held = Tokenizer.from_str(model)
        for batch in slices(batches, 16 << 20):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([tokenizer] * batch.num_rows, pa.string()),
                                              pa.array(counted(held, batch.column(1)), pa.int64())],
                                             ["text_digest", "tokenizer", "n_tokens"])

    return encode


def count_tokens(docs: DataFrame, model_path: str, cache_path: str, doc_id: str = "doc_id", text: str = "text",
                 limit: int = 512) -> DataFrame:
    """Tokens of every document under a byte-level BPE tokenizer file, without added special tokens.

    Strings of special tokens inside a text count as those tokens, as the library does by default.
    ``cache_path`` is a folder of counts that this function creates or appends to.  One run at a
    time may write to a cache; a run that fails midway leaves it as it was.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).  A null
    text counts as empty, with no tokens.  Repeated rows are all returned.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    with open(model_path, encoding="utf-8") as file:
        model = file.read()
    tokenizer = hashlib.sha256(model.encode()).hexdigest()
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("text_digest", F.sha2(F.col("text").cast("binary"), 256))
    missing = texts.select("text_digest", "text").dropDuplicates(["text_digest"])
    if (stored := _stored(spark, cache_path)) is not None:
        missing = missing.join(stored.where(F.col("tokenizer") == tokenizer), "text_digest", "left_anti")
    missing.mapInArrow(_encode(model, tokenizer), CACHE).write.mode("append").parquet(cache_path)
    counts = spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == tokenizer)
    return (texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text_digest")
            .join(counts.select("text_digest", "n_tokens"), "text_digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def _stored(spark: SparkSession, cache_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(CACHE).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document; each source folder has a cache of its own in the shared folder."""
    cache = f"{checkpoint_dir(spark)}/token-counts-{hashlib.sha256(source_dir.encode()).hexdigest()[:16]}"
    model = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(table_path(source_dir, "documents")), model, cache)
