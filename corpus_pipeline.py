"""Prepares a corpus of documents for training: five stages, each over all that the last one kept.

Every stage takes ``(spark, docs, source_dir)`` and returns a DataFrame.  :func:`run` stores the
result of each stage in the shared folder and hands the stored table to the next one, so a lost
executor costs only the tasks of its stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.decontamination import without_benchmark_text
from playmart.llm.line_templates import drop_template_lines
from playmart.llm.near_duplicates import near_duplicates
from playmart.llm.quality_rules import judge_quality
from playmart.llm.source_mixing import mix_sources
from playmart.session import checkpoint_dir
from playmart.sources.tables import table_path


def _measured(docs: DataFrame) -> DataFrame:
    """The same documents with n_chars as their texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from the labels."""
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    return judge_quality(docs, labels).where("kept").select(docs.columns)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines of recurring templates; one that has only such lines is dropped."""
    found = drop_template_lines(docs).where("n_lines = 0 or n_dropped < n_lines")
    return _measured(found.select(*["text" if c == "text" else f"row.{c}" for c in docs.columns]))


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of near duplicates, the document with the smallest id; documents without an id all stay."""
    others = near_duplicates(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages that stand in the benchmark."""
    return _measured(without_benchmark_text(docs, spark.read.parquet(table_path(source_dir, "benchmark"))))


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target weights."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_recurring_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the stored last result."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
