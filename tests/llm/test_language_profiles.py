"""Language profiles: held-out accuracy on real rows, exact ranks and odd rows on made-up ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from playmart.llm.language_profiles import document_languages, identify_languages, language_profiles


def test_held_out_accuracy(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(langs, "doc_id").where("held_out and lang is not null")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_profile_ranks_sequences_by_frequency(spark):
    docs = spark.createDataFrame([("x", "aB ab"), ("x", "AB"), ("y", "é"), (None, "zz"), ("y", None)], "lang string, text string")
    code = lambda letters: sum((1 if c == " " else ord(c)) << 16 * i for i, c in enumerate(reversed(letters)))
    got = {(r.lang, r.sequence): r["rank"] for r in language_profiles(docs).collect()}
    # Every one of these stands in each of the three words "ab", so the code of the sequence decides.
    every = sorted(map(code, ["a", "b", "ab", " a", "b ", " ab", "ab "]))
    assert got == {**{("x", s): i for i, s in enumerate(every)},
                   **{("y", s): i for i, s in enumerate(sorted(map(code, ["é", " é", "é ", " é "])))}}


def test_odd_rows(spark):
    known = spark.createDataFrame([("en", "the cat and the dog"), ("fr", "le chat et le chien")], "lang string, text string")
    rows = [(1, None), (2, ""), (3, "12 !?"), (4, "the dog"), (4, "the dog"), (None, "le chien"), (5, "ж"), (6, "the " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit(7), "score": F.lit("x")})
    profiles = language_profiles(known)
    got = sorted((r.doc_id or 0, r.lang_pred) for r in identify_languages(docs, profiles).collect())
    assert got == [(0, "fr"), (1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "en"), (6, "en")]
    assert all(0 <= r.score <= 1 for r in identify_languages(docs, profiles).collect())
    assert {r.lang_pred for r in identify_languages(docs, language_profiles(known.limit(0))).collect()} == {"und"}
    assert identify_languages(docs.limit(0), profiles).count() == 0
