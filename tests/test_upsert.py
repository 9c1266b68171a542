"""Keyed upserts, incremental filters and null cleaning against dictionary versions, on small built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from playmart.operators.records import clean_nulls
from playmart.operators.upsert import delete_insert, latest_per_key, newer_than_mark, upsert, upsert_columns

SCHEMA = "id bigint, a string, b int"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def random_table(rnd, ids):
    return [(i, rnd.choice(["x", "y", None]), rnd.choice([1, 2, None])) for i in ids]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    rnd = random.Random(5)
    for _ in range(3):
        target = random_table(rnd, rnd.sample(range(30), 15))
        batch = random_table(rnd, rnd.sample(range(30), 10))
        t, b = spark.createDataFrame(target, SCHEMA), spark.createDataFrame(batch, SCHEMA)
        want = {r[0]: r for r in target}
        want.update({r[0]: r for r in batch})
        once = upsert(t, b, ["id"])
        assert rows(once) == sorted(want.values(), key=repr)
        assert rows(upsert(once, b, ["id"])) == rows(once)


def test_upsert_columns_overwrites_with_null_and_keeps_others(spark):
    t = spark.createDataFrame([(1, "keep", 10), (2, "keep", 20)], SCHEMA)
    b = spark.createDataFrame([(1, None), (3, "new")], "id bigint, a string")
    got = rows(upsert_columns(t, b, ["id"]))
    # id 1: a replaced by NULL, b kept; id 2 untouched; id 3 inserted with b NULL
    assert got == sorted([(1, None, 10), (2, "keep", 20), (3, "new", None)], key=repr)


def test_delete_insert_keeps_repeated_batch_keys(spark):
    t = spark.createDataFrame([(1, "old", 1), (2, "old", 2)], SCHEMA)
    b = spark.createDataFrame([(1, "n1", 1), (1, "n2", 1), (5, "n5", 5)], SCHEMA)
    got = rows(delete_insert(t, b, ["id"]))
    assert got == sorted([(1, "n1", 1), (1, "n2", 1), (2, "old", 2), (5, "n5", 5)], key=repr)


def test_newer_than_mark_is_strict_and_skips_nulls(spark):
    ts = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    src = spark.createDataFrame([(1, ts[0]), (2, ts[1]), (3, ts[2]), (4, None)], "id bigint, u timestamp_ntz")
    target = spark.createDataFrame([(9, ts[1]), (8, None)], "id bigint, u timestamp_ntz")
    assert [r.id for r in newer_than_mark(src, target, "u").collect()] == [3]
    # a target without any time (empty or all NULL) lets every row through, NULLs included
    empty = spark.createDataFrame([(8, None)], "id bigint, u timestamp_ntz")
    assert sorted(r.id for r in newer_than_mark(src, empty, "u").collect()) == [1, 2, 3, 4]


def test_latest_per_key_prefers_latest_and_ranks_null_lowest(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", None), (1, "c", 3), (2, "d", None)], SCHEMA)
    got = rows(latest_per_key(df, ["id"], [F.col("b")]))
    assert got == sorted([(1, "c", 3), (2, "d", None)], key=repr)


def test_empty_batch_leaves_the_table_unchanged(spark):
    t = spark.createDataFrame([(1, "a", 1), (2, None, 2)], SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    assert rows(upsert(t, empty, ["id"])) == rows(t)
    assert rows(delete_insert(t, empty, ["id"])) == rows(t)
    assert rows(upsert_columns(t, empty.select("id", "a"), ["id"])) == rows(t)


def test_clean_nulls_clears_nan_and_nat_at_top_level_only(spark):
    df = spark.createDataFrame(
        [(1, float("nan"), "NaT", ["NaT"]), (2, 1.5, "NaTs", None), (3, None, None, ["x"])],
        "id bigint, x double, s string, arr array<string>")
    got = rows(clean_nulls(df))
    assert got == sorted([(1, None, None, ["NaT"]), (2, 1.5, "NaTs", None), (3, None, None, ["x"])], key=repr)
