"""Interrupted table writes, and streams over file and folder logs in several batches with a stop midway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart import jobs, schemas
from playmart.functions.json import json_array
from playmart.operators.links import GENRE, link_elements
from playmart.operators.records import strict_timestamp
from playmart.plans import ingest, landing
from playmart.sources.tables import Warehouse, read_table, table_path
from playmart.streaming.pages_stream import PageStream, stream_latest_versions, stream_new_games, stream_page_quality, stream_upsert_games

from .conftest import data_dir


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_an_interrupted_write_leaves_the_last_version(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    assert store.read("marts", "t") is None
    store.write(spark.range(3), "marts", "t")
    stop = F.udf(lambda i: 1 // (i - 2), "long")
    with pytest.raises(Exception, match="ZeroDivision"):
        store.write(spark.range(5).select(stop("id").alias("id")), "marts", "t")
    assert Warehouse(spark, str(tmp_path)).read("marts", "t").count() == 3
    for _ in range(4):  # a table rebuilt from itself
        store.write(store.read("marts", "t").selectExpr("id + 1 id"), "marts", "t")
    assert rows(store.read("marts", "t")) == [(4,), (5,), (6,)]


def test_tables_are_stored_compactly(spark, tmp_path):
    keys = spark.range(20000).selectExpr("md5(string(id)) game_key", "id % 3 part")
    store = Warehouse(spark, str(tmp_path))
    store.write(keys, "marts", "t", partition_by=["part"])
    size = lambda: sum(p.stat().st_size for p in tmp_path.rglob("*.parquet"))
    assert size() < 20000 * 22  # of 32 digits a key
    store.replace_partitions(keys, "marts", "t", ["part"])
    assert size() < 20000 * 22 and store.read("marts", "t").count() == 20000


@pytest.fixture(scope="module")
def folder_log(spark, tmp_path_factory):
    """The page log of the odd tables as a folder of several files."""
    path = str(tmp_path_factory.mktemp("log") / "game_pages.parquet")
    read_table(spark, data_dir("odd"), "game_pages").repartition(3, "fetch_id").write.parquet(path)
    return path


@pytest.mark.parametrize("job", ["upsert", "latest", "new", "quality"])
def test_streams_over_a_folder_equal_those_over_a_file(spark, folder_log, tmp_path, job):
    games = read_table(spark, data_dir("odd"), "raw_games")
    run = {"upsert": lambda s: stream_upsert_games(spark, s, games), "latest": lambda s: stream_latest_versions(spark, s),
           "new": lambda s: stream_new_games(spark, s, games), "quality": lambda s: stream_page_quality(spark, s)}[job]
    whole = rows(run(PageStream(table_path(data_dir("odd"), "game_pages"), Warehouse(spark, f"{tmp_path}/a"), "s")))
    in_parts = PageStream(folder_log, Warehouse(spark, f"{tmp_path}/b"), "s", max_files_per_trigger=1)
    assert rows(run(in_parts)) == whole and len(whole) > 3
    assert rows(run(in_parts)) == whole  # started again with nothing new
    if job == "latest":
        assert len(whole) == jobs.latest_game_versions(spark, data_dir("odd")).count()


def test_a_stream_stopped_midway_goes_on_where_it_was(spark, folder_log, tmp_path, monkeypatch):
    games = read_table(spark, data_dir("odd"), "raw_games")
    source, load, calls = PageStream(folder_log, Warehouse(spark, str(tmp_path)), "s", max_files_per_trigger=1), ingest.game_batch_with_runs, []

    def stops_once(pages):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return load(pages)

    monkeypatch.setattr(ingest, "game_batch_with_runs", stops_once)
    with pytest.raises(Exception, match="stopped"):
        stream_upsert_games(spark, source, games)
    found = stream_upsert_games(spark, source, games)
    monkeypatch.undo()
    want = jobs.ingest_games_daily(spark, data_dir("odd")).select(found.columns)
    assert len(calls) > 2 and found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()


def test_arrays_with_elements_of_other_kinds_keep_their_links(spark):
    texts = ['[1,{"id":2}]', '\n [{"id":"3"},null,"x",[4]]', "null", "[]", None, '{"id":5}', "[{"]
    df = spark.createDataFrame(list(enumerate(texts)), "game_id long, genres string")
    got = [(r.game_id, r.genre_id) for r in link_elements(df, GENRE, ["game_id"]).collect()]
    assert sorted((g, i) for g, i in got if i is not None) == [(0, 2), (1, 3)] and len(got) == 6
    assert df.where(json_array("genres", GENRE.element_schema()).isNull()).count() == 4


def test_second_sixty_and_quoted_numbers_fail(spark):
    stamps = spark.createDataFrame([("2024-01-01T00:00:59",), ("2024-01-01T00:00:60",)], "t string")
    assert [r[0] is None for r in stamps.select(strict_timestamp("t")).collect()] == [False, True]
    body = '{"results": [{"id": 1, "rating": "4.5"}, {"id": 2, "rating": 4.5}]}'
    page = spark.createDataFrame([(body,)], "body string").selectExpr(
        "1L fetch_id", "1L run_id", "date'2024-01-01' day", "1 page", "'u' request_url", "timestamp_ntz'2024-01-02 00:00:00' fetched_at",
        "200 status", "body").select(*schemas.GAME_PAGES.fieldNames())
    passed, bad = landing.quarantine_bad_records(landing.checked_records(page))
    assert [r.game_id for r in passed.collect()] == [2] and [(r.game_id, r.field, r.value) for r in bad.collect()] == [(1, "rating", '"4.5"')]
