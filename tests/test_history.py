"""Histories of lookups and games, and the mix of ratings, against plain Python over whole tables and built rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from playmart import jobs, schemas
from playmart.plans import analyses, history
from playmart.sources.tables import read_table

from .conftest import data_dir

FOLDERS = ["odd", "sf0.01"]


def snapshots_of(rows: list) -> dict[str, dict]:
    """dimension -> snapshot -> lookup -> its row that counts."""
    out: dict = defaultdict(lambda: defaultdict(dict))
    for r in sorted(rows, key=lambda r: r.entry_id):
        out[r.dimension][r.snapshot_at][r.lookup_id] = r
    return out


def expected_changes(rows: list) -> set:
    found = set()
    for dimension, at in snapshots_of(rows).items():
        names: dict = {}
        before: set = set()
        for i, (when, now) in enumerate(sorted(at.items())):
            add = lambda lookup, change, old, new: found.add((dimension, lookup, when, change, old, new))
            for lookup, r in now.items() if i else ():
                if lookup not in names:
                    add(lookup, "added", None, r.name)
                    continue
                if lookup not in before:
                    add(lookup, "returned", names[lookup], r.name)
                if names[lookup] != r.name:
                    add(lookup, "renamed", names[lookup], r.name)
            for lookup in before - now.keys():
                add(lookup, "removed", names[lookup], None)
            names |= {lookup: r.name for lookup, r in now.items()}
            before = set(now)
    return found


def expected_drift(rows: list) -> set:
    found = set()
    for dimension, at in snapshots_of(rows).items():
        counts: dict = defaultdict(list)
        for when, now in sorted(at.items()):
            for lookup, r in now.items():
                n, old = r.games_count, counts[lookup]
                change = n - old[-1] if n is not None and old else None
                found.add((dimension, lookup, when, n, change, None if n is None else n - (old or [n])[0]))
                old += [] if n is None else [n]
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_lookup_history(spark, folder):
    rows = read_table(spark, data_dir(folder), "lookup_snapshots").collect()
    for job, expected in ((jobs.lookup_catalogue_changes, expected_changes), (jobs.lookup_drift_over_time, expected_drift)):
        got = [tuple(r) for r in job(spark, data_dir(folder)).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(rows)


def test_a_lookup_that_returns_under_a_new_name(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [(1, "tag", day(1), 5, "A", None, 9), (2, "tag", day(1), 6, "x", None, 1), (3, "tag", day(2), 6, "x", None, None),
            (4, "tag", day(3), 5, None, None, 7), (5, "tag", day(3), 5, "B", None, 8), (6, "genre", day(2), 5, "A", None, 1)]
    table = spark.createDataFrame(rows, schemas.LOOKUP_SNAPSHOTS)
    assert {tuple(r)[1:] for r in history.lookup_catalogue_changes(table).collect()} == {
        (5, day(2), "removed", "A", None), (5, day(3), "returned", "A", "B"), (5, day(3), "renamed", "A", "B"), (6, day(3), "removed", "x", None)}
    assert {tuple(r)[1:] for r in history.lookup_drift_over_time(table).collect()} == {
        (5, day(1), 9, None, 0), (5, day(3), 8, -1, -1), (6, day(1), 1, None, 0), (6, day(2), None, None, None), (5, day(2), 1, None, 0)}


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.1"])
def test_gone_games(spark, folder):
    starts = {}
    for r in read_table(spark, data_dir(folder), "game_pages").select("run_id", "fetched_at").collect():
        starts[r.run_id] = min(starts.get(r.run_id, r.fetched_at), r.fetched_at)
    runs = sorted((starts[r.run_id], r.run_id, r.day, r.outcome) for r in jobs.run_page_scan(spark, data_dir(folder)).collect())
    last: dict = {}
    for r in jobs.page_records(spark, data_dir(folder)).select("game_id", "run_id").collect():
        if r.game_id is not None:
            last[r.game_id] = max(last.get(r.game_id, (dt.datetime.min, 0)), (starts[r.run_id], r.run_id))
    days, want = {run: day for _, run, day, _ in runs}, set()
    for game, (start, run) in last.items():
        ends = [s for s, other, day, outcome in runs if (s, other) > (start, run) and day == days[run] and outcome == "end"]
        if ends:
            want.add((game, days[run], run, start, ends[0]))
    got = [tuple(r) for r in jobs.games_gone_from_source(spark, data_dir(folder)).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_only_complete_reads_of_the_same_day_prove_absence(spark):
    def page(run: int, day: int, ids: list[int], status: int = 200, following: str | None = None) -> tuple:
        body = json.dumps({"results": [{"id": i} for i in ids], "next": following})
        return run, run, dt.date(2024, 1, day), 1, "u", dt.datetime(2024, 2, run), status, body

    # Game 2 vanishes in run 4; runs 2 and 3 fail or break off, and game 3 has moved to day 2.
    rows = [page(1, 1, [1, 2, 3]), page(2, 1, [], 500), page(3, 1, [1], following="x"), page(4, 1, [1]), page(5, 2, [3]), page(6, 1, [1])]
    got = history.games_gone_from_source(spark.createDataFrame(rows, schemas.GAME_PAGES)).collect()
    assert [tuple(r) for r in got] == [(2, dt.date(2024, 1, 1), 1, dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 4))]


def test_rating_mix(spark):
    v = lambda i, n, title="t": {"id": i, "count": n, "title": title, "percent": 1.5}
    rows = [('[{"id":1},{"id":"1"},{"id":2}]', json.dumps([v(5, 3), v("5", 1.0), v(4, "2"), v(None, 9), {"id": 3}, v(2.5, 1)])),
            ('[{"id":1}]', json.dumps({"a": v(5, 100)})), ('[{"id":1}]', "null"), ('[{"id":2}]', None), (None, json.dumps([v(5, 7)])),
            ('[{"id":3}]', json.dumps([v(5, 0)])), ('[{"id":9}]', json.dumps([v(5, 7)])), ('[{"id":1}]', "[{")]
    genres = spark.createDataFrame([(1, "One"), (2, None), (3, "Three")], "genre_id long, genre_name string")
    got = analyses.rating_mix_by_genre(spark.createDataFrame(rows, "genres string, ratings string"), genres)
    assert sorted(map(tuple, got.collect()), key=str) == [
        (1, "One", 4, "t", 2, 2 / 6), (1, "One", 5, "t", 4, 4 / 6), (2, None, 4, "t", 2, 2 / 6), (2, None, 5, "t", 4, 4 / 6), (3, "Three", 5, "t", 0, None)]
