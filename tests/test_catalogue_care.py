"""Checks of the models, merged duplicates and monthly trends, on small made-up tables and against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from playmart import jobs, schemas
from playmart.catalogue import Catalogue
from playmart.functions.text import normal_form
from playmart.plans import checks, landing
from playmart.sources.tables import Warehouse

from .conftest import data_dir


def test_models_with_planted_faults(spark):
    c = Catalogue(spark, data_dir("odd"))
    models = {f"dim_{k}s": d.limit(0) for k, d in c.dims().items()} | {f"bridge_games_{k}s": b.limit(0) for k, b in c.bridges().items()}
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    models["dim_games"] = frame([("a", 1, "A"), ("a", 2, None), (None, None, ""), (None, 4, "D")], "game_key string, game_id long, game_name string")
    models["fact_games"] = frame([("a", 1.0), ("b", 1.0), ("b", 2.0), ("b", 3.0), (None, 1.0)], "game_key string, rating double")
    models["dim_genres"] = frame([(1, "x"), (2, None)], "genre_id long, genre_name string")
    models["bridge_games_genres"] = frame([("a", 1), ("a", 1), ("a", 2), ("z", 3), (None, 3)], "game_key string, genre_id long")
    wh = Warehouse.for_source(spark, "planted-faults")
    got = {(r.model, r.column_name, r.check_name): r.failing_rows for r in checks.check_models(models, wh).collect()}
    assert len(got) == 39
    assert {k: n for k, n in got.items() if n} == {
        ("dim_games", "game_key", "unique"): 1, ("dim_games", "game_key", "not_null"): 2, ("dim_games", "game_id", "not_null"): 1,
        ("dim_games", "game_name", "not_null"): 1, ("fact_games", "game_key", "unique"): 2, ("fact_games", "game_key", "not_null"): 1,
        ("fact_games", "game_key", "relationship"): 3, ("dim_genres", "genre_name", "not_null"): 1,
        ("bridge_games_genres", "game_key,genre_id", "unique"): 1, ("bridge_games_genres", "game_key", "not_null"): 1,
        ("bridge_games_genres", "game_key", "relationship"): 1, ("bridge_games_genres", "genre_id", "relationship"): 2}
    assert json.loads(wh.read("reports", "failed_checks").where("model = 'fact_games' and check_name = 'unique'").first().found) == {"game_key": "b"}


def test_check_warehouse(spark):
    rows = jobs.check_warehouse(spark, data_dir("odd")).collect()
    assert len(rows) == 39 and all(r.passed == (r.failing_rows == 0) for r in rows)
    assert all(r.passed for r in rows if r.check_name == "relationship")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_merged_duplicates(spark, folder):
    c = Catalogue(spark, data_dir(folder))
    sets = defaultdict(list)
    for g in c.raw_games.collect():
        alone = g.name is None or g.released is None
        sets[g.game_id if alone else (normal_form(g.name), g.released)].append(g)
    keys = {r.game_key: r.game_id for r in jobs.dim_games(spark, data_dir(folder)).collect()}
    links = {k: defaultdict(set) for k in ("genre", "platform", "store", "tag")}
    for k, bridge in c.bridges().items():
        for r in bridge.collect():
            links[k][keys[r.game_key]].add(r[f"{k}_id"])
    want = {}
    for games in sets.values():
        games.sort(key=lambda g: (g.updated_at is None, -(g.updated_at or dt.datetime(1970, 1, 1)).timestamp(), g.game_id))
        ids = sorted(g.game_id for g in games)
        want[ids[0]] = (ids, *[next((g[v] for g in games if g[v] is not None), None) for v in
                               ("name", "slug", "released", "rating", "ratings_count", "metacritic")],
                        *[sorted(set().union(*[links[k][i] for i in ids])) for k in links])
    got = {r.game_id: tuple(r)[1:] for r in jobs.merge_duplicate_games(spark, data_dir(folder)).collect()}
    assert got == want
    assert any(len(v[0]) > 1 for v in want.values())


def test_trending_games(spark):
    """Counts of players are made up."""
    rows = []

    def land(game: int, month: int, day: int, added, name: str = "n"):
        record = {"id": game, "updated": f"2024-{month:02}-{day:02}T00:00:00", "added": added, "name": name}
        body = json.dumps({"next": None, "results": [record]})
        rows.append((len(rows), 1, dt.date(2024, 1, 1), 1, "u", dt.datetime(2024, 9, 1, 0, len(rows)), 200, body))

    for game in range(1, 13):
        land(game, 1, 1, 10)
        land(game, 3, 1, 10 + min(game, 11) * 2)
    land(1, 1, 9, 5)
    land(1, 3, 1, 100, "again")  # a later landing of the same version
    land(2, 3, 9, "900")
    land(2, 4, 1, None)
    land(2, 5, 1, 14)
    land(2, 6, 1, 15)
    got = {(r.month.month, r.game_id): (r.name, r.added, r.gain, r.month_rank)
           for r in landing.trending_games(spark.createDataFrame(rows, schemas.GAME_PAGES)).collect()}
    gains = {1: 95} | {g: min(g, 11) * 2 for g in range(2, 13)}
    ranks = {g: 1 + sum(x > n for x in gains.values()) for g, n in gains.items()}
    want = {(3, g): ("again" if g == 1 else "n", 100 if g == 1 else 10 + n, n, ranks[g]) for g, n in gains.items() if ranks[g] <= 10}
    assert got == want | {(6, 2): ("n", 15, 1, 1)}
