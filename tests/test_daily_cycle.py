"""Lasting landing tables and the models on them, on made-up pages against a replay run by run in Python."""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators.monthly import create_games, merge_games, read_games
from playmart.plans import loading, warehouse
from playmart.sources.tables import Warehouse

START = dt.datetime(2024, 5, 1)
FIELDS = [f for f in schemas.EXPECTED_GAME_FIELDS if f != "clip"]


def made_up_run(rng: random.Random, run: int) -> list[dict]:
    """Pages of one run over twelve games; some runs can't load, some records lack values."""
    pages = []
    for page in (1, 2):
        records = []
        for _ in range(rng.randint(0, 4)):
            r = dict.fromkeys(FIELDS) | {"id": rng.randrange(12), "name": rng.choice(["A", "B", "NaT"]), "playtime": rng.choice([3, "NaN"])}
            r["released"] = rng.choice(["2024-01-05", "2024-01-09", "2024-02-01", "2023-07-30", None])
            r["updated"] = rng.choice([None, f"2024-03-{rng.randint(1, 28):02}T00:00:00"])
            if rng.random() < 0.03:
                r |= rng.choice([{"id": "7"}, {"released": "soon"}, {"metacritic": 1000}])
            records.append(r)
        pages.append({"page": page, "status": 500 if rng.random() < 0.05 else 200, "results": records})
        if not records:
            break
    return [p | {"run": run, "next": "more" if p is not pages[-1] else None} for p in pages]


def replay(runs: list[list[dict]], table: dict[int, tuple]) -> list[tuple]:
    """Applies runs one after another to ``table`` and returns each one's report."""
    report = []
    for pages in runs:
        records = [r | {"at": (r["updated"] or "", p["page"], i)} for p in pages for i, r in enumerate(p["results"])]
        well = all(p["status"] == 200 for p in pages) and all(
            isinstance(r["id"], int) and r["released"] != "soon" and r["metacritic"] != 1000 for r in records)
        best = {r["id"]: r for r in sorted(records, key=lambda r: r["at"])} if well else {}
        new = len(best.keys() - table.keys())
        missing = ["clip"] if best else []
        table |= {i: (None if r["name"] == "NaT" else r["name"], r["released"], r["updated"], 3 if r["playtime"] == 3 else None)
                  for i, r in best.items()}
        report.append((pages[0]["run"], well, new, len(best) - new, missing))
    return report


def landed(spark, runs: list[list[dict]]):
    rows = [(p["run"] * 10 + p["page"], p["run"], START.date(), p["page"], "u", START + dt.timedelta(hours=p["run"]), p["status"],
             json.dumps({"next": p["next"], "results": p["results"]})) for pages in runs for p in pages]
    return spark.createDataFrame(rows + rows[:3], schemas.GAME_PAGES)


def stored(wh: Warehouse) -> dict[int, tuple]:
    text = lambda v: None if v is None else v.isoformat()
    return {g.game_id: (g.name, text(g.released), text(g.updated_at), g.playtime) for g in read_games(wh).collect()}


def files(wh: Warehouse) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(wh.root, "landing").rglob("part-*")}


def seeds(spark) -> dict:
    return {of.name: spark.createDataFrame([], of.schema) for of in loading.ENDPOINTS}


def test_loads_in_steps_equal_a_replay(spark, tmp_path):
    rng = random.Random(4)
    runs = [made_up_run(rng, i) for i in range(1, 31)]
    lookups, wh, table, want = spark.createDataFrame([], schemas.LOOKUP_PAGES), Warehouse(spark, str(tmp_path)), {}, []
    for upto in (18, 30):
        got = loading.load_landing_tables(wh, landed(spark, runs[:upto]), lookups, seeds(spark))
        want += replay(runs[len(want):upto], table)
        assert sorted(tuple(r)[1:] for r in got.collect()) == want
        assert stored(wh) == table
    assert {r[1] for r in want} == {True, False} and any(r[3] for r in want)
    before = files(wh)
    assert loading.load_landing_tables(wh, landed(spark, runs), lookups, seeds(spark)).count() == 30
    assert files(wh) == before


def test_a_run_is_loaded_once_its_last_page_lands(spark, tmp_path):
    record = dict.fromkeys(FIELDS) | {"id": 1, "name": "A"}
    pages = [{"run": 1, "page": i, "status": 200, "results": [record], "next": "more" if i < 2 else None} for i in (1, 2)]
    lookups, wh = spark.createDataFrame([], schemas.LOOKUP_PAGES), Warehouse(spark, str(tmp_path))
    load = lambda pages: [tuple(r)[2:5] for r in loading.load_landing_tables(wh, landed(spark, [pages]), lookups, seeds(spark)).collect()]
    assert load(pages[:1]) == [(False, 0, 0)]
    assert load(pages) == [(True, 1, 0)]


@pytest.fixture
def games(spark):
    def make(rows: list[tuple]):
        df = spark.createDataFrame([(i, d and dt.date.fromisoformat(d)) for i, d in rows], "game_id long, released date")
        have = set(df.columns)
        return df.select(*[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RAW_GAMES])
    return make


def test_a_batch_rewrites_only_its_months(spark, tmp_path, games):
    wh = Warehouse(spark, str(tmp_path))
    create_games(wh, games([(1, "2024-01-01"), (2, "2024-01-31"), (3, "2024-02-01"), (4, None), (5, "2020-05-05")]))
    before = files(wh)
    report = merge_games(wh, games([(2, "2024-01-02"), (3, None), (6, "2024-01-09")]))
    assert sorted((str(r.month), *r[1:]) for r in report.collect()) == [
        ("2024-01-01", 2, 3, 1, 0, 0, 1), ("2024-02-01", 1, 0, 0, 0, 1, 0), ("None", 1, 2, 0, 1, 0, 0)]
    untouched = {p: t for p, t in before.items() if "2020-05" in p}
    assert untouched and untouched.items() <= files(wh).items()
    assert not {p for p in before if "2020-05" not in p} & files(wh).keys()
    assert sorted((r.game_id, str(r.released)) for r in read_games(wh).collect()) == [
        (1, "2024-01-01"), (2, "2024-01-02"), (3, "None"), (4, "None"), (5, "2020-05-05"), (6, "2024-01-09")]
    assert merge_games(wh, games([(3, "2024-02-02")])).where("month = '2024-02-01'").first().rows_after == 1


def test_a_first_batch_is_stored_together_with_the_seed(spark, tmp_path, games):
    seed = games([(1, "2024-01-01"), (2, "2024-02-01"), (3, "2020-05-05"), (4, None)])
    batch = games([(2, "2024-01-02"), (3, "2020-05-06"), (5, None)])
    apart, together = Warehouse(spark, str(tmp_path / "apart")), Warehouse(spark, str(tmp_path / "together"))
    create_games(apart, seed)
    want, got = merge_games(apart, batch), merge_games(together, batch, seed=seed)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert stored(together) == stored(apart) and len(stored(together)) == 5


def test_refresh_passes_over_late_games_and_repeats_its_report(spark, tmp_path, games):
    stamp = lambda df, t: df.withColumn("updated_at", F.lit(t).cast("timestamp_ntz"))
    first = {f"raw_{k}": v for k, v in seeds(spark).items()} | {"raw_games": stamp(games([(1, None), (2, None)]), "2024-02-02 00:00:00")}
    wh = Warehouse(spark, str(tmp_path))
    late, new = stamp(games([(1, None), (3, None)]), "2024-01-01 00:00:00"), stamp(games([(4, None)]), "2024-03-01 00:00:00")
    landing = first | {"raw_games": late.union(new).union(games([(5, None)]))}
    rows = {r.model: (r.rows_before, r.rows_after) for r in warehouse.refresh_warehouse(spark, wh, first, landing, 1).collect()}
    assert rows["stg_games"] == rows["fact_games"] == (2, 3) and rows["dim_tags"] == (0, 0) and len(rows) == 19
    again = warehouse.refresh_warehouse(spark, wh, first, landing, 1)
    assert {r.model: (r.rows_before, r.rows_after) for r in again.collect()} == rows
    missed = warehouse.games_missed_by_watermark(landing["raw_games"], wh.read("staging", "stg_games"))
    assert sorted((r.game_id, r.problem) for r in missed.collect()) == [(1, "differs"), (3, "missing"), (5, "missing")]
    # A second refresh over the same tables changes no model.
    rows = {r.model: (r.rows_before, r.rows_after) for r in warehouse.refresh_warehouse(spark, wh, first, landing, 2).collect()}
    assert all(a == b for a, b in rows.values())
