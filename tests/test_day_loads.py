"""Reloads of a range of days and copies of the landing table."""

from __future__ import annotations

import pytest

from playmart import jobs
from playmart.catalogue import Catalogue
from playmart.plans import reference_sql

from .conftest import assert_same_rows, data_dir, duck

JSON_COLUMNS = ("ratings", "added_by_status", "platforms", "genres", "stores", "tags", "esrb_rating")


@pytest.mark.parametrize("folder, start, end", [("odd", "2024-01-01", "2024-03-31"), ("sf0.01", "2024-02-10", "2024-02-20")])
def test_backfill_loads_only_runs_of_its_days(spark, folder, start, end):
    src = data_dir(folder)
    con = duck(src)
    con.execute(f"CREATE OR REPLACE VIEW game_pages AS SELECT * FROM read_parquet('{src}/game_pages.parquet') WHERE day BETWEEN '{start}' AND '{end}'")
    assert_same_rows(jobs.backfill_days(spark, src, start, end), reference_sql("ingest_games_daily"), con, JSON_COLUMNS)


def test_replica_is_a_full_copy(spark):
    games = Catalogue(spark, data_dir("odd")).raw_games
    for _ in range(2):
        copy = jobs.replicate_landing_games(spark, data_dir("odd"))
        assert copy.exceptAll(games).isEmpty() and games.exceptAll(copy).isEmpty()
