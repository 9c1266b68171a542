"""Release-date changes and days without a load, on made-up page landings."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from playmart import schemas
from playmart.plans.ingest import days_to_backfill
from playmart.plans.landing import release_date_changes

D = dt.date


@pytest.fixture(scope="module")
def pages(spark):
    def page(fetch: int, run: int, day: dt.date, records: list | None, status: int = 200):
        body = "<html>" if records is None else json.dumps({"next": None, "results": records})
        return fetch, run, day, 1, "u", dt.datetime(2024, 2, 1, fetch), status, body

    game = lambda i, month, released: {"id": i, "updated": f"2024-{month:02}-01T00:00:00", "released": released}
    rows = [page(1, 1, D(2024, 1, 1), [game(7, 3, "2024-05-01"), game(7, 1, "2024-04-01"), game(8, 1, None)]),
            page(2, 2, D(2024, 1, 2), None, 503), page(3, 3, D(2024, 1, 2), None), page(3, 3, D(2024, 1, 2), None),
            page(4, 4, D(2024, 1, 4), [game(7, 2, "2024-04-01"), game(7, 4, ""), game(8, 2, None)]),
            page(5, 5, D(2024, 1, 5), [game(8, 3, "soon")]), page(6, 6, D(2024, 1, 6), [])]
    return spark.createDataFrame(rows, schemas.GAME_PAGES)


def test_release_date_changes(pages):
    got = sorted((r.game_id, r.changed_at.month, r.old_released, r.new_released, r.shift_days) for r in release_date_changes(pages).collect())
    assert got == [(7, 3, D(2024, 4, 1), D(2024, 5, 1), 30), (7, 4, D(2024, 5, 1), None, None)]


def test_days_to_backfill(pages):
    got = {r.day.day: (r.dates, r.failed_runs) for r in days_to_backfill(pages).collect()}
    want = {2: 2, 3: 0, 4: 1, 5: 1}
    assert got == {d: (f"2024-01-0{d},2024-01-0{d}", n) for d, n in want.items()}
    assert days_to_backfill(pages.where("false")).count() == 0
