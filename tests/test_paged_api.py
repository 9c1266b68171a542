"""The paged reader: stop rules on a made-up transport, and replayed landed pages against plain Python."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from playmart import jobs
from playmart.sources.paged_api import extract
from playmart.sources.tables import Warehouse, read_table

from .conftest import data_dir

DAYS = [dt.date(2024, 1, d) for d in range(1, 5)]


def answer(endpoint: str, day: dt.date | None, page: int) -> tuple:
    """A made-up service: day 2 breaks off, day 3 ends with an empty page, day 4 and all lookups never end by themselves."""
    if endpoint != "games":
        return 200, json.dumps({"results": [page], "next": "x" if page < 30 else ""})
    if day.day == 2 and page == 3:
        return 503, "busy"
    last = {1: 1}.get(day.day, 99)
    return 200, json.dumps({"results": [] if day.day == 3 and page == 2 else [{"id": page}] * 2, "next": None if page == last else "x"})


def test_lists_end_and_fail_on_their_own(spark, tmp_path):
    records, failed = extract(Warehouse(spark, str(tmp_path)), answer, DAYS, cap=5)
    pages = {(r.endpoint, r.day and r.day.day): r["max(page)"] for r in records.groupBy("endpoint", "day").agg({"page": "max"}).collect()}
    assert pages == {("games", 1): 1, ("games", 3): 1, ("games", 4): 5, ("tags", None): 5,
                     ("genres", None): 30, ("platforms", None): 30, ("stores", None): 30}
    assert [tuple(r) for r in failed.collect()] == [("games", DAYS[1], "page 3: status 503")]
    assert sorted(json.loads(r.record)["id"] for r in records.where("endpoint = 'games' and page = 1").collect()) == [1] * 6


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_replayed_pages(spark, folder):
    landed: dict = {}
    for name in ("game_pages", "lookup_pages"):
        for r in read_table(spark, data_dir(folder), name).orderBy("fetched_at", "fetch_id").collect():
            key = ("games", r.day) if name == "game_pages" else (r.endpoint, None)
            landed.setdefault(key, {})[r.page] = r
    want = {}
    for (endpoint, day), pages in landed.items():
        rows, page = {}, 1
        while True:
            try:
                body = json.loads(pages[page].body) if pages[page].status == 200 else None
                results = body.get("results") or []
            except (KeyError, ValueError, AttributeError, TypeError):
                break
            rows |= {(endpoint, day, page, i): r for i, r in enumerate(results)}
            if not results or not body.get("next") or page == 20 and endpoint in ("games", "tags"):
                want |= rows
                break
            page += 1
    got = jobs.extract_catalogue(spark, data_dir(folder)).collect()
    assert {tuple(r)[:4]: json.loads(r.record) for r in got} == want and len(got) == len(want) > 100
