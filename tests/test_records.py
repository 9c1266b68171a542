"""Record flattening, validation and name normalisation against plain-Python versions.

The pages and names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata

import pandas as pd

from playmart.plans import integrity, landing
from playmart.schemas import GAME_PAGES, RAW_GAMES, RAW_TAGS

from .conftest import data_dir

RECORDS = [
    {"id": 1, "slug": "a", "name": "A", "released": "2024-01-01", "updated": "2024-02-01T10:00:00", "tba": False,
     "rating": 4.25, "rating_top": 5, "ratings_count": 10, "metacritic": 80, "playtime": 12,
     "esrb_rating": {"id": 4, "name": "Mature", "slug": "mature"},
     "added_by_status": {"owned": 7, "beaten": 2, "playing": 1},
     "ratings": [], "platforms": [{"platform": {"id": 4}}], "genres": [{"id": 3}], "stores": None, "tags": [{"id": 31}]},
    # nested objects null or absent, a string id, a bad date, an empty release date
    {"id": "2", "slug": None, "name": "  B  ", "released": "", "updated": "2024-02-30T10:00:00",
     "rating": 10, "playtime": 1000, "esrb_rating": None},
    {"id": 3, "released": "2024-1-5", "rating": "high", "metacritic": -1000, "added_by_status": {"owned": 1}},
    {"slug": "no-id", "rating": 9.995, "rating_top": 999.994},
    {"id": 5, "rating": 9.994, "released": None, "updated": None},
]


def pages_df(spark):
    t = dt.datetime(2024, 3, 1, 12, 0, 0)
    body = json.dumps({"count": len(RECORDS), "next": None, "results": RECORDS})
    rows = [
        (1, 10, dt.date(2024, 1, 1), 1, "u", t, 200, body),
        (1, 10, dt.date(2024, 1, 1), 1, "u", t, 200, body),          # landed twice
        (2, 11, dt.date(2024, 1, 2), 1, "u", t, 429, "<html>slow down</html>"),
        (3, 12, dt.date(2024, 1, 3), 1, "u", t, 200, '{"count": 1, "results": [{"id": 9'),  # truncated
    ]
    return spark.createDataFrame(rows, GAME_PAGES)


def whole(v):
    """The flat view reads a number, or a string holding one, truncated to a whole number."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return int(v)
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
        return int(float(v))
    return None


def test_flatten_matches_python(spark):
    got = {r.position: r.asDict() for r in landing.flatten_game_records(pages_df(spark)).collect()}
    assert len(got) == len(RECORDS)
    for pos, rec in enumerate(RECORDS):
        row = got[pos]
        esrb = rec.get("esrb_rating") or {}
        abs_ = rec.get("added_by_status") or {}
        assert row["fetch_id"] == 1
        assert row["id"] == whole(rec.get("id"))
        assert row["slug"] == rec.get("slug")
        assert row["name"] == rec.get("name")
        assert row["released"] == rec.get("released")
        assert row["updated"] == rec.get("updated")
        assert row["tba"] == rec.get("tba")
        rating = rec.get("rating")
        assert row["rating"] == (float(rating) if isinstance(rating, (int, float)) else None)
        for f in ("rating_top", "ratings_count", "metacritic", "playtime"):
            assert row[f] == whole(rec.get(f)), f
        assert row["esrb_rating_id"] == esrb.get("id")
        assert row["esrb_rating_name"] == esrb.get("name")
        assert row["esrb_rating_slug"] == esrb.get("slug")
        for f in ("owned", "beaten", "playing"):
            assert row[f"added_by_status_{f}"] == abs_.get(f)
        for f in ("ratings", "platforms", "genres", "stores", "tags"):
            want = rec.get(f)
            assert (json.loads(row[f]) if row[f] is not None else None) == want, f


def expected_failures():
    date_re = re.compile(r"^\d{4}-\d{2}-\d{2}$")
    ts_re = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")

    def valid_date(s):
        if not isinstance(s, str) or not date_re.match(s):
            return False
        try:
            dt.date.fromisoformat(s)
            return True
        except ValueError:
            return False

    def valid_ts(s):
        if not isinstance(s, str) or not ts_re.match(s):
            return False
        try:
            dt.datetime.fromisoformat(s)
            return True
        except ValueError:
            return False

    def half_away(x):
        from decimal import ROUND_HALF_UP, Decimal
        return abs(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))

    out = set()
    for pos, rec in enumerate(RECORDS):
        if not (isinstance(rec.get("id"), int) and not isinstance(rec.get("id"), bool)):
            out.add((pos, "id"))
        if rec.get("released") is not None and not valid_date(rec["released"]):
            out.add((pos, "released"))
        if rec.get("updated") is not None and not valid_ts(rec["updated"]):
            out.add((pos, "updated"))
        for f, bound in (("rating", 10), ("rating_top", 1000), ("metacritic", 1000), ("playtime", 1000)):
            v = rec.get(f)
            if v is None:
                continue
            if not isinstance(v, (int, float)) or isinstance(v, bool) or half_away(v) >= bound:
                out.add((pos, f))
    return out


def test_quarantine_matches_python(spark):
    passed, bad = landing.quarantine_bad_records(landing.checked_records(pages_df(spark)))
    got = {(r.position, r.field) for r in bad.collect()}
    assert got == expected_failures()
    failed_positions = {p for p, _ in got}
    assert sorted(r.position for r in passed.collect()) == [p for p in range(len(RECORDS)) if p not in failed_positions]


def normal(name: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


def brute_conflicts(pairs):
    groups: dict[str, list[int]] = {}
    for i, name in pairs:
        if name is not None:
            groups.setdefault(normal(name), []).append(i)
    return sorted((k, len(v), min(v)) for k, v in groups.items() if len(v) > 1)


def test_duplicate_names_on_built_rows(spark):
    names = [(1, "Neon  Drift "), (2, "NEON DRIFT"), (3, "Ｎｅｏｎ Drift"), (4, "Straße"), (5, "STRASSE"),
             (6, None), (7, "Solo"), (8, "\tsolo two")]
    fields = {f.name: None for f in RAW_GAMES.fields}
    rows = [{**fields, "game_id": i, "name": n} for i, n in names]
    got = integrity.duplicate_game_names(spark.createDataFrame(rows, RAW_GAMES)).collect()
    assert sorted(tuple(r) for r in got) == brute_conflicts(names)


def test_name_conflicts_on_odd_tables(spark):
    folder = data_dir("odd")
    games = pd.read_parquet(f"{folder}/raw_games.parquet", columns=["game_id", "name"])
    tags = pd.read_parquet(f"{folder}/raw_tags.parquet", columns=["tag_id", "name"])
    g = integrity.duplicate_game_names(spark.read.parquet(f"{folder}/raw_games.parquet")).collect()
    t = integrity.tag_name_conflicts(spark.read.schema(RAW_TAGS).parquet(f"{folder}/raw_tags.parquet")).collect()
    assert sorted(tuple(r) for r in g) == brute_conflicts(zip(games.game_id, games.name.where(games.name.notna(), None)))
    assert sorted(tuple(r) for r in t) == brute_conflicts(zip(tags.tag_id, tags.name.where(tags.name.notna(), None)))
