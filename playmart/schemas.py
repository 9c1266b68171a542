"""Declared schemas of every table and JSON document the engine reads.

Nothing in a production path infers a schema: raw tables are read with these
StructTypes and page bodies are parsed with the record schemas below.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DateType(),
                     T.BooleanType(), T.TimestampNTZType())
RATING = T.DecimalType(3, 2)
SCORE = T.DecimalType(5, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Landing / raw games table: 23 columns, key game_id; json columns hold JSON text.
RAW_GAMES = struct(
    ("game_id", L), ("name", S), ("slug", S), ("released", D), ("tba", B),
    ("background_image", S), ("rating", RATING), ("ratings", S), ("rating_top", SCORE),
    ("ratings_count", I), ("reviews_text_count", I), ("metacritic", SCORE), ("added", I),
    ("added_by_status", S), ("playtime", SCORE), ("suggestions_count", I), ("updated_at", TS),
    ("reviews_count", I), ("platforms", S), ("genres", S), ("stores", S), ("tags", S),
    ("esrb_rating", S),
)
RAW_GENRES = struct(("genre_id", L), ("name", S), ("slug", S), ("games_count", I),
                    ("image_background", S), ("games", S))
RAW_PLATFORMS = struct(("platform_id", L), ("name", S), ("slug", S), ("games_count", I),
                       ("image_background", S), ("games", S))
RAW_STORES = struct(("store_id", L), ("name", S), ("domain", S), ("slug", S), ("games_count", I),
                    ("image_background", S), ("games", S))
RAW_TAGS = struct(("tag_id", L), ("name", S), ("slug", S), ("games_count", I),
                  ("image_background", S), ("language", S), ("games", S))

# Landing logs of fetched pages: one row per landed HTTP response.
GAME_PAGES = struct(("fetch_id", L), ("run_id", L), ("day", D), ("page", I), ("request_url", S),
                    ("fetched_at", TS), ("status", I), ("body", S))
LOOKUP_PAGES = struct(("fetch_id", L), ("run_id", L), ("endpoint", S), ("page", I),
                      ("request_url", S), ("fetched_at", TS), ("status", I), ("body", S))
# Lookup tables as fetched again and again: one row per lookup in each snapshot.
LOOKUP_SNAPSHOTS = struct(("entry_id", L), ("dimension", S), ("snapshot_at", TS), ("lookup_id", L), ("name", S), ("slug", S),
                          ("games_count", I))

TABLES: dict[str, T.StructType] = {
    "raw_games": RAW_GAMES, "raw_genres": RAW_GENRES, "raw_platforms": RAW_PLATFORMS,
    "raw_stores": RAW_STORES, "raw_tags": RAW_TAGS, "game_pages": GAME_PAGES,
    "lookup_pages": LOOKUP_PAGES, "lookup_snapshots": LOOKUP_SNAPSHOTS,
}

# Page envelope: only `next` and `results` are read; each result stays JSON text.
ENVELOPE = struct(("next", S), ("results", T.ArrayType(S)))

# Game record as sent by the API.  Every field is read as its JSON text so that
# the loader, not the parser, decides what casts and what fails.
GAME_RECORD_FIELDS = [
    "id", "slug", "name", "released", "tba", "background_image", "rating", "rating_top",
    "ratings", "ratings_count", "reviews_text_count", "added", "added_by_status", "metacritic",
    "playtime", "suggestions_count", "updated", "reviews_count", "platforms", "genres",
    "stores", "tags", "esrb_rating",
]
GAME_RECORD_TEXT = struct(*[(f, S) for f in GAME_RECORD_FIELDS])

# Fields every game record is expected to carry (case-sensitive), in API order.
EXPECTED_GAME_FIELDS = [
    "id", "slug", "name", "released", "tba", "background_image", "rating", "ratings",
    "rating_top", "ratings_count", "reviews_text_count", "added", "added_by_status",
    "metacritic", "playtime", "suggestions_count", "updated", "user_game", "reviews_count",
    "community_rating", "saturated_color", "dominant_color", "platforms", "parent_platforms",
    "genres", "stores", "clip", "tags", "esrb_rating", "short_screenshots",
]

# Lookup records: common fields plus the endpoint's own.
LOOKUP_RECORD_FIELDS = {
    "genres": ["id", "name", "slug", "games_count", "image_background", "games"],
    "platforms": ["id", "name", "slug", "games_count", "image_background", "games",
                  "image", "year_start", "year_end"],
    "stores": ["id", "name", "domain", "slug", "games_count", "image_background", "games"],
    "tags": ["id", "name", "slug", "games_count", "image_background", "language", "games"],
}

# Narrow column set loaded by the scheduled daily job; the other nine are kept.
NARROW_GAME_COLUMNS = [
    "game_id", "name", "slug", "released", "tba", "rating", "rating_top", "ratings_count",
    "reviews_text_count", "metacritic", "playtime", "updated_at", "ratings", "platforms",
]

# Staging games: the 17 columns the marts use, in model order.
STG_GAMES_COLUMNS = [
    "game_id", "name", "slug", "tba", "rating", "stores", "genres", "tags", "ratings",
    "playtime", "released", "platforms", "metacritic", "rating_top", "updated_at",
    "ratings_count", "reviews_text_count",
]
