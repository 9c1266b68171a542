"""Staging models: projections of the raw tables, full or incremental."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.operators.upsert import delete_insert, newer_than_mark
from playmart.schemas import STG_GAMES_COLUMNS


def stg_games(raw_games: DataFrame) -> DataFrame:
    """The 17 game columns the marts use, copied unchanged (a first, full run)."""
    return raw_games.select(*STG_GAMES_COLUMNS)


def stg_games_incremental(target: DataFrame, raw_games: DataFrame, full_refresh: bool = False) -> DataFrame:
    """Incremental run: adds raw rows strictly newer than the target's high-water mark.

    Target rows whose ``game_id`` is among the new rows are replaced (delete,
    then insert).  With ``full_refresh`` the model is rebuilt from the raw table.
    """
    source = stg_games(raw_games)
    if full_refresh:
        return source
    return delete_insert(target.select(*STG_GAMES_COLUMNS), newer_than_mark(source, target, "updated_at"), ["game_id"])


def stg_tags(raw_tags: DataFrame) -> DataFrame:
    """Tag id, name and game count of every raw tag."""
    return raw_tags.select("tag_id", "name", "games_count")


def stg_tags_incremental(target: DataFrame, raw_tags: DataFrame) -> DataFrame:
    """Replaces staged tags by key with the current raw tags; tags gone from the source stay."""
    return delete_insert(target.select("tag_id", "name", "games_count"), stg_tags(raw_tags), ["tag_id"])


def stg_genres(raw_genres: DataFrame) -> DataFrame:
    return raw_genres.select("genre_id", "name", "games_count", "games")


def stg_platforms(raw_platforms: DataFrame) -> DataFrame:
    return raw_platforms.select("platform_id", "name", "games_count", "games")


def stg_stores(raw_stores: DataFrame) -> DataFrame:
    return raw_stores.select("store_id", "name", "domain", "games", "games_count")
