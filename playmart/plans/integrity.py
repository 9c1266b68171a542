"""Catalogue integrity checks: dropped links, count drift and colliding names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F, types as T

from playmart.functions.text import normalized_name
from playmart.operators.links import GENRE, KINDS, PLATFORM, STORE, TAG, all_link_elements, link_elements


def orphan_links(raw_games: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Array elements that no lookup knows (or that carry no id), per dimension and id.

    ``links`` counts orphaned elements (repeats included); ``games`` counts
    distinct games having one.  Lookups are keyed tables of fixed size, so the
    anti-join against them is planned as a broadcast.
    """
    parts = []
    for name, kind in KINDS.items():
        elems = link_elements(raw_games, kind, ["game_id"])
        known = lookups[name].select(kind.id_col)
        orphans = elems.join(known, on=kind.id_col, how="left_anti")
        parts.append(orphans.select(F.lit(name).alias("dimension"), F.col(kind.id_col).alias("unknown_id"), "game_id"))
    allp = reduce(DataFrame.unionByName, parts)
    return allp.groupBy("dimension", "unknown_id").agg(
        F.count(F.lit(1)).alias("links"), F.count_distinct("game_id").alias("games"))


def lookup_count_drift(bridges: dict[str, DataFrame], lookups: dict[str, DataFrame]) -> DataFrame:
    """Each lookup row's declared game count against the distinct games linked to it."""
    parts = []
    for name, kind in (("genre", GENRE), ("platform", PLATFORM), ("store", STORE), ("tag", TAG)):
        linked = bridges[name].groupBy(kind.id_col).agg(F.count_distinct("game_key").alias("linked_games"))
        rows = lookups[name].select(kind.id_col, "games_count").join(linked, kind.id_col, "left")
        parts.append(rows.select(
            F.lit(name).alias("dimension"), F.col(kind.id_col).alias("id"),
            F.col("games_count").alias("declared"),
            F.coalesce("linked_games", F.lit(0)).cast(T.LongType()).alias("linked_games")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("difference", (F.col("declared").cast(T.LongType()) - F.col("linked_games")))


def name_collisions(df: DataFrame, id_col: str, count_col: str, first_col: str) -> DataFrame:
    """Normal forms of ``name`` held by two or more ids, with the count and the smallest id."""
    named = df.where(F.col("name").isNotNull()).select(id_col, normalized_name("name").alias("normalized_name"))
    agg = named.groupBy("normalized_name").agg(F.count_distinct(id_col).alias(count_col), F.min(id_col).alias(first_col))
    return agg.where(F.col(count_col) >= 2)


def duplicate_game_names(raw_games: DataFrame) -> DataFrame:
    """Game names that collide once case, spacing and Unicode forms are normalised."""
    return name_collisions(raw_games, "game_id", "game_count", "first_game_id")


def tag_name_conflicts(raw_tags: DataFrame) -> DataFrame:
    """Tag names held by several tag ids once case, spacing and Unicode forms are normalised."""
    return name_collisions(raw_tags, "tag_id", "tag_count", "first_tag_id")


def kept_games(raw_games: DataFrame) -> DataFrame:
    """(game_id, kept_id): the smallest id among the games with the same normal form of the name and release date.

    A game without a name or a date is kept as it is.
    """
    named = raw_games.select("game_id", "released", normalized_name("name").alias("form"))
    known = F.col("form").isNotNull() & F.col("released").isNotNull()
    sets = named.where(known).groupBy("form", "released").agg(F.collect_list("game_id").alias("ids"))
    merged = sets.select(F.explode("ids").alias("game_id"), F.array_min("ids").alias("kept_id"))
    return merged.unionByName(named.where(~known).select("game_id", F.col("game_id").alias("kept_id")))


def merge_duplicate_games(raw_games: DataFrame, kept: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One record for each id that :func:`kept_games` keeps, with its set's newest values and all known links.

    Each column has the value of the game updated last among those that have one; no update time
    counts as the earliest, and of equal times the smallest id wins.
    """
    def newest(name: str) -> Column:
        order = F.struct(F.col("updated_at").isNotNull(), "updated_at", -F.col("game_id"))
        return F.max_by(name, F.when(F.col(name).isNotNull(), order)).alias(name)

    values = ["name", "slug", "released", "rating", "ratings_count", "metacritic"]
    games = raw_games.join(kept, "game_id").groupBy("kept_id").agg(
        F.sort_array(F.collect_list("game_id")).alias("merged_ids"), *map(newest, values))
    known = reduce(DataFrame.unionByName, [dims[k].select(F.lit(k).alias("kind"), F.col(kind.id_col).alias("id")) for k, kind in KINDS.items()])
    linked = all_link_elements(raw_games, ["game_id"]).join(known, ["kind", "id"]).join(kept, "game_id")
    links = linked.groupBy("kept_id").agg(*[
        F.sort_array(F.collect_set(F.when(F.col("kind") == k, F.col("id")))).alias(kind.id_col + "s") for k, kind in KINDS.items()])
    ids = [F.coalesce(kind.id_col + "s", F.array().cast("array<bigint>")).alias(kind.id_col + "s") for kind in (GENRE, PLATFORM, STORE, TAG)]
    return games.join(links, "kept_id", "left").select(F.col("kept_id").alias("game_id"), "merged_ids", *values, *ids)
