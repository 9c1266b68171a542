"""Star-schema marts: dimensions, the game fact, bridges and the wide report.

``game_key`` is computed from ``game_id`` wherever a game row is at hand.  The
staged games hold each ``game_id`` once, so this equals joining the games
dimension on ``game_id`` while saving a shuffle join of the two largest inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from playmart.functions.keys import short_key, surrogate_key
from playmart.operators.links import GENRE, KINDS, PLATFORM, STORE, TAG, LinkKind, all_link_elements, known_links


def dim_games(stg_games: DataFrame) -> DataFrame:
    """One row per staged game with its hashed surrogate key; no history is kept."""
    return stg_games.select(
        surrogate_key("game_id").alias("game_key"), "game_id",
        F.col("name").alias("game_name"), F.col("slug").alias("game_slug"), "released", "updated_at")


def dim_genres(stg_genres: DataFrame) -> DataFrame:
    return stg_genres.select("genre_id", F.col("name").alias("genre_name"))


def dim_platforms(stg_platforms: DataFrame) -> DataFrame:
    return stg_platforms.select("platform_id", F.col("name").alias("platform_name"))


def dim_stores(stg_stores: DataFrame) -> DataFrame:
    return stg_stores.select("store_id", F.col("name").alias("store_name"), "domain")


def dim_tags(stg_tags: DataFrame) -> DataFrame:
    return stg_tags.select("tag_id", F.col("name").alias("tag_name"))


FACT_MEASURES = ["rating", "ratings", "ratings_count", "reviews_text_count", "playtime", "metacritic"]


def fact_games(stg_games: DataFrame) -> DataFrame:
    """Rating and engagement measures per game, keyed by the surrogate key."""
    return stg_games.select(surrogate_key("game_id").alias("game_key"), *FACT_MEASURES)


def bridge(stg_games: DataFrame, dim: DataFrame, kind: LinkKind) -> DataFrame:
    """Game-to-lookup links from the game's JSON array, keeping ids the dimension knows.

    Repeated elements give repeated rows; NULL, ``null``, ``[]`` and elements
    without an id give none.
    """
    games = stg_games.select(surrogate_key("game_id").alias("game_key"), kind.array_col)
    return known_links(games, kind, dim, ["game_key"])


def bridge_games_genres(stg_games: DataFrame, dim_genres_: DataFrame) -> DataFrame:
    return bridge(stg_games, dim_genres_, GENRE)


def bridge_games_platforms(stg_games: DataFrame, dim_platforms_: DataFrame) -> DataFrame:
    return bridge(stg_games, dim_platforms_, PLATFORM)


def bridge_games_stores(stg_games: DataFrame, dim_stores_: DataFrame) -> DataFrame:
    return bridge(stg_games, dim_stores_, STORE)


def bridge_games_tags(stg_games: DataFrame, dim_tags_: DataFrame) -> DataFrame:
    return bridge(stg_games, dim_tags_, TAG)


REPORT_COLUMNS = ["rating", "ratings", "ratings_count", "reviews_text_count", "playtime", "metacritic",
                  "game_id", "game_name", "game_slug", "released", "updated_at", "platform_name",
                  "genre_name", "store_name", "domain", "tag_name"]


def report_games(fact: DataFrame, games: DataFrame, bridges: dict[str, DataFrame],
                 dims: dict[str, DataFrame]) -> DataFrame:
    """Each game's measures and attributes times every combination of its link names.

    A kind with no links contributes one NULL, so a game yields the product of
    its four link counts, each at least 1.
    """
    key = short_key("game_key").alias("game_key")
    links = [bridges[k].select(key, F.lit(k).alias("kind"), F.col(kind.id_col).alias("id")) for k, kind in KINDS.items()]
    games = fact.withColumn("game_key", key).join(games.withColumn("game_key", key), "game_key")
    return _every_combination(games, reduce(DataFrame.unionByName, links), dims)


def report_from_staging(stg_games: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The report of :func:`report_games` without stored bridges: all four arrays are read in one pass."""
    key = short_key(surrogate_key("game_id")).alias("game_key")
    games = stg_games.select(key, *FACT_MEASURES, "game_id", F.col("name").alias("game_name"), F.col("slug").alias("game_slug"),
                             "released", "updated_at")
    return _every_combination(games, all_link_elements(stg_games, [key]), dims)


def _every_combination(games: DataFrame, links: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Collects the names that each game is linked to, a few dozen at most, and multiplies them out in place.

    Games and links meet in one join by ``game_key``; the widest kind, tags, is multiplied last.  Only ids
    move to their game: they get their names there, where the links of a game already lie together.
    """
    names = [dims[k].select(F.lit(k).alias("kind"), F.col(kind.id_col).alias("id"), F.col(f"{k}_name").alias("name"),
                            (F.col("domain") if k == "store" else F.lit(None).cast("string")).alias("domain")) for k, kind in KINDS.items()]
    ids = links.groupBy("game_key").agg(*[F.collect_list(F.when(F.col("kind") == k, F.col("id"))).alias(k) for k in KINDS])
    of_kind = lambda k: F.transform(k, lambda i: F.struct(F.lit(k).alias("kind"), i.alias("id")))
    gathered = ids.select("game_key", F.explode(F.concat(*map(of_kind, KINDS))).alias("_e")).select("game_key", "_e.*")
    named = gathered.join(reduce(DataFrame.unionByName, names), ["kind", "id"])
    held = named.groupBy("game_key").agg(*[
        F.collect_list(F.when(F.col("kind") == k, F.struct("name", "domain"))).alias(k) for k in KINDS])
    out = games.join(held, "game_key", "left")
    for k in ("platform", "genre", "store", "tag"):
        out = out.withColumn(k, F.explode_outer(k)).withColumn(f"{k}_name", F.col(f"{k}.name"))
    return out.withColumn("domain", F.col("store.domain")).select(*REPORT_COLUMNS)
