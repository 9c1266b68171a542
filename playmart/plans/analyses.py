"""Analyses over the game catalogue.

Most analyses need a game's links together with a few of its own attributes
(rating, name, release date).  Since links and attributes come from the same
staged game row, :func:`game_links` explodes the arrays in place and carries
the attributes along: no join between the fact, the games dimension and the
bridges is needed, and the only shuffle is the final aggregation's, which Spark
combines map-side so that a hot key (a platform on most games) stays cheap.
:func:`star_links` gives the same rows from stored marts tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from playmart.functions.json import element_id, json_array, json_integer
from playmart.functions.keys import decade, short_key, surrogate_key
from playmart.operators.links import GENRE, PLATFORM, STORE, TAG, LinkKind, known_links
from playmart.operators.ranking import rank_desc, top_ranked

GAME_ATTRS = ["game_key", "game_id", "game_name", "rating", "metacritic", "released"]


def staged_game_attrs(stg_games: DataFrame, *arrays: str) -> DataFrame:
    return stg_games.select(surrogate_key("game_id").alias("game_key"), "game_id",
                            F.col("name").alias("game_name"), "rating", "metacritic", "released", *arrays)


def game_links(stg_games: DataFrame, kind: LinkKind, dim: DataFrame, attrs: list[str] | None = None) -> DataFrame:
    """Known links of one kind, each carrying the game's attributes (in place, no shuffle)."""
    attrs = attrs or GAME_ATTRS
    return known_links(staged_game_attrs(stg_games, kind.array_col), kind, dim, attrs)


def pair_links(stg_games: DataFrame, a: LinkKind, dim_a: DataFrame, b: LinkKind, dim_b: DataFrame,
               attrs: list[str] | None = None) -> DataFrame:
    """Every (a link, b link) combination of each game, known ids only, built within the game row."""
    attrs = attrs or GAME_ATTRS
    first = known_links(staged_game_attrs(stg_games, a.array_col, b.array_col), a, dim_a, [*attrs, b.array_col])
    return known_links(first, b, dim_b, [*attrs, a.id_col])


def star_links(bridge: DataFrame, fact: DataFrame, games: DataFrame) -> DataFrame:
    """Bridge rows joined to the fact and the games dimension (stored marts tables); ``game_key`` is a :func:`short_key`."""
    key = short_key("game_key").alias("game_key")
    attrs = fact.select(key, "rating", "metacritic").join(games.select(key, "game_id", "game_name", "released"), "game_key")
    return bridge.withColumn("game_key", key).join(attrs, "game_key")


def exact_mean(c: str) -> Column:
    """Mean of a decimal column: exact sum, one division in double; NULL when all are NULL."""
    return (F.sum(c).cast(T.DoubleType()) / F.count(c)).cast(T.DoubleType())


# ---- the three warehouse analyses -------------------------------------------------

def analysis_games_by_genre(genre_links: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct games and mean rating per genre over its links (a game linked twice weighs twice)."""
    agg = genre_links.groupBy("genre_id").agg(
        F.count_distinct("game_key").alias("game_count"), exact_mean("rating").alias("avg_genre_rating"))
    return agg.join(genres, "genre_id").select("genre_id", "genre_name", "game_count", "avg_genre_rating")


def analysis_games_tags_popularity(tag_links: DataFrame, tags: DataFrame) -> DataFrame:
    """Links per known tag, most linked first (grouped by id, never by name)."""
    agg = tag_links.groupBy("tag_id").agg(F.count(F.lit(1)).alias("tagged_game_count"))
    return agg.join(tags, "tag_id").select("tag_id", "tag_name", "tagged_game_count").orderBy(
        F.col("tagged_game_count").desc())


def analysis_top_games_by_platform(platform_links: DataFrame, platforms: DataFrame) -> DataFrame:
    """Every rated game ranked by rating within its platform; ties share a rank.

    Rows are not sorted: the rank says it all, stored tables keep no order, and a sort by rating would
    send the many games that share one to a single task.
    """
    rated = platform_links.where(F.col("rating").isNotNull()).select("platform_id", "game_name", "rating")
    ranked = rank_desc(rated, ["platform_id"], "rating", "platform_rank")
    return ranked.join(platforms, "platform_id").select(
        "platform_name", "platform_rank", "game_name", "rating")


# ---- catalogue analyses -----------------------------------------------------------

def top_tags_by_genre(stg_games: DataFrame, genres: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct games per (genre, tag) pair, ranked within the genre (ties share a rank)."""
    pairs = pair_links(stg_games, GENRE, genres, TAG, tags, ["game_key"])
    counts = pairs.groupBy("genre_id", "tag_id").agg(F.count_distinct("game_key").alias("game_count"))
    ranked = rank_desc(counts, ["genre_id"], "game_count", "tag_rank")
    return ranked.join(genres, "genre_id").join(tags, "tag_id").select(
        "genre_id", "genre_name", "tag_id", "tag_name", "game_count", "tag_rank")


def ratings_by_decade(stg_games: DataFrame) -> DataFrame:
    """Game count and mean rating per release decade; undated games excluded."""
    dated = stg_games.where(F.col("released").isNotNull()).withColumn("decade", decade("released"))
    return dated.groupBy("decade").agg(F.count(F.lit(1)).alias("game_count"), exact_mean("rating").alias("avg_rating"))


def link_counts(stg_games: DataFrame, kind: LinkKind, dim: DataFrame, name_cols: list[str]) -> DataFrame:
    links = game_links(stg_games, kind, dim, ["game_key"])
    agg = links.groupBy(kind.id_col).agg(F.count_distinct("game_key").alias("game_count"),
                                         F.count(F.lit(1)).alias("link_count"))
    return agg.join(dim, kind.id_col).select(kind.id_col, *name_cols, "game_count", "link_count")


def platform_game_counts(stg_games: DataFrame, platforms: DataFrame) -> DataFrame:
    """Distinct games and link rows per known platform."""
    return link_counts(stg_games, PLATFORM, platforms, ["platform_name"])


def store_game_counts(stg_games: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct games and link rows per known store."""
    return link_counts(stg_games, STORE, stores, ["store_name", "domain"])


def genre_platform_matrix(stg_games: DataFrame, genres: DataFrame, platforms: DataFrame) -> DataFrame:
    """Distinct games and their mean rating (each game once) per (genre, platform) pair."""
    pairs = pair_links(stg_games, GENRE, genres, PLATFORM, platforms, ["game_key", "rating"]).distinct()
    return pairs.groupBy("genre_id", "platform_id").agg(
        F.count(F.lit(1)).alias("game_count"), exact_mean("rating").alias("avg_rating"))


def genre_decade_mix(stg_games: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct dated games per (genre, decade) and their share of the decade's linked games."""
    links = game_links(stg_games, GENRE, genres, ["game_key", "released"]).where(F.col("released").isNotNull())
    links = links.withColumn("decade", decade("released")).select("genre_id", "decade", "game_key").distinct()
    per_pair = links.groupBy("genre_id", "decade").agg(F.count(F.lit(1)).alias("game_count"))
    per_decade = links.groupBy("decade").agg(F.count_distinct("game_key").alias("_decade_games"))
    return (per_pair.join(per_decade, "decade").join(genres, "genre_id")
            .select("genre_id", "genre_name", "decade", "game_count",
                    (F.col("game_count") / F.col("_decade_games")).cast(T.DoubleType()).alias("share")))


def platform_rating_summary(stg_games: DataFrame, platforms: DataFrame) -> DataFrame:
    """Rated games, lowest, highest and mean rating per platform, each game once."""
    rated = game_links(stg_games, PLATFORM, platforms, ["game_key", "rating"]).where(
        F.col("rating").isNotNull()).distinct()
    agg = rated.groupBy("platform_id").agg(
        F.count(F.lit(1)).alias("rated_games"), F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"), exact_mean("rating").alias("avg_rating"))
    return agg.join(platforms, "platform_id").select(
        "platform_id", "platform_name", "rated_games", "min_rating", "max_rating", "avg_rating")


def top_rated_games_per_genre(stg_games: DataFrame, genres: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-rated games of each genre, every game tied at the boundary kept."""
    rated = game_links(stg_games, GENRE, genres, ["game_id", "game_name", "rating"]).where(
        F.col("rating").isNotNull()).distinct()
    return top_ranked(rated, ["genre_id"], "rating", "genre_rank", k).select(
        "genre_id", "game_id", "game_name", "rating", "genre_rank")


def releases_by_month(raw_games: DataFrame) -> DataFrame:
    """Games released per calendar month, with how many are marked to-be-announced."""
    dated = raw_games.where(F.col("released").isNotNull())
    return dated.groupBy(F.trunc("released", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("game_count"),
        F.count(F.when(F.col("tba") == F.lit(True), 1)).alias("tba_count"))


def esrb_distribution(raw_games: DataFrame) -> DataFrame:
    """Games per age-rating slug read from the esrb_rating JSON object (NULL slug included)."""
    schema = T.StructType([T.StructField("slug", T.StringType())])
    slug = F.when(F.ltrim("esrb_rating").startswith("{"), F.from_json("esrb_rating", schema).getField("slug"))
    return raw_games.groupBy(slug.alias("esrb_slug")).agg(F.count(F.lit(1)).alias("game_count"))


def metacritic_rating_correlation(stg_games: DataFrame, genres: DataFrame) -> DataFrame:
    """Pearson correlation of rating and metacritic per genre, over distinct games having both."""
    links = game_links(stg_games, GENRE, genres, ["game_key", "rating", "metacritic"]).distinct()
    both = F.col("rating").isNotNull() & F.col("metacritic").isNotNull()
    x = F.when(both, F.col("rating").cast(T.DoubleType()))
    y = F.when(both, F.col("metacritic").cast(T.DoubleType()))
    agg = links.groupBy("genre_id").agg(
        F.count(F.when(both, 1)).alias("pairs"), F.corr(x, y).alias("_r"),
        F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"))
    ok = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("genre_id", "pairs", F.when(ok, F.col("_r")).cast(T.DoubleType()).alias("correlation"))


def genre_tag_lift(stg_games: DataFrame, genres: DataFrame, tags: DataFrame) -> DataFrame:
    """How much more often games of a genre carry a tag than the whole catalogue does.

    support is the share of all games with both; lift compares it with what independent genres and
    tags would give.  Every pair that shares a game is kept, and each game counts once.
    """
    games = stg_games.count()
    per = lambda kind, dim, name: game_links(stg_games, kind, dim, ["game_id"]).distinct().groupBy(kind.id_col).agg(
        F.count("*").alias(name))
    pairs = pair_links(stg_games, GENRE, genres, TAG, tags, ["game_id"]).distinct()
    both = pairs.groupBy("genre_id", "tag_id").agg(F.count("*").alias("game_count"))
    seen, expected = (a.cast("decimal(19,0)") * b for a, b in (
        (F.col("game_count"), F.lit(games).cast("decimal(19,0)")), (F.col("_genre"), F.col("_tag").cast("decimal(19,0)"))))
    return (both.join(per(GENRE, genres, "_genre"), "genre_id").join(per(TAG, tags, "_tag"), "tag_id")
            .join(genres, "genre_id").join(tags, "tag_id")
            .select("genre_id", "genre_name", "tag_id", "tag_name", "game_count", (F.col("game_count") / F.lit(games)).alias("support"),
                    (seen.cast(T.DoubleType()) / expected.cast(T.DoubleType())).alias("lift"), (seen > expected).alias("over_represented")))


def platform_release_timeline(stg_games: DataFrame, platforms: DataFrame) -> DataFrame:
    """Distinct games released per platform and calendar month; undated games are left out."""
    dated = game_links(stg_games, PLATFORM, platforms, ["game_id", "released"]).where(F.col("released").isNotNull()).distinct()
    months = dated.groupBy("platform_id", F.trunc("released", "month").alias("month")).agg(F.count("*").alias("game_count"))
    return months.join(platforms, "platform_id").select("platform_id", "platform_name", "month", "game_count")


def rating_mix_by_genre(stg_games: DataFrame, genres: DataFrame) -> DataFrame:
    """Votes for every verdict (exceptional, meh, ...) in each genre, and their share of the genre's votes.

    The breakdown of a game's ratings is parsed once, then counted for each distinct genre of the game.
    Elements without an integer id or count are skipped; text that is no JSON array adds nothing.
    """
    ids = F.array_distinct(F.transform(json_array(GENRE.array_col, GENRE.element_schema()), lambda e: element_id(e, list(GENRE.path))))
    games = stg_games.select(ids.alias("genre_ids"), F.try_parse_json("ratings").alias("ratings")).where(F.size("genre_ids") > 0)
    # An object would give its fields, each with a key.
    verdicts = games.lateralJoin(games.sparkSession.tvf.variant_explode(F.col("ratings").outer())).where(F.col("key").isNull())
    text = lambda name: F.try_variant_get("value", f"$.{name}", "string")
    votes = verdicts.select("genre_ids", json_integer(text("id")).alias("rating_id"), text("title").alias("title"),
                            json_integer(text("count")).alias("votes")).dropna(subset=["rating_id", "votes"])
    sums = votes.select(F.explode("genre_ids").alias("genre_id"), "rating_id", "title", "votes").groupBy("genre_id", "rating_id").agg(
        F.max("title").alias("rating_title"), F.sum("votes").alias("votes"))
    total = F.sum("votes").over(Window.partitionBy("genre_id"))
    return sums.join(genres, "genre_id").select(
        "genre_id", "genre_name", "rating_id", "rating_title", "votes", F.try_divide(F.col("votes").cast("double"), total).alias("share"))
