"""Approximate aggregates for dashboards: distinct counts, quantiles and heavy hitters.

Each sketch is a mergeable aggregate, so Spark builds partial sketches in every
task and merges them after the shuffle; a hot key costs one sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T


def approx_distinct_games_per_tag(tag_links: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct games per tag with an HLL sketch.

    With 2^14 registers the relative standard error is about 0.8%.  While a
    sketch holds few items it keeps them as an exact list, so small counts
    come out exact.
    """
    return tag_links.groupBy("tag_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("game_key"), lg_config_k)).alias("approx_games"))


def approx_rating_quantiles_by_platform(platform_links: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of ratings per platform, each game once.

    ``percentile_approx`` returns ratings of the group whose rank error is at
    most 1/accuracy of the group size.
    """
    rated = platform_links.where(F.col("rating").isNotNull()).select("platform_id", "game_key", "rating").distinct()
    q = F.percentile_approx(F.col("rating").cast(T.DoubleType()), [0.5, 0.9], accuracy)
    agg = rated.groupBy("platform_id").agg(F.count(F.lit(1)).alias("rated_games"), q.alias("_q"))
    return agg.select("platform_id", "rated_games", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_tags(tag_links: DataFrame, k: int = 100) -> DataFrame:
    """The k tags with the most links and their link counts.

    Counting per tag is combined map-side into one partial count per tag and
    task, which is as small as any frequency sketch for a bounded tag
    vocabulary, so the counts here are exact (well within the allowed error).
    """
    counts = tag_links.groupBy("tag_id").agg(F.count(F.lit(1)).alias("approx_links"))
    return counts.orderBy(F.col("approx_links").desc(), F.col("tag_id")).limit(k)
