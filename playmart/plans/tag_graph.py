"""The tag co-occurrence graph: shared games per tag pair and weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from playmart.session import checkpoint_dir


def tag_sets(tag_links: DataFrame) -> DataFrame:
    """Distinct (game_key, tag_id): a game's tag set, repeated links removed."""
    return tag_links.select("game_key", "tag_id").distinct()


def tag_cooccurrence(tag_links: DataFrame) -> DataFrame:
    """Distinct games shared by every pair of tags (tag_a < tag_b) that occur together.

    Pairs are formed within each game's own tag set (a join on ``game_key``,
    the shuffle key, which no tag's popularity can skew) and then counted with
    map-side combining.
    """
    s = tag_sets(tag_links)
    a, b = s.alias("a"), s.alias("b")
    pairs = a.join(b, (F.col("a.game_key") == F.col("b.game_key")) & (F.col("a.tag_id") < F.col("b.tag_id")))
    return pairs.groupBy(F.col("a.tag_id").alias("tag_a"), F.col("b.tag_id").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("shared_games"))


def tag_pagerank(tag_links: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
                 check_every: int = 5, max_iterations: int = 1000) -> DataFrame:
    """Weighted PageRank of the tags in ``tag_links`` over their co-occurrence graph.

    r(v) = (1 - d)/N + d * (sum over neighbours u of r(u) w(u,v)/W(u) + D/N),
    where D is the rank held by edgeless tags.  Iterates from 1/N until the
    summed absolute change of one step is below ``tolerance``.  Each step is a
    join of the edge list with the ranks and an aggregation by target tag; the
    ranks are checkpointed to the shared checkpoint folder every
    ``check_every`` steps, which bounds the lineage and is when convergence is
    tested (extra steps only move closer to the fixed point).  Ranks that still move after
    ``max_iterations`` steps raise an error.
    """
    spark = tag_links.sparkSession
    checkpoint_dir(spark)
    nodes = tag_links.select("tag_id").distinct()
    co = tag_cooccurrence(tag_links)
    edges = co.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), "shared_games").unionByName(
        co.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"), "shared_games"))
    out_weight = edges.groupBy("src").agg(F.sum("shared_games").alias("_W"))
    edges = edges.join(out_weight, "src").select(
        "src", "dst", (F.col("shared_games") / F.col("_W")).cast(T.DoubleType()).alias("p")).checkpoint(eager=True)
    nodes = nodes.join(out_weight.select(F.col("src").alias("tag_id"), F.lit(False).alias("_has_edges")),
                       "tag_id", "left").select("tag_id", F.col("_has_edges").isNull().alias("edgeless")).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "tag_id bigint, score double")
    base = (1.0 - damping) / n
    ranks = nodes.select("tag_id", "edgeless", F.lit(1.0 / n).alias("score"))

    def step(r: DataFrame) -> DataFrame:
        dangling = r.where("edgeless").agg(F.coalesce(F.sum("score"), F.lit(0.0))).scalar()
        contrib = edges.join(r.select(F.col("tag_id").alias("src"), "score"), "src").groupBy(
            F.col("dst").alias("tag_id")).agg(F.sum(F.col("score") * F.col("p")).alias("_in"))
        return r.select("tag_id", "edgeless").join(contrib, "tag_id", "left").select(
            "tag_id", "edgeless",
            (F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + dangling / F.lit(n))).alias("score"))

    done = 0
    while done < max_iterations:
        for _ in range(check_every - 1):
            ranks = step(ranks)
        prev = ranks.checkpoint(eager=True)
        ranks = step(prev).checkpoint(eager=True)
        done += check_every
        change = ranks.alias("n").join(prev.alias("o"), "tag_id").agg(
            F.sum(F.abs(F.col("n.score") - F.col("o.score")))).first()[0]
        if change is not None and change < tolerance:
            return ranks.select("tag_id", "score")
    raise RuntimeError(f"PageRank did not reach a change below {tolerance} within {max_iterations} steps")
