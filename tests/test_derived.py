"""Queries without an exact statement: sketches against exact counts, PageRank against a
dense power iteration, streams against their batch versions, the warehouse build against
its models, and the learned models on held-out games."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart import jobs
from playmart.catalogue import Catalogue
from playmart.operators.links import PLATFORM, TAG
from playmart.plans import analyses, landing, learning, tag_graph
from playmart.sources.tables import Warehouse

from .conftest import data_dir


def tag_links(spark, folder):
    c = Catalogue(spark, data_dir(folder))
    return analyses.game_links(c.stg_games, TAG, c.tags, ["game_key"])


def test_approx_distinct_games_per_tag_close_to_exact(spark):
    links = tag_links(spark, "sf0.01")
    exact = dict(links.groupBy("tag_id").agg(F.count_distinct("game_key")).collect())
    approx = dict(jobs.approx_distinct_games_per_tag(spark, data_dir("sf0.01")).collect())
    assert approx.keys() == exact.keys()
    for tag, n in exact.items():
        assert abs(approx[tag] - n) <= max(1.0, 0.04 * n), (tag, n, approx[tag])


def test_approx_top_tags_matches_exact_top(spark):
    links = tag_links(spark, "sf0.01")
    exact = sorted(links.groupBy("tag_id").count().collect(), key=lambda r: (-r["count"], r.tag_id))[:100]
    got = [(r.tag_id, r.approx_links) for r in jobs.approx_top_tags(spark, data_dir("sf0.01")).collect()]
    assert sorted(got) == sorted((r.tag_id, r["count"]) for r in exact)


def test_approx_quantiles_within_rank_error(spark):
    c = Catalogue(spark, data_dir("sf0.01"))
    links = analyses.game_links(c.stg_games, PLATFORM, c.platforms, ["game_key", "rating"])
    rated = links.where(F.col("rating").isNotNull()).select("platform_id", "game_key", "rating").distinct()
    values: dict[int, list[float]] = {}
    for r in rated.collect():
        values.setdefault(r.platform_id, []).append(float(r.rating))
    got = {r.platform_id: r for r in jobs.approx_rating_quantiles_by_platform(spark, data_dir("sf0.01")).collect()}
    assert got.keys() == values.keys()
    for pid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[pid].rated_games == n
        for q, v in ((0.5, got[pid].p50), (0.9, got[pid].p90)):
            lo = np.searchsorted(vals, v, "left")
            hi = np.searchsorted(vals, v, "right")
            target = q * n
            slack = n / 10000 + 1
            assert lo - slack <= target <= hi + slack, (pid, q, v)


def test_tag_pagerank_matches_power_iteration(spark):
    links = tag_links(spark, "sf0.001")
    got = dict(tag_graph.tag_pagerank(links).collect())
    sets: dict[str, set[int]] = {}
    for r in links.select("game_key", "tag_id").distinct().collect():
        sets.setdefault(r.game_key, set()).add(r.tag_id)
    tags = sorted({t for s in sets.values() for t in s})
    pos = {t: i for i, t in enumerate(tags)}
    n = len(tags)
    w = np.zeros((n, n))
    for s in sets.values():
        for a in s:
            for b in s:
                if a != b:
                    w[pos[a], pos[b]] += 1
    out = w.sum(axis=1)
    d = 0.85
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        flow = np.zeros(n)
        has = out > 0
        flow += (r[has, None] * w[has] / out[has, None]).sum(axis=0)
        r = (1 - d) / n + d * (flow + r[~has].sum() / n)
    assert got.keys() == set(tags)
    for t in tags:
        assert got[t] == pytest.approx(r[pos[t]], rel=1e-6, abs=1e-12)


def test_stream_latest_versions_equals_batch(spark):
    src = data_dir("odd")
    cols = ["game_id", "updated_at", "fetch_id", "position", "name", "released", "rating"]
    batch = sorted(tuple(r) for r in jobs.latest_game_versions(spark, src).select(*cols).collect())
    streamed = sorted(tuple(r) for r in jobs.stream_latest_versions(spark, src).select(*cols).collect())
    assert streamed == batch
    # a second run resumes from the checkpoint and changes nothing
    again = sorted(tuple(r) for r in jobs.stream_latest_versions(spark, src).select(*cols).collect())
    assert again == batch


def test_build_warehouse_row_counts_equal_models(spark):
    src = data_dir("odd")
    built = dict(jobs.build_warehouse(spark, src).collect())
    assert len(built) == 19
    for name, rows in built.items():
        assert getattr(jobs, name)(spark, src).count() == rows, name


def rating_holdout_errors(c, stg_games):
    model, feats = learning.rating_model(stg_games, c.genres, c.platforms, c.tags, holdout=True)
    rated = feats.where(F.col("rating") > 0).withColumn("label", F.col("rating").cast("double"))
    train_mean = rated.where(~learning.in_holdout()).agg(F.avg("label")).first()[0]
    test = model.transform(rated.where(learning.in_holdout()))
    return test.agg(F.avg((F.col("prediction") - F.col("label")) ** 2).alias("model"),
                    F.avg((F.lit(train_mean) - F.col("label")) ** 2).alias("mean")).first()


def genre_holdout_hits(c, stg_games):
    model, feats, links = learning.genre_model(stg_games, c.genres, c.platforms, c.tags, holdout=True)
    held = feats.join(links.select("game_key").distinct(), "game_key").where(learning.in_holdout())
    ranked = learning.ranked_genres(model, held, 1)
    truth = feats.select("game_id", "game_key").join(links, "game_key")
    hits = ranked.join(truth, ["game_id", "genre_id"]).select("game_id").distinct().count()
    top = (links.join(feats.where(~learning.in_holdout()).select("game_key"), "game_key")
           .groupBy("genre_id").count().orderBy(F.desc("count"), "genre_id").first().genre_id)
    base = (truth.where(F.col("genre_id") == top).join(held.select("game_id"), "game_id")
            .select("game_id").distinct().count())
    return hits, base, held.count()


def games_with_tag(c, tag_id):
    return (analyses.game_links(c.stg_games, TAG, c.tags, ["game_id"]).where(F.col("tag_id") == tag_id)
            .select("game_id").distinct().withColumn("marked", F.lit(True)))


def test_models_are_no_worse_than_baselines_on_holdout(spark):
    # the catalogue's links carry little signal about ratings or genres; the
    # validation-chosen models must then do about as well as the baselines, not worse
    c = Catalogue(spark, data_dir("sf0.01"))
    err = rating_holdout_errors(c, c.stg_games)
    assert err.model <= 1.05 * err.mean
    hits, base, n = genre_holdout_hits(c, c.stg_games)
    assert n > 0 and hits >= 0.9 * base


def test_models_learn_a_planted_signal(spark):
    # made-up targets for the test: rating and genre follow one tag
    c = Catalogue(spark, data_dir("sf0.01"))
    marked = games_with_tag(c, 25916)
    g1, g2 = [r.genre_id for r in c.genres.orderBy("genre_id").limit(2).collect()]
    planted = (c.stg_games.join(marked, "game_id", "left")
               .withColumn("rating", F.when(F.col("marked"), F.lit(4.5)).otherwise(F.lit(2.0)).cast("decimal(3,2)"))
               .withColumn("genres", F.when(F.col("marked"), F.lit(f'[{{"id": {g1}}}]'))
                           .otherwise(F.lit(f'[{{"id": {g2}}}]')))
               .drop("marked"))
    err = rating_holdout_errors(c, planted)
    assert err.model < 0.2 * err.mean
    hits, base, n = genre_holdout_hits(c, planted)
    assert hits >= 0.95 * n and hits > base


def test_tag_pagerank_raises_while_ranks_still_move(spark):
    links = spark.createDataFrame([("a", 1), ("a", 2), ("b", 2), ("b", 3), ("b", 4)], "game_key string, tag_id long")
    with pytest.raises(RuntimeError):
        tag_graph.tag_pagerank(links, max_iterations=5)


def test_scheduled_load_of_one_day_changes_only_its_games(spark):
    c = Catalogue(spark, data_dir("odd"))
    pages = c.table("game_pages")
    day = pages.groupBy("day").count().orderBy(F.desc("count"), "day").first().day
    landed = landing.page_records(pages.where(F.col("day") == day)).select("game_id")
    loaded = jobs.ingest_games_narrow(spark, data_dir("odd"), str(day))
    same = ["game_id", "name", "rating", "updated_at"]
    others = lambda games: sorted(map(str, games.join(landed, "game_id", "left_anti").select(same).collect()))
    assert others(loaded) == others(c.raw_games)


def test_daily_load_stores_and_logs_missing_fields(spark, caplog):
    expected = jobs.missing_fields_report(spark, data_dir("odd")).count()
    jobs.ingest_games_daily(spark, data_dir("odd"))
    stored = Warehouse.for_source(spark, data_dir("odd")).read("landing", "missing_game_fields")
    assert stored.count() == expected
    assert bool(expected) == any("missing_game_fields" in r.message for r in caplog.records)
