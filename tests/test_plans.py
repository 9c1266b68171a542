"""Plan checks: no row-at-a-time Python UDF and no Cartesian or nested-loop join in the
warehouse models and the report-style queries."""

from __future__ import annotations

import pytest

from playmart import jobs
from playmart.catalogue import Catalogue
from playmart.functions.keys import short_key, surrogate_key
from playmart.operators.ranking import rank_desc
from playmart.plans import analyses, marts

from .conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

LAZY_QUERIES = [
    "top_tags_by_genre", "ratings_by_decade", "platform_game_counts", "store_game_counts", "genre_platform_matrix",
    "genre_decade_mix", "platform_rating_summary", "top_rated_games_per_genre", "releases_by_month",
    "esrb_distribution", "metacritic_rating_correlation", "page_records", "run_page_scan", "run_page_scan_skip_empty",
    "missing_fields_report", "flatten_game_records", "latest_game_versions", "new_records_since_watermark",
    "page_fetch_quality", "late_runs", "game_version_history", "landing_feed_reconciliation", "new_games_per_day",
    "orphan_links", "lookup_count_drift", "tag_name_conflicts", "tag_cooccurrence", "approx_distinct_games_per_tag",
    "approx_rating_quantiles_by_platform", "approx_top_tags",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_clean(df, name):
    plan = plan_text(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_report_queries_have_clean_plans(spark, name):
    assert_clean(getattr(jobs, name)(spark, data_dir("odd")), name)


def test_warehouse_models_have_clean_plans(spark):
    c = Catalogue(spark, data_dir("odd"))
    dims = c.dims()
    bridges = c.bridges()
    games = marts.dim_games(c.stg_games)
    fact = marts.fact_games(c.stg_games)
    models = {"stg_games": c.stg_games, "dim_games": games, "fact_games": fact,
              **{f"dim_{k}": v for k, v in dims.items()}, **{f"bridge_{k}": v for k, v in bridges.items()},
              "report_games": marts.report_games(fact, games, bridges, dims)}
    for name, df in models.items():
        assert_clean(df, name)


def test_report_reads_the_games_twice_at_most(spark):
    c = Catalogue(spark, data_dir("odd"))
    plan = plan_text(marts.report_from_staging(c.stg_games, c.dims()))
    assert 1 <= plan.count("raw_games.parquet") <= 2


def test_links_move_to_their_game_as_ids(spark):
    c = Catalogue(spark, data_dir("odd"))
    games, fact = marts.dim_games(c.stg_games), marts.fact_games(c.stg_games)
    for report in (marts.report_games(fact, games, c.bridges(), c.dims()), marts.report_from_staging(c.stg_games, c.dims())):
        _, names_join_and_below = plan_text(report).split("HashJoin [kind#", 1)
        assert "Exchange hashpartitioning(game_key#" in names_join_and_below


def test_keys_move_as_bytes(spark):
    keys = spark.range(3).select(surrogate_key("id").alias("game_key"))
    others = spark.createDataFrame([("k",), ("K",), ("A" * 32,), ("a" * 32,), (None,)], "game_key string")
    short = [r[0] for r in keys.union(others).select(short_key("game_key")).collect()]
    assert len(set(short)) == 8 and [len(k) for k in short[:3]] == [16] * 3 and short[-1] is None
    links = keys.selectExpr("game_key", "1 genre_id")
    fact = keys.selectExpr("game_key", "1.5 rating", "null metacritic")
    games = keys.selectExpr("game_key", "1 game_id", "'A' game_name", "null released")
    assert {len(r.game_key) for r in analyses.star_links(links, fact, games).collect()} == {16}


def test_ranked_rows_stay_where_they_are(spark):
    rows = spark.range(100).selectExpr("id", "id % 2 g", "id % 7 v")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranked = rank_desc(rows, ["g"], "v", "rank")
        assert "SortMergeJoin" not in plan_text(ranked)
        assert ranked.where("v = 6").agg({"rank": "max"}).first()[0] == 1 and ranked.count() == 100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
