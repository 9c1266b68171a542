"""Builds the nineteen warehouse models layer by layer into a :class:`Warehouse`.

Order: five staging models from the raw tables; five dimensions from staging;
the fact and four bridges; then the report and three analyses from the stored
marts.  Each layer reads the tables the previous layer wrote, so a failed
build resumes from stored layers and no plan spans the whole warehouse.
Full models are rebuilt each run; the two incremental staging models are
updated by key when they already exist.  Models of one layer are independent,
so their jobs are submitted together from a small thread pool and share the
cluster, as a model runner with several threads would.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from playmart.operators.links import GENRE, PLATFORM, STORE, TAG
from playmart.plans import analyses, marts, staging
from playmart.sources.tables import Warehouse

MODEL_ORDER = [
    "stg_games", "stg_tags", "stg_genres", "stg_platforms", "stg_stores",
    "dim_games", "dim_genres", "dim_platforms", "dim_stores", "dim_tags",
    "fact_games", "bridge_games_genres", "bridge_games_platforms", "bridge_games_stores", "bridge_games_tags",
    "report_games", "analysis_games_by_genre", "analysis_games_tags_popularity", "analysis_top_games_by_platform",
]


def update_stg_games(raw_games: DataFrame, wh: Warehouse, full_refresh: bool = False) -> DataFrame:
    """Runs the incremental staging-games model against the stored table.

    Reads the stored table's high-water mark, deletes and inserts the newer raw
    rows by ``game_id`` and rewrites the table; builds it in full when it is
    absent or on ``full_refresh``.
    """
    existing = None if full_refresh else wh.read("staging", "stg_games")
    if existing is None:
        return wh.write(staging.stg_games(raw_games), "staging", "stg_games")
    return wh.write(staging.stg_games_incremental(existing, raw_games), "staging", "stg_games")


def update_stg_tags(raw_tags: DataFrame, wh: Warehouse, full_refresh: bool = False) -> DataFrame:
    """Runs the incremental staging-tags model: replace by ``tag_id``, keep tags gone from the source."""
    existing = None if full_refresh else wh.read("staging", "stg_tags")
    if existing is None:
        return wh.write(staging.stg_tags(raw_tags), "staging", "stg_tags")
    return wh.write(staging.stg_tags_incremental(existing, raw_tags), "staging", "stg_tags")


def write_layer(wh: Warehouse, layer: str, models: dict, threads: int = 8) -> dict[str, DataFrame]:
    """Writes independent models concurrently; ``models`` maps a name to a DataFrame or a callable."""
    def run(item):
        name, model = item
        df = model() if callable(model) else model
        return name, df if callable(model) else wh.write(df, layer, name)
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return dict(pool.map(run, models.items()))


def build_staging(raw: dict[str, DataFrame], wh: Warehouse, full_refresh: bool = False) -> dict[str, DataFrame]:
    return write_layer(wh, "staging", {
        "stg_games": lambda: update_stg_games(raw["raw_games"], wh, full_refresh),
        "stg_tags": lambda: update_stg_tags(raw["raw_tags"], wh, full_refresh),
        "stg_genres": staging.stg_genres(raw["raw_genres"]),
        "stg_platforms": staging.stg_platforms(raw["raw_platforms"]),
        "stg_stores": staging.stg_stores(raw["raw_stores"]),
    })


def build_marts(stg: dict[str, DataFrame], wh: Warehouse) -> dict[str, DataFrame]:
    m = write_layer(wh, "marts", {
        "dim_games": marts.dim_games(stg["stg_games"]),
        "dim_genres": marts.dim_genres(stg["stg_genres"]),
        "dim_platforms": marts.dim_platforms(stg["stg_platforms"]),
        "dim_stores": marts.dim_stores(stg["stg_stores"]),
        "dim_tags": marts.dim_tags(stg["stg_tags"]),
    })
    m.update(write_layer(wh, "marts", {
        "fact_games": marts.fact_games(stg["stg_games"]),
        "bridge_games_genres": marts.bridge(stg["stg_games"], m["dim_genres"], GENRE),
        "bridge_games_platforms": marts.bridge(stg["stg_games"], m["dim_platforms"], PLATFORM),
        "bridge_games_stores": marts.bridge(stg["stg_games"], m["dim_stores"], STORE),
        "bridge_games_tags": marts.bridge(stg["stg_games"], m["dim_tags"], TAG),
    }))
    bridges = {"genre": m["bridge_games_genres"], "platform": m["bridge_games_platforms"],
               "store": m["bridge_games_stores"], "tag": m["bridge_games_tags"]}
    dims = {"genre": m["dim_genres"], "platform": m["dim_platforms"], "store": m["dim_stores"], "tag": m["dim_tags"]}
    links = {k: analyses.star_links(b, m["fact_games"], m["dim_games"]) for k, b in bridges.items()}
    m.update(write_layer(wh, "marts", {
        "report_games": marts.report_games(m["fact_games"], m["dim_games"], bridges, dims),
        "analysis_games_by_genre": analyses.analysis_games_by_genre(links["genre"], dims["genre"]),
        "analysis_games_tags_popularity": analyses.analysis_games_tags_popularity(bridges["tag"], dims["tag"]),
        "analysis_top_games_by_platform": analyses.analysis_top_games_by_platform(links["platform"], dims["platform"]),
    }))
    return m


def model_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per model with its stored row count."""
    counts = [tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
              for name in MODEL_ORDER]
    return reduce(DataFrame.unionByName, counts).select("model", F.col("row_count").cast(T.LongType()))


def build_warehouse(spark: SparkSession, raw: dict[str, DataFrame], wh: Warehouse, full_refresh: bool = False) -> DataFrame:
    """Builds every model and returns one row per model with its stored row count."""
    tables = build_staging(raw, wh, full_refresh)
    tables.update(build_marts(tables, wh))
    return model_counts(tables)


def refresh_warehouse(spark: SparkSession, wh: Warehouse, first: dict[str, DataFrame], landed: dict[str, DataFrame], loads: int) -> DataFrame:
    """Brings all models up to date with the landing tables and returns model, rows_before and rows_after.

    ``landed`` holds the landing tables by the name of the raw table that each is copied to, and
    ``loads`` says how many runs have been loaded into them.  A warehouse without models is first built
    from the tables in ``first``.  When no run was loaded since the last refresh, nothing is written
    and the report of that refresh is returned again.
    """
    last = wh.read("reports", "refresh")
    if last is None:
        build_warehouse(spark, first, wh, full_refresh=True)
    elif last.first()["loads"] == loads:
        return last.drop("loads")
    stored = {name: wh.read("staging" if name.startswith("stg_") else "marts", name) for name in MODEL_ORDER}
    before = model_counts(stored).withColumnRenamed("row_count", "rows_before").checkpoint()
    raw = write_layer(wh, "raw", landed)
    after = build_warehouse(spark, raw, wh).withColumnRenamed("row_count", "rows_after")
    return wh.write(before.join(after, "model").withColumn("loads", F.lit(loads)), "reports", "refresh").drop("loads")


def games_missed_by_watermark(landed: DataFrame, staged: DataFrame) -> DataFrame:
    """Landed games that the staging table lacks or holds with another update time, so that they can be reloaded.

    The incremental staging run takes only rows newer than all it has, so it passes over games that land
    late or carry no update time.
    """
    old = staged.select("game_id", F.struct("updated_at").alias("staged"))
    found = landed.select("game_id", F.col("updated_at").alias("landing_updated")).join(old, "game_id", "left")
    missing = F.col("staged").isNull()
    return found.where(missing | ~F.col("landing_updated").eqNullSafe(F.col("staged.updated_at"))).select(
        "game_id", F.when(missing, "missing").otherwise("differs").alias("problem"), "landing_updated",
        F.col("staged.updated_at").alias("staged_updated"))
