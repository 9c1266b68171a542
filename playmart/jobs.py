"""Runnable jobs: each takes a session and the folder of raw tables, returns a DataFrame.

Model jobs write their table into the warehouse of that folder (see
:func:`playmart.session.warehouse_root`) and return the stored table, as a
warehouse build would; report-style jobs return their result lazily.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from playmart.catalogue import Catalogue
from playmart.operators.links import GENRE, PLATFORM, TAG
from playmart.plans import (analyses, checks, history, ingest, integrity, landing, learning, loading, marts, similarity, sketches,
                            staging, tag_graph, warehouse)
from playmart.sources import paged_api
from playmart.sources.tables import Warehouse, table_path
from playmart.streaming import pages_stream
from playmart.streaming.pages_stream import PageStream

log = logging.getLogger(__name__)


def _store(spark: SparkSession, source_dir: str, layer: str, name: str, df: DataFrame) -> DataFrame:
    return Warehouse.for_source(spark, source_dir).write(df, layer, name)


# ---- staging ----------------------------------------------------------------------

def stg_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir, "staging", "stg_games", Catalogue(spark, source_dir).stg_games)


def stg_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return _store(spark, source_dir, "staging", "stg_tags", staging.stg_tags(c.table("raw_tags")))


def stg_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return _store(spark, source_dir, "staging", "stg_genres", staging.stg_genres(c.table("raw_genres")))


def stg_platforms(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return _store(spark, source_dir, "staging", "stg_platforms", staging.stg_platforms(c.table("raw_platforms")))


def stg_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return _store(spark, source_dir, "staging", "stg_stores", staging.stg_stores(c.table("raw_stores")))


# ---- marts ------------------------------------------------------------------------

def dim_games(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return _store(spark, source_dir, "marts", "dim_games", marts.dim_games(c.stg_games))


def dim_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir, "marts", "dim_genres", Catalogue(spark, source_dir).genres)


def dim_platforms(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir, "marts", "dim_platforms", Catalogue(spark, source_dir).platforms)


def dim_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir, "marts", "dim_stores", Catalogue(spark, source_dir).stores)


def dim_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir, "marts", "dim_tags", Catalogue(spark, source_dir).tags)


def fact_games(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return _store(spark, source_dir, "marts", "fact_games", marts.fact_games(c.stg_games))


def bridge_games_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return _store(spark, source_dir, "marts", "bridge_games_genres", c.bridges()["genre"])


def bridge_games_platforms(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return _store(spark, source_dir, "marts", "bridge_games_platforms", c.bridges()["platform"])


def bridge_games_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return _store(spark, source_dir, "marts", "bridge_games_stores", c.bridges()["store"])


def bridge_games_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return _store(spark, source_dir, "marts", "bridge_games_tags", c.bridges()["tag"])


def report_games(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return _store(spark, source_dir, "marts", "report_games", marts.report_from_staging(c.stg_games, c.dims()))


def analysis_games_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    df = analyses.analysis_games_by_genre(analyses.game_links(c.stg_games, GENRE, c.genres), c.genres)
    return _store(spark, source_dir, "marts", "analysis_games_by_genre", df)


def analysis_games_tags_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    df = analyses.analysis_games_tags_popularity(analyses.game_links(c.stg_games, TAG, c.tags, ["game_key"]), c.tags)
    return _store(spark, source_dir, "marts", "analysis_games_tags_popularity", df)


def analysis_top_games_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    df = analyses.analysis_top_games_by_platform(analyses.game_links(c.stg_games, PLATFORM, c.platforms), c.platforms)
    return _store(spark, source_dir, "marts", "analysis_top_games_by_platform", df)


# ---- catalogue analyses (returned, not stored) -------------------------------------

def top_tags_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return analyses.top_tags_by_genre(c.stg_games, c.genres, c.tags)


def ratings_by_decade(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.ratings_by_decade(Catalogue(spark, source_dir).stg_games)


def platform_game_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return analyses.platform_game_counts(c.stg_games, c.platforms)


def store_game_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return analyses.store_game_counts(c.stg_games, c.stores)


def genre_platform_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return analyses.genre_platform_matrix(c.stg_games, c.genres, c.platforms)


def genre_decade_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return analyses.genre_decade_mix(c.stg_games, c.genres)


def platform_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return analyses.platform_rating_summary(c.stg_games, c.platforms)


def top_rated_games_per_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return analyses.top_rated_games_per_genre(c.stg_games, c.genres)


def rating_mix_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return analyses.rating_mix_by_genre(c.stg_games, c.genres)


def releases_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.releases_by_month(Catalogue(spark, source_dir).raw_games)


def esrb_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.esrb_distribution(Catalogue(spark, source_dir).raw_games)


def metacritic_rating_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return analyses.metacritic_rating_correlation(c.stg_games, c.genres)


def genre_tag_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return analyses.genre_tag_lift(c.stg_games, c.genres, c.tags)


def platform_release_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return analyses.platform_release_timeline(c.stg_games, c.platforms)


# ---- landed pages -------------------------------------------------------------------

def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return Catalogue(spark, source_dir).table("game_pages")


def page_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.page_records_view(_pages(spark, source_dir))


def run_page_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.run_page_scan(_pages(spark, source_dir))


def run_page_scan_skip_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.run_page_scan_skip_empty(_pages(spark, source_dir))


def missing_fields_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.missing_fields_report(_pages(spark, source_dir))


def flatten_game_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.flatten_game_records(_pages(spark, source_dir))


def latest_game_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.latest_game_versions(_pages(spark, source_dir))


def new_records_since_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return landing.new_records_since_watermark(c.table("game_pages"), c.raw_games)


def page_fetch_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.page_fetch_quality(_pages(spark, source_dir))


def quarantine_bad_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the records that load and, in the quarantine table, the fields that can't; returns the latter."""
    checked = _store(spark, source_dir, "landing", "checked_game_records", landing.checked_records(_pages(spark, source_dir)))
    passed, bad = landing.quarantine_bad_records(checked)
    _store(spark, source_dir, "landing", "valid_game_records", passed)
    return _store(spark, source_dir, "landing", "quarantine_game_records", bad)


def late_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.late_runs(_pages(spark, source_dir))


def game_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark, source_dir, "marts", "game_version_history", landing.game_version_history(_pages(spark, source_dir)))


def trending_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.trending_games(_pages(spark, source_dir))


def landing_feed_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return landing.landing_feed_reconciliation(c.raw_games, c.table("game_pages"))


def new_games_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return landing.new_games_per_day(c.table("game_pages"), c.raw_games)


def release_date_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.release_date_changes(_pages(spark, source_dir))


def days_to_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.days_to_backfill(_pages(spark, source_dir))


def games_gone_from_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.games_gone_from_source(_pages(spark, source_dir))


def lookup_drift_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.lookup_drift_over_time(Catalogue(spark, source_dir).table("lookup_snapshots"))


def lookup_catalogue_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.lookup_catalogue_changes(Catalogue(spark, source_dir).table("lookup_snapshots"))


# ---- landing tables ---------------------------------------------------------------------

def _land(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    return _store(spark, source_dir, "landing", name, df)


def ingest_games_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads every landed run into the games landing table (seeded from the raw snapshot).

    Expected fields that a run's records lack are stored beside it and logged; they don't stop the load.
    """
    c = Catalogue(spark, source_dir)
    missing = _land(spark, source_dir, "missing_game_fields", landing.missing_fields_report(c.table("game_pages"))).count()
    if missing:
        log.warning("%d expected fields are missing from all records of a run; see the table missing_game_fields", missing)
    return _land(spark, source_dir, "games", ingest.ingest_games(c.table("game_pages"), c.raw_games))


def ingest_games_narrow(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """The scheduled job for the release day ``day``, or for every landed day, into its own copy of the landing table."""
    c = Catalogue(spark, source_dir)
    pages = c.table("game_pages") if day is None else ingest.pages_for_days(c.table("game_pages"), day, day)
    return _land(spark, source_dir, "games_scheduled", ingest.ingest_games_narrow(pages, c.raw_games))


def backfill_days(spark: SparkSession, source_dir: str, start: str = "2024-01-01", end: str = "2024-03-31") -> DataFrame:
    c = Catalogue(spark, source_dir)
    return _land(spark, source_dir, "games_backfill",
                 ingest.backfill_days(c.table("game_pages"), c.raw_games, start, end))


def _ingest_lookup(spark: SparkSession, source_dir: str, endpoint: str, cap: int | None = None) -> DataFrame:
    c = Catalogue(spark, source_dir)
    merged = ingest.ingest_lookup(c.table("lookup_pages"), c.table(f"raw_{endpoint}"), endpoint, cap)
    return _land(spark, source_dir, endpoint, merged)


def ingest_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest_lookup(spark, source_dir, "genres")


def ingest_platforms(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest_lookup(spark, source_dir, "platforms")


def ingest_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingest_lookup(spark, source_dir, "stores")


def ingest_tags(spark: SparkSession, source_dir: str, cap: int = 20) -> DataFrame:
    return _ingest_lookup(spark, source_dir, "tags", cap)


def replicate_landing_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies the games landing table to the raw layer as a full snapshot (replacing the last one)."""
    return _store(spark, source_dir, "raw", "games", Catalogue(spark, source_dir).raw_games)


# ---- lasting tables: the daily cycle ---------------------------------------------------------

def _daily(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse that the daily jobs keep from one run to the next."""
    return Warehouse(spark, Warehouse.for_source(spark, source_dir).path("daily", "tables"))


def load_landing_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads newly landed runs of all endpoints; returns what every run loaded so far has changed."""
    c = Catalogue(spark, source_dir)
    seeds = {of.name: c.table(f"raw_{of.name}") for of in loading.ENDPOINTS}
    return loading.load_landing_tables(_daily(spark, source_dir), c.table("game_pages"), c.table("lookup_pages"), seeds)


def load_games_by_release_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads newly landed runs; returns the months of release that the last load of games rewrote."""
    load_landing_tables(spark, source_dir)
    return loading.loaded_months(_daily(spark, source_dir))


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily cycle: loads newly landed runs, then brings the copied raw tables and all models up to date."""
    wh, c = _daily(spark, source_dir), Catalogue(spark, source_dir)
    load_landing_tables(spark, source_dir)
    names = [f"raw_{of.name}" for of in loading.ENDPOINTS]
    return warehouse.refresh_warehouse(spark, wh, {n: c.table(n) for n in names},
                                       {f"raw_{n}": t for n, t in loading.landing_tables(wh).items()}, loading.loads(wh))


def games_missed_by_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refreshes the warehouse and compares its landed with its staged games."""
    refresh_warehouse(spark, source_dir)
    wh = _daily(spark, source_dir)
    return warehouse.games_missed_by_watermark(loading.landing_tables(wh)["games"], wh.read("staging", "stg_games"))


def extract_catalogue(spark: SparkSession, source_dir: str, cap: int = 20) -> DataFrame:
    """Reads all lists through the paged reader, which here replays the landed pages; warns about failed lists."""
    c, wh = Catalogue(spark, source_dir), Warehouse.for_source(spark, source_dir)
    pages = c.table("game_pages")
    days = sorted(r.day for r in pages.select("day").distinct().collect())
    records, failed = paged_api.extract(wh, paged_api.LandedPages.of(wh, pages, c.table("lookup_pages")), days, cap)
    for row in failed.collect():
        log.warning("%s of %s: %s", row.endpoint, row.day or "all days", row.error)
    return records


# ---- integrity checks -----------------------------------------------------------------

def _lookups(c: Catalogue) -> dict[str, DataFrame]:
    return {"genre": c.table("raw_genres"), "platform": c.table("raw_platforms"),
            "store": c.table("raw_stores"), "tag": c.table("raw_tags")}


def orphan_links(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return integrity.orphan_links(c.raw_games, _lookups(c))


def lookup_count_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return integrity.lookup_count_drift(c.bridges(), _lookups(c))


def duplicate_game_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.duplicate_game_names(Catalogue(spark, source_dir).raw_games)


def tag_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return integrity.tag_name_conflicts(Catalogue(spark, source_dir).table("raw_tags"))


def check_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds dimensions, fact and bridges as candidates, tests them, and stores the rows that fail beside the report."""
    c, wh = Catalogue(spark, source_dir), Warehouse.for_source(spark, source_dir)
    models = {"dim_games": marts.dim_games(c.stg_games), "fact_games": marts.fact_games(c.stg_games)}
    models |= {f"dim_{k}s": d for k, d in c.dims().items()} | {f"bridge_games_{k}s": b for k, b in c.bridges().items()}
    return checks.check_models(warehouse.write_layer(wh, "candidate", models), wh)


def merge_duplicate_games(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the catalogue with duplicates merged, and which game each one was merged into."""
    c, wh = Catalogue(spark, source_dir), Warehouse.for_source(spark, source_dir)
    kept = wh.write(integrity.kept_games(c.raw_games), "marts", "merged_game_ids")
    return wh.write(integrity.merge_duplicate_games(c.raw_games, kept, c.dims()), "marts", "merged_games")


# ---- tag graph and sketches -----------------------------------------------------------

def _tag_links(c: Catalogue) -> DataFrame:
    return analyses.game_links(c.stg_games, TAG, c.tags, ["game_key"])


def tag_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return tag_graph.tag_cooccurrence(_tag_links(Catalogue(spark, source_dir)))


def tag_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    return tag_graph.tag_pagerank(_tag_links(Catalogue(spark, source_dir)))


def similar_games_by_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return similarity.similar_games_by_tags(analyses.game_links(c.stg_games, TAG, c.tags, ["game_id"]))


def approx_distinct_games_per_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_games_per_tag(_tag_links(Catalogue(spark, source_dir)))


def approx_rating_quantiles_by_platform(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return sketches.approx_rating_quantiles_by_platform(
        analyses.game_links(c.stg_games, PLATFORM, c.platforms, ["game_key", "rating"]))


def approx_top_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_top_tags(_tag_links(Catalogue(spark, source_dir)))


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds all nineteen models into the source folder's warehouse; one row per model."""
    c = Catalogue(spark, source_dir)
    raw = {n: c.table(n) for n in ("raw_games", "raw_genres", "raw_platforms", "raw_stores", "raw_tags")}
    return warehouse.build_warehouse(spark, raw, Warehouse.for_source(spark, source_dir))


# ---- continuous jobs ----------------------------------------------------------------------

def _page_stream(spark: SparkSession, source_dir: str, job: str) -> PageStream:
    return PageStream(table_path(source_dir, "game_pages"), Warehouse.for_source(spark, source_dir), job)


def stream_upsert_games(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _page_stream(spark, source_dir, "stream_upsert_games")
    return pages_stream.stream_upsert_games(spark, src, Catalogue(spark, source_dir).raw_games)


def stream_latest_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return pages_stream.stream_latest_versions(spark, _page_stream(spark, source_dir, "stream_latest_versions"))


def stream_new_games(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _page_stream(spark, source_dir, "stream_new_games")
    return pages_stream.stream_new_games(spark, src, Catalogue(spark, source_dir).raw_games)


def stream_page_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return pages_stream.stream_page_quality(spark, _page_stream(spark, source_dir, "stream_page_quality"))


# ---- learned models ------------------------------------------------------------------------

def predict_game_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return learning.predict_game_rating(c.stg_games, c.genres, c.platforms, c.tags)


def predict_genre_from_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    c = Catalogue(spark, source_dir)
    return learning.predict_genre_from_tags(c.stg_games, c.genres, c.platforms, c.tags)
