"""Queries over the landed game pages: records, scans, versions and data quality.

All of them start from the landing log, de-duplicate landings by ``fetch_id``,
parse each body once with the envelope schema and unnest ``results`` with
``posexplode``; they never pass pages or records through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from playmart.operators.records import (DECIMAL_FIELDS, flatten_game_record, parse_game_records, strict_date,
                                        strict_long, strict_timestamp, json_number, field_failures, record_keys)
from playmart.operators.ranking import top_ranked
from playmart.schemas import EXPECTED_GAME_FIELDS
from playmart.sources.pages import (distinct_landings, parse_envelopes, run_summary, scan_runs,
                                    unnest_records, usable_pages)

PAGE_KEYS = ["fetch_id", "run_id", "day", "page", "fetched_at"]


def page_records(game_pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per record of every usable page (status 200, JSON object with results).

    ``game_id`` is the record's id when it is an integer number; ``updated`` is
    its update time when it is a ``YYYY-MM-DDTHH:MM:SS`` text.  Repeats stay.
    """
    recs = unnest_records(usable_pages(game_pages, dedupe), PAGE_KEYS)
    recs = parse_game_records(recs)
    return recs.select(*PAGE_KEYS, "position", F.col("rid").alias("game_id"),
                       strict_timestamp(F.col("r.updated")).alias("updated"), "record", "r")


def page_records_view(game_pages: DataFrame) -> DataFrame:
    return page_records(game_pages).select("fetch_id", "run_id", "day", "page", "position", "game_id", "updated", "record")


def scanned_pages(game_pages: DataFrame, cap: int | None = 20, empty_ends: bool = True) -> DataFrame:
    return scan_runs(parse_envelopes(distinct_landings(game_pages)), ["run_id"], cap=cap, empty_ends=empty_ends)


def run_page_scan(game_pages: DataFrame, cap: int = 20) -> DataFrame:
    """Per run: pages read, records read and why the scan ended (stop rules, page cap)."""
    s = run_summary(scanned_pages(game_pages, cap=cap), extra=[F.min("day").alias("day")])
    return s.select("run_id", "day", "pages_read", "records", "outcome")


def run_page_scan_skip_empty(game_pages: DataFrame, cap: int = 5) -> DataFrame:
    """Per run under the daily job's rules: empty pages are counted and skipped, at most ``cap`` pages."""
    pages = scanned_pages(game_pages, cap=cap, empty_ends=False)
    s = run_summary(pages, extra=[
        F.min("day").alias("day"),
        F.count(F.when(F.col("is_read") & (F.col("n_results") == 0), 1)).cast(T.IntegerType()).alias("empty_pages")])
    return s.select("run_id", "day", "pages_read", "empty_pages", "records", "outcome")


def read_records(pages: DataFrame) -> DataFrame:
    """Records of the pages a scan read (``is_read``), with page metadata and ``outcome``."""
    read = pages.where(F.col("is_read") & F.col("results").isNotNull())
    return unnest_records(read, [*PAGE_KEYS, "outcome"])


def missing_fields_report(game_pages: DataFrame, cap: int = 20) -> DataFrame:
    """Expected game fields that no record of a run's read pages carries (a warning, not a failure).

    Only runs that ended normally ('end', 'empty', 'cap') with at least one record.
    """
    recs = read_records(scanned_pages(game_pages, cap=cap)).where(F.col("outcome").isin("end", "empty", "cap"))
    present = recs.select("run_id", "day", F.explode(record_keys("record")).alias("field")).distinct()
    runs = recs.select("run_id", "day").distinct()
    expected = runs.select("run_id", "day", F.explode(F.array(*[F.lit(f) for f in EXPECTED_GAME_FIELDS])).alias("field"))
    return expected.join(present, on=["run_id", "day", "field"], how="left_anti")


def flatten_game_records(game_pages: DataFrame) -> DataFrame:
    """Flat view of every landed record: nested objects as prefixed columns, arrays as JSON text."""
    recs = page_records(game_pages)
    return recs.select("fetch_id", "position", *flatten_game_record(F.col("r")))




def latest_game_versions(game_pages: DataFrame) -> DataFrame:
    """Newest landed version of every game: greatest update time (NULL lowest), then latest fetch."""
    recs = page_records(game_pages).where(F.col("game_id").isNotNull())
    order = F.struct(F.col("updated").isNotNull(), "updated", "fetched_at", "fetch_id", "position")
    best = recs.groupBy("game_id").agg(F.max_by(F.struct("updated", "fetch_id", "position", "r"), order).alias("v"))
    return best.select(
        "game_id", F.col("v.updated").alias("updated_at"), F.col("v.fetch_id").alias("fetch_id"),
        F.col("v.position").alias("position"), F.col("v.r.name").alias("name"),
        strict_date(F.col("v.r.released")).alias("released"),
        json_number(F.col("v.r.rating")).cast(T.DoubleType()).alias("rating"))


def new_records_since_watermark(game_pages: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Landed records strictly newer than the games table's latest update time.

    With no update time in the table every record qualifies, NULL ones included.
    """
    mark = raw_games.agg(F.max("updated_at")).scalar()
    recs = page_records(game_pages)
    return recs.where(mark.isNull() | (F.col("updated") > mark)).select("fetch_id", "position", "game_id", "updated")


def page_fetch_quality(game_pages: DataFrame) -> DataFrame:
    """Daily health of the landing log: landings, repeats, error/malformed/empty pages, records."""
    landed = game_pages.groupBy("day").agg(F.count(F.lit(1)).alias("landed_rows"))
    pages = parse_envelopes(distinct_landings(game_pages))
    ok200 = F.col("status") == 200
    per_day = pages.groupBy("day").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(~ok200, 1)).alias("error_pages"),
        F.count(F.when(ok200 & ~F.col("is_object"), 1)).alias("malformed_pages"),
        F.count(F.when(F.col("is_object") & F.col("results").isNull(), 1)).alias("no_results_pages"),
        F.count(F.when(F.col("is_object") & (F.size("results") == 0), 1)).alias("empty_pages"),
        F.coalesce(F.sum(F.when(F.col("is_object"), F.col("n_results"))), F.lit(0)).alias("records"))
    return landed.join(per_day, "day").select(
        "day", "landed_rows", "fetches", (F.col("landed_rows") - F.col("fetches")).alias("repeated_landings"),
        "error_pages", "malformed_pages", "no_results_pages", "empty_pages", F.col("records").cast(T.LongType()))


def checked_records(game_pages: DataFrame) -> DataFrame:
    """Every landed record with ``fails``: the names of its fields that the landing table can't hold.

    ``id`` fails when absent, null or not an integer.
    """
    recs = page_records(game_pages)
    # A number sent as a string reads like a number, so the JSON kind decides.
    quoted = lambda name: F.to_json(F.try_variant_get(F.try_parse_json("record"), f"$.{name}", "variant")).startswith('"')
    fails = F.concat(F.when(F.col("game_id").isNull(), F.array(F.lit("id"))).otherwise(F.array().cast("array<string>")),
                     field_failures(F.col("r")), F.filter(F.array(*[F.when(quoted(n), F.lit(n)) for n in DECIMAL_FIELDS]), lambda n: n.isNotNull()))
    return recs.select("fetch_id", "position", "game_id", "record", F.array_distinct(fails).alias("fails"))


def quarantine_bad_records(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits :func:`checked_records` into those that load and the fields that cannot.

    Returns ``(passed, quarantined)``: passed records have no failing field;
    quarantined holds one row per failing (fetch_id, position, field) with the
    field's JSON text.
    """
    passed = checked.where(F.size("fails") == 0).drop("fails")
    bad = checked.where(F.size("fails") > 0).select("fetch_id", "position", "game_id", "record", F.explode("fails").alias("field"))
    # The failing value's own JSON text (quotes kept); NULL when the field is absent.
    doc = F.try_parse_json("record")
    value = F.lit(None).cast(T.StringType())
    for name in ("id", "released", "updated", "rating", "rating_top", "metacritic", "playtime"):
        value = F.when(F.col("field") == name, F.to_json(F.try_variant_get(doc, f"$.{name}", "variant"))).otherwise(value)
    return passed, bad.select("fetch_id", "position", "field", "game_id", value.alias("value"))


def late_runs(game_pages: DataFrame, min_days: int = 7) -> DataFrame:
    """Runs first fetched ``min_days`` or more after the release day they requested."""
    runs = game_pages.groupBy("run_id").agg(F.min("day").alias("day"), F.min("fetched_at").alias("first_fetched_at"))
    runs = runs.withColumn("lateness_days", F.datediff(F.to_date("first_fetched_at"), F.col("day")).cast(T.IntegerType()))
    return runs.where(F.col("lateness_days") >= min_days).select("run_id", "day", "first_fetched_at", "lateness_days")


def game_version_history(game_pages: DataFrame) -> DataFrame:
    """Type-2 history: one row per (game, distinct update time) with its validity interval.

    Per (game, update time) the record fetched last is kept; ``valid_to`` is
    the game's next greater update time.  The window is per game, whose
    versions are few, so no partition grows with the catalogue.
    """
    recs = page_records(game_pages).where(F.col("game_id").isNotNull() & F.col("updated").isNotNull())
    order = F.struct(F.col("fetched_at"), F.col("fetch_id"), F.col("position"))
    kept = recs.groupBy("game_id", "updated").agg(F.max_by(F.col("r"), order).alias("r"))
    w = Window.partitionBy("game_id").orderBy("updated")
    return kept.select(
        "game_id", F.col("updated").alias("valid_from"), F.lead("updated").over(w).alias("valid_to"),
        F.col("r.name").alias("name"), json_number(F.col("r.rating")).cast(T.DoubleType()).alias("rating"),
    ).select("game_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "name", "rating")


def trending_games(game_pages: DataFrame, top: int = 10) -> DataFrame:
    """The games that most players added to their libraries in each month, with ties at the boundary kept.

    A month's gain is the count in its latest version of the game minus that of the game's latest
    version in an earlier month; versions without an integer count are passed over.
    """
    recs = page_records(game_pages).where(F.col("game_id").isNotNull() & F.col("updated").isNotNull())
    order = F.struct("fetched_at", "fetch_id", "position")
    version = F.struct(strict_long("record", "added").alias("added"), F.col("r.name").alias("name"))
    kept = recs.groupBy("game_id", "updated").agg(F.max_by(version, order).alias("v")).where("v.added is not null")
    month = F.trunc("updated", "month").alias("month")
    monthly = kept.groupBy("game_id", month).agg(F.max_by("v", "updated").alias("v"))
    before = F.lag("v.added").over(Window.partitionBy("game_id").orderBy("month"))
    gains = monthly.withColumn("gain", F.col("v.added") - before).where("gain > 0")
    return top_ranked(gains, ["month"], "gain", "month_rank", top).select("month", "game_id", "v.name", "v.added", "gain", "month_rank")


def landing_feed_reconciliation(raw_games: DataFrame, game_pages: DataFrame) -> DataFrame:
    """Classifies every game id of the landing table or the feed by which side is newer."""
    feed = latest_game_versions(game_pages).select("game_id", F.col("updated_at").alias("feed_updated"), F.lit(True).alias("_in_feed"))
    land = raw_games.select("game_id", F.col("updated_at").alias("landing_updated"), F.lit(True).alias("_in_landing"))
    j = land.join(feed, "game_id", "full_outer")
    status = (F.when(F.col("_in_feed").isNull(), "only_landing")
              .when(F.col("_in_landing").isNull(), "only_feed")
              .when(F.col("feed_updated").isNull() | F.col("landing_updated").isNull(), "unknown")
              .when(F.col("feed_updated") > F.col("landing_updated"), "feed_newer")
              .when(F.col("feed_updated") < F.col("landing_updated"), "landing_newer")
              .otherwise("same"))
    return j.select("game_id", "landing_updated", "feed_updated", status.alias("status"))


def first_sightings(game_pages: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Earliest fetch time of each landed game that the games table does not hold."""
    recs = page_records(game_pages).where(F.col("game_id").isNotNull()).select("game_id", "fetched_at")
    new = recs.join(raw_games.select("game_id"), "game_id", "left_anti")
    return new.groupBy("game_id").agg(F.min("fetched_at").alias("first_seen"))


def new_games_per_day(game_pages: DataFrame, raw_games: DataFrame) -> DataFrame:
    """Games first seen in the landed pages per calendar day, among those the table lacks."""
    firsts = first_sightings(game_pages, raw_games)
    return firsts.groupBy(F.to_date("first_seen").alias("first_seen_date")).agg(F.count(F.lit(1)).alias("new_games"))


def release_date_changes(game_pages: DataFrame) -> DataFrame:
    """Every change of a game's release date from one landed version to the next, in days.

    Versions are those of :func:`game_version_history`.  A date that is set or withdrawn is a change
    of unknown length.
    """
    recs = page_records(game_pages).where(F.col("game_id").isNotNull() & F.col("updated").isNotNull())
    order = F.struct("fetched_at", "fetch_id", "position")
    kept = recs.groupBy("game_id", "updated").agg(strict_date(F.max_by(F.col("r.released"), order)).alias("new_released"))
    versions = Window.partitionBy("game_id").orderBy("updated")
    moved = kept.withColumns({"old_released": F.lag("new_released").over(versions), "_number": F.row_number().over(versions)})
    return moved.where((F.col("_number") > 1) & ~F.col("old_released").eqNullSafe(F.col("new_released"))).select(
        "game_id", F.col("updated").alias("changed_at"), "old_released", "new_released",
        F.datediff("new_released", "old_released").alias("shift_days"))
