"""What changes from one look at the source to the next: lookup snapshots and vanished games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from playmart.plans.landing import page_records, scanned_pages

LOOKUP = ["dimension", "lookup_id"]


def snapshot_entries(snapshots: DataFrame) -> DataFrame:
    """One row per lookup in each snapshot: of several entries, the one with the largest entry_id."""
    last = F.max_by(F.struct("name", "games_count"), "entry_id").alias("e")
    return snapshots.groupBy(*LOOKUP, "snapshot_at").agg(last).select(*LOOKUP, "snapshot_at", "e.*")


def lookup_drift_over_time(snapshots: DataFrame) -> DataFrame:
    """Declared game counts of every lookup over its snapshots, and how they moved.

    ``change`` is measured from the last earlier snapshot that gave a count, ``total_change`` from the
    first one that did.  Snapshots without the lookup, or without a count for it, are passed over.
    """
    seen = Window.partitionBy(*LOOKUP).orderBy("snapshot_at")
    count = F.col("games_count").cast("long")
    before = F.last("games_count", ignorenulls=True).over(seen.rowsBetween(Window.unboundedPreceding, -1))
    first = F.first("games_count", ignorenulls=True).over(seen.rowsBetween(Window.unboundedPreceding, 0))
    return snapshot_entries(snapshots).select(
        *LOOKUP, "snapshot_at", "games_count", (count - before).alias("change"), (count - first).alias("total_change"))


def lookup_catalogue_changes(snapshots: DataFrame) -> DataFrame:
    """Which lookups were added, removed, returned or renamed, by comparing each snapshot with those before.

    Every snapshot of a dimension has a number, so a lookup was away between two of its own snapshots
    whose numbers don't follow each other, and is gone if the snapshot after its last one lacks it.  The
    calendar of snapshots is joined to the lookups, never multiplied with them.
    """
    # One row per fetch of a dimension: a short table next to the lookups' own rows.
    calendar = snapshots.select("dimension", "snapshot_at").distinct()
    ordered = Window.partitionBy("dimension").orderBy("snapshot_at")
    calendar = calendar.select("dimension", "snapshot_at", F.row_number().over(ordered).alias("number"),
                               F.lead("snapshot_at").over(ordered).alias("after"))
    seen = Window.partitionBy(*LOOKUP).orderBy("snapshot_at")
    rows = snapshot_entries(snapshots).join(calendar, ["dimension", "snapshot_at"]).select(
        "*", F.lag(F.struct("number", "name")).over(seen).alias("old"), F.lead("number").over(seen).alias("next"))
    here = lambda change, when: F.when(when, F.struct(
        F.col("snapshot_at").alias("at"), F.lit(change).alias("change"), F.col("old.name").alias("old_name"), F.col("name").alias("new_name")))
    gone = F.when(F.col("after").isNotNull() & (F.col("next").isNull() | (F.col("next") > F.col("number") + 1)), F.struct(
        F.col("after").alias("at"), F.lit("removed").alias("change"), F.col("name").alias("old_name"), F.lit(None).cast("string").alias("new_name")))
    known = F.col("old").isNotNull()
    events = F.array_compact(F.array(
        here("added", ~known & (F.col("number") > 1)), here("returned", known & (F.col("old.number") < F.col("number") - 1)),
        here("renamed", known & ~F.col("old.name").eqNullSafe(F.col("name"))), gone))
    return rows.select(*LOOKUP, F.explode(events).alias("e")).select(
        *LOOKUP, F.col("e.at").alias("snapshot_at"), "e.change", "e.old_name", "e.new_name")


def games_gone_from_source(game_pages: DataFrame, cap: int = 20) -> DataFrame:
    """Games that a later, complete read of their day no longer lists.

    A game's last sighting is the last run with a record of it.  Only a run that read its day to the end
    proves that the game is gone; capped and failed runs prove nothing.  A game seen later under another
    day has moved and is judged by that day.
    """
    runs = scanned_pages(game_pages, cap=cap).groupBy("run_id").agg(
        F.min("day").alias("day"), F.min("fetched_at").alias("start"), F.first("outcome").alias("outcome"))
    place = F.struct("start", "run_id")
    # Every run with the next complete one of its day.
    later = Window.partitionBy("day").orderBy(F.desc("start"), F.desc("run_id")).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("gone", F.last(F.when(F.col("outcome") == "end", F.col("start")), ignorenulls=True).over(later))
    seen = page_records(game_pages).where(F.col("game_id").isNotNull()).select("game_id", "run_id").join(runs, "run_id")
    last = seen.groupBy("game_id").agg(F.max_by(F.struct("day", "run_id", "start", "gone"), place).alias("r"))
    return last.where(F.col("r.gone").isNotNull()).select(
        "game_id", "r.day", F.col("r.run_id").alias("last_run_id"), F.col("r.start").alias("last_seen_at"), F.col("r.gone").alias("missing_since"))
