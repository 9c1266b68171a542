"""Loading landed pages into the keyed landing tables.

A load is one DataFrame plan: scan every run with the stop rules, unnest the
records of the pages each run read, parse them with the declared record
schema, drop every run that failed (unreadable page or a record whose value
cannot load), keep the winning record per key and upsert it.

Runs apply in order of their earliest landing, then run id, and within a run
the newest record per key wins.  Instead of replaying runs one after another,
each key keeps the record with the greatest (run order, in-run order): the
same final table, computed by one aggregation that runs in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from playmart import schemas
from playmart.operators.records import field_failures, landing_columns, parse_game_records, strict_long
from playmart.operators.upsert import upsert, upsert_columns
from playmart.sources.pages import READ_OUTCOMES, distinct_landings, parse_envelopes, scan_runs, unnest_records

RUN_ORDER = ["run_first_fetched_at", "run_id"]
RUN_RECORD_KEYS = ["run_id", "run_first_fetched_at", "page", "fetched_at", "fetch_id"]

# Casts that fail a games run (value cannot load into the landing column).
GAME_FAILING_FIELDS = ["released", "rating", "rating_top", "metacritic", "playtime"]


def read_run_records(pages: DataFrame, cap: int | None, empty_ends: bool, run_cols: list[str] | None = None) -> DataFrame:
    """Records of the pages each run read, for runs whose scan ended normally."""
    run_cols = run_cols or ["run_id"]
    scanned = scan_runs(parse_envelopes(distinct_landings(pages)), run_cols, cap=cap, empty_ends=empty_ends)
    read = scanned.where(F.col("is_read") & F.col("outcome").isin(*READ_OUTCOMES) & F.col("results").isNotNull())
    return unnest_records(read, [*RUN_RECORD_KEYS, *[c for c in run_cols if c != "run_id"]])


def drop_failed_runs(records: DataFrame, failed: Column) -> DataFrame:
    """Removes every run having at least one record for which ``failed`` holds."""
    bad_runs = records.where(failed).select("run_id").distinct()
    return records.join(bad_runs, "run_id", "left_anti")


def winners(records: DataFrame, key: str, in_run_order: list[Column]) -> DataFrame:
    """Per key, the record of the last-applied run; within that run the last by ``in_run_order``."""
    order = F.struct(*[F.col(c) for c in RUN_ORDER], *in_run_order)
    payload = F.struct(*[F.col(c) for c in records.columns if c != key])
    return records.groupBy(key).agg(F.max_by(payload, order).alias("_w")).select(key, "_w.*")


def game_batch_with_runs(game_pages: DataFrame, cap: int | None = 20, empty_ends: bool = True,
                         failing_fields: list[str] | None = None) -> DataFrame:
    """Winning landing rows (23 columns) from the successful runs of a game landing log.

    Also returns the winning record's run order as ``_run_first_fetched_at``
    and ``_run_id``, which lets a continuous load merge runs in any order.
    """
    recs = parse_game_records(read_run_records(game_pages, cap, empty_ends))
    failing = failing_fields if failing_fields is not None else GAME_FAILING_FIELDS
    ok = drop_failed_runs(recs, F.size(field_failures(F.col("r"), failing)) > 0)
    rows = ok.where(F.col("rid").isNotNull()).select(
        *RUN_ORDER, F.col("run_first_fetched_at").alias("_run_first_fetched_at"), F.col("run_id").alias("_run_id"),
        "page", "position", *landing_columns(F.col("r"), F.col("rid")))
    in_run = [F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("page"), F.col("position")]
    return winners(rows, "game_id", in_run).select(*schemas.RAW_GAMES.fieldNames(), "_run_first_fetched_at", "_run_id")


def game_batch(game_pages: DataFrame, cap: int | None = 20, empty_ends: bool = True,
               failing_fields: list[str] | None = None) -> DataFrame:
    """Winning landing rows (23 columns) from the successful runs of a game landing log."""
    return game_batch_with_runs(game_pages, cap, empty_ends, failing_fields).select(*schemas.RAW_GAMES.fieldNames())


def ingest_games(game_pages: DataFrame, target: DataFrame, cap: int | None = 20) -> DataFrame:
    """The games landing table after loading every landed run (asset path, 20-page cap).

    Each kept record replaces all 23 columns of its game or is inserted; rows
    of other games stay.  An empty batch leaves the target as it is.
    """
    return upsert(target.select(*[f.name for f in schemas.RAW_GAMES.fields]), game_batch(game_pages, cap), ["game_id"])


def ingest_games_narrow(game_pages: DataFrame, target: DataFrame, cap: int = 5) -> DataFrame:
    """The scheduled daily job: at most ``cap`` pages per run, empty pages skipped, 14 columns.

    An existing game gets the 14 columns replaced (NULLs included) and keeps
    the other nine; an inserted game has NULL in those nine.
    """
    narrow_failing = [f for f in GAME_FAILING_FIELDS if f in schemas.NARROW_GAME_COLUMNS]
    batch = game_batch(game_pages, cap, empty_ends=False, failing_fields=narrow_failing)
    return upsert_columns(target, batch.select(*schemas.NARROW_GAME_COLUMNS), ["game_id"])


def pages_for_days(game_pages: DataFrame, start: str, end: str) -> DataFrame:
    """Landed pages whose requested day lies in [start, end]; prunes day partitions."""
    return game_pages.where(F.col("day").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def backfill_days(game_pages: DataFrame, target: DataFrame, start: str, end: str) -> DataFrame:
    """Reloads the runs of release days in [start, end]; games of other days keep their rows."""
    return ingest_games(pages_for_days(game_pages, start, end), target)


def days_to_backfill(game_pages: DataFrame, first_day: str = "2024-01-01") -> DataFrame:
    """Release days up to the latest one landed that no run has loaded, with the date filter of their request.

    A run loads its day if its scan ends normally and no record of it fails to cast.
    """
    scanned = scan_runs(parse_envelopes(distinct_landings(game_pages)))
    records = parse_game_records(read_run_records(game_pages, 20, True))
    failed = records.where(F.size(field_failures(F.col("r"), GAME_FAILING_FIELDS)) > 0).select("run_id")
    loaded = scanned.where(F.col("outcome").isin(*READ_OUTCOMES)).select("day", "run_id").distinct().join(failed, "run_id", "left_anti")
    runs = game_pages.groupBy("day").agg(F.count_distinct("run_id").alias("failed_runs"))
    days = game_pages.agg(F.max("day").alias("last")).where(F.col("last") >= F.to_date(F.lit(first_day))).select(
        F.explode(F.sequence(F.to_date(F.lit(first_day)), "last")).alias("day"))
    text = F.date_format("day", "yyyy-MM-dd")
    return days.join(loaded.select("day"), "day", "left_anti").join(runs, "day", "left").select(
        "day", F.concat(text, F.lit(","), text).alias("dates"), F.coalesce("failed_runs", F.lit(0)).cast("long").alias("failed_runs"))


# ---- lookups --------------------------------------------------------------------------

LOOKUP_COLUMNS = {
    "genres": ("genre_id", schemas.RAW_GENRES),
    "platforms": ("platform_id", schemas.RAW_PLATFORMS),
    "stores": ("store_id", schemas.RAW_STORES),
    "tags": ("tag_id", schemas.RAW_TAGS),
}


def lookup_batch(lookup_pages: DataFrame, endpoint: str, cap: int | None = None) -> DataFrame:
    """Winning lookup rows of one endpoint's successful runs (no cap unless given)."""
    key, schema = LOOKUP_COLUMNS[endpoint]
    pages = lookup_pages.where(F.col("endpoint") == endpoint)
    recs = read_run_records(pages, cap, empty_ends=True)
    text = schemas.struct(*[(f, T.StringType()) for f in schemas.LOOKUP_RECORD_FIELDS[endpoint]])
    recs = recs.withColumn("r", F.from_json("record", text)).withColumn("rid", strict_long("record", "id"))
    cols = []
    for f in schema.fields:
        if f.name == key:
            cols.append(F.col("rid").alias(key))
        elif isinstance(f.dataType, T.IntegerType):
            cols.append(F.col(f"r.{f.name}").try_cast(T.IntegerType()).alias(f.name))
        else:
            cols.append(F.col(f"r.{f.name}").alias(f.name))
    rows = recs.where(F.col("rid").isNotNull()).select(*RUN_ORDER, "page", "position", *cols)
    return winners(rows, key, [F.col("page"), F.col("position")]).select(*schema.fieldNames())


def ingest_lookup(lookup_pages: DataFrame, target: DataFrame, endpoint: str, cap: int | None = None) -> DataFrame:
    """The lookup landing table after upserting every successful run of ``endpoint`` by id."""
    key, schema = LOOKUP_COLUMNS[endpoint]
    return upsert(target.select(*schema.fieldNames()), lookup_batch(lookup_pages, endpoint, cap), [key])
