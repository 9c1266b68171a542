"""Loads newly landed runs of all endpoints into lasting landing tables.

A run fetched all pages of one request.  The log of loaded runs says which ones are new: runs that it
lacks, and failed ones of which more pages have landed since.  Only their pages are parsed, and once.
What every run changed follows from the order of runs alone: the first run with a key that the table
lacks inserted it, every other run with that key updated it, and the last one's record stays.  No run
waits for another, and none passes through Spark's driver.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from playmart import schemas
from playmart.operators.monthly import MONTHS, create_games, merge_games, read_games
from playmart.operators.records import clean_nulls, field_failures, landing_columns, record_keys, strict_long
from playmart.operators.upsert import upsert
from playmart.plans.ingest import GAME_FAILING_FIELDS, LOOKUP_COLUMNS
from playmart.sources.pages import READ_OUTCOMES, parse_envelopes, scan_runs
from playmart.sources.tables import Warehouse

log = logging.getLogger(__name__)

RUN_LOG = "loaded_runs"
RUNS = schemas.struct(
    ("endpoint", schemas.S), ("run_id", schemas.L), ("landings", schemas.L), ("succeeded", schemas.B),
    ("inserted", schemas.L), ("updated", schemas.L), ("missing_fields", T.ArrayType(schemas.S)))
META = ["run_id", "started", "read_well", "page", "position", "fields"]


@dataclass(frozen=True)
class Endpoint:
    """One list of the source: its landing table's key and columns, its record's fields and its page cap."""
    name: str
    key: str
    schema: T.StructType
    expected: list[str]
    cap: int | None = None

    @property
    def fields(self) -> list[str]:
        return schemas.GAME_RECORD_FIELDS if self.name == "games" else schemas.LOOKUP_RECORD_FIELDS[self.name]


GAMES = Endpoint("games", "game_id", schemas.RAW_GAMES, schemas.EXPECTED_GAME_FIELDS, 20)
LOOKUPS = [Endpoint(name, key, schema, schemas.LOOKUP_RECORD_FIELDS[name], 20 if name == "tags" else None)
           for name, (key, schema) in LOOKUP_COLUMNS.items()]
ENDPOINTS = [GAMES, *LOOKUPS]


def _columns(of: Endpoint, r: Column, key: Column) -> list[Column]:
    if of.name == "games":
        return landing_columns(r, key)
    return [(key if f.name == of.key else r.getField(f.name).try_cast(f.dataType)).alias(f.name) for f in of.schema.fields]


def run_records(pages: DataFrame, of: Endpoint) -> DataFrame:
    """Every record that the runs of a page log read, as a row of the landing table.

    Also says, for each: run_id, started (the run's first landing), read_well (its pages were fit to
    read), page, position, fields (bits of the expected fields that the record has) and loads (its values
    fit the table).  A run without records has rows without a position.  Texts ``NaT`` and numbers
    sent as ``NaN`` are missing values.
    """
    # copies of a landing lie in its run, so the bodies move once for both steps
    landings = pages.repartition("run_id").dropDuplicates(["run_id", "fetch_id"])
    scanned = scan_runs(parse_envelopes(landings), cap=of.cap)
    well = F.col("outcome").isin(*READ_OUTCOMES)
    records = scanned.select("run_id", F.col("run_first_fetched_at").alias("started"), well.alias("read_well"), "page",
                             F.posexplode_outer(F.when(well & F.col("is_read"), F.col("results"))).alias("position", "record"))
    keys = record_keys("record")
    bits = [F.when(F.array_contains(keys, name), F.lit(1 << i)).otherwise(0) for i, name in enumerate(of.expected)]
    texts = schemas.struct(*[(f, T.StringType()) for f in of.fields])
    parsed = records.withColumn("fields", reduce(Column.__add__, bits).cast("long")).withColumn("r", F.from_json("record", texts))
    flat = clean_nulls(parsed.select(*META, F.struct(strict_long("record", "id").alias("key")).alias("id_"), "r.*"))
    r = F.struct(*of.fields)
    loads = F.col("id_.key").isNotNull()
    if of.name == "games":
        numbers = {n: F.nullif(F.col(n), F.lit("NaN")) for n in GAME_FAILING_FIELDS if n != "released"}
        flat = flat.withColumns(numbers)
        loads = loads & (F.size(field_failures(r, GAME_FAILING_FIELDS)) == 0)
    row = F.when(F.col("position").isNotNull(), F.struct(*_columns(of, r, F.col("id_.key"))))
    return flat.select(*META, (F.col("position").isNull() | loads).alias("loads"), row.alias("row"))


def _due(wh: Warehouse, pages: DataFrame, of: Endpoint) -> DataFrame:
    """(run_id, landings) of runs to load; reads no page bodies."""
    landed = pages.groupBy("run_id").agg(F.count_distinct("fetch_id").alias("landings"))
    loaded = wh.log(RUN_LOG, RUNS)
    if loaded is not None:
        done = loaded.where(F.col("endpoint") == of.name).select("run_id", "succeeded", F.col("landings").alias("seen"))
        landed = landed.join(done, (landed.run_id == done.run_id) & (F.col("succeeded") | (F.col("seen") >= F.col("landings"))), "left_anti")
    return landed.checkpoint()


def _missing(of: Endpoint, fields: Column) -> Column:
    names = [(i, name) for i, name in sorted(enumerate(of.expected), key=lambda x: x[1])]
    return F.array_compact(F.array(*[F.when(fields.bitwiseAND(F.lit(1 << i)) == 0, F.lit(name)) for i, name in names]))


def load_endpoint(wh: Warehouse, of: Endpoint, pages: DataFrame, seed: DataFrame) -> DataFrame | None:
    """Loads the new runs of one endpoint; returns a row of the run log for each, or None without any.

    The landing table is created from ``seed`` when absent.  Only a load with records writes it.
    """
    stored = read_games(wh) if of is GAMES else wh.read("landing", of.name)
    absent, seed = stored is None, seed.select(*of.schema.fieldNames())
    if absent:
        # games are many: the first load stores them together with its own
        stored = seed if of is GAMES else wh.write(seed, "landing", of.name)
    due = _due(wh, pages, of)
    if due.isEmpty():
        if absent and of is GAMES:
            create_games(wh, seed)
        return None
    # a run's records lie together here, so that no later join has to move them to tell whether the run succeeded
    succeeded = F.every(F.col("read_well") & F.col("loads")).over(Window.partitionBy("run_id"))
    records = run_records(pages.join(due.select("run_id"), "run_id", "left_semi"), of).withColumn("succeeded", succeeded).checkpoint()
    runs = records.groupBy("run_id").agg(
        F.every("succeeded").alias("succeeded"), F.count("position").alias("n"), F.bit_or("fields").alias("fields"))
    good = records.where(F.col("succeeded") & F.col("position").isNotNull())

    run = F.struct("started", "run_id")
    in_run = ["row.updated_at"] if of is GAMES else []
    # NULL sorts lowest in a struct, as the oldest version should.
    order = F.struct("started", "run_id", *[F.col(c) for c in in_run], "page", "position")
    batch = good.groupBy(F.col(f"row.{of.key}").alias("key")).agg(F.max_by("row", order).alias("row"), F.min(run).alias("first"))
    batch = batch.join(stored.select(F.col(of.key).alias("key"), F.lit(True).alias("known")), "key", "left").checkpoint()

    touched = good.groupBy("run_id").agg(F.count_distinct(f"row.{of.key}").alias("touched"))
    new = batch.where(F.col("known").isNull()).groupBy(F.col("first.run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("inserted"))
    inserted = F.coalesce("inserted", F.lit(0))
    complete = F.col("succeeded") & (F.col("n") > 0)
    report = due.join(runs, "run_id").join(touched, "run_id", "left").join(new, "run_id", "left").select(
        F.lit(of.name).alias("endpoint"), "run_id", "landings", "succeeded", inserted.alias("inserted"),
        (F.coalesce("touched", F.lit(0)) - inserted).alias("updated"),
        F.when(complete, _missing(of, F.col("fields"))).otherwise(F.array().cast("array<string>")).alias("missing_fields")).checkpoint()

    if not batch.isEmpty():
        rows = batch.select("row.*")
        if of is GAMES:
            wh.write(merge_games(wh, rows, seed=seed if absent else None), "landing", "loaded_months")
        else:
            wh.write(upsert(stored, rows, [of.key]), "landing", of.name)
    elif absent and of is GAMES:
        create_games(wh, seed)
    return report


def loaded_runs(wh: Warehouse) -> DataFrame:
    """The last load of every run: what it inserted and updated, and which expected fields it lacked."""
    last = wh.log(RUN_LOG, RUNS).groupBy("endpoint", "run_id").agg(
        F.max_by(F.struct("succeeded", "inserted", "updated", "missing_fields"), "landings").alias("r"))
    return last.select("endpoint", "run_id", "r.*")


def loads(wh: Warehouse) -> int:
    """How often any run has been loaded."""
    return wh.log(RUN_LOG, RUNS).count()


def landing_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The stored landing table of every endpoint."""
    return {of.name: read_games(wh) if of is GAMES else wh.read("landing", of.name) for of in ENDPOINTS}


def loaded_months(wh: Warehouse) -> DataFrame:
    """The report of :func:`merge_games` for the last load that had games."""
    months = wh.read("landing", "loaded_months")
    return wh.spark.createDataFrame([], MONTHS) if months is None else months


def load_landing_tables(wh: Warehouse, game_pages: DataFrame, lookup_pages: DataFrame, seeds: dict[str, DataFrame]) -> DataFrame:
    """Loads all newly landed runs and returns :func:`loaded_runs`.

    ``seeds`` maps each endpoint to the table that its landing table starts from.  A stop between the
    tables and the log makes the next load repeat the same runs, with the same tables as a result.
    """
    def load(of: Endpoint) -> DataFrame | None:
        pages = game_pages if of is GAMES else lookup_pages.where(F.col("endpoint") == of.name)
        return load_endpoint(wh, of, pages, seeds[of.name])

    with ThreadPoolExecutor(max_workers=len(ENDPOINTS)) as pool:
        reports = [r for r in pool.map(load, ENDPOINTS) if r is not None]
    if reports:
        report = reduce(DataFrame.unionByName, reports)
        wh.append(report.coalesce(1), RUN_LOG)
        for row in report.where(F.size("missing_fields") > 0).groupBy("endpoint").count().collect():
            log.warning("%d runs of %s lack expected fields", row["count"], row.endpoint)
    elif wh.log(RUN_LOG, RUNS) is None:
        wh.append(wh.spark.createDataFrame([], RUNS), RUN_LOG)
    return loaded_runs(wh)
