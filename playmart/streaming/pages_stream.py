"""Continuous jobs over landed game pages.

Each job reads the landing log as a file stream with the declared page schema
and keeps its result in a Parquet table.  Progress lives in the stream's
checkpoint; every write is idempotent (an upsert by key, or a recomputation
from a de-duplicated log), so a micro-batch replayed after a restart changes
nothing, and stopping and restarting at any point gives the result of one
uninterrupted pass.

* :func:`stream_upsert_games` keeps the games landing table current.
* :func:`stream_latest_versions` keeps the newest version per game in streaming state.
* :func:`stream_new_games` keeps each new game's first sighting in streaming state.
* :func:`stream_page_quality` keeps hourly landing-log health counts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from playmart import schemas
from playmart.operators.records import json_number, strict_date
from playmart.operators.upsert import upsert
from playmart.plans import ingest, landing
from playmart.sources.pages import distinct_landings, parse_envelopes
from playmart.sources.tables import Warehouse

RUN_STAMP = ["_run_first_fetched_at", "_run_id"]


@dataclass
class PageStream:
    """Where landed pages arrive and where a job keeps its tables and checkpoint.

    ``path`` is the landing log: one Parquet file, or a folder to which files are added.
    """
    path: str
    warehouse: Warehouse
    job: str
    max_files_per_trigger: int | None = None

    @property
    def checkpoint(self) -> str:
        return self.warehouse.path("streams", f"{self.job}/_checkpoint")

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(schemas.GAME_PAGES)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        # A plain path must be a folder for a file stream; a pattern may match a single file too.
        return reader.parquet(f"{self.path[:-1]}[{self.path[-1]}]")

    def run(self, stream: DataFrame, handler, output_mode: str = "append") -> None:
        """Processes everything available now, batch by batch, then stops."""
        q = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
             .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()


def _append_new_landings(wh: Warehouse, log_name: str, batch: DataFrame) -> DataFrame:
    """Appends the batch's landings not yet in the log; returns the batch's distinct landings.

    The log is the job's memory of landed pages.  Landings already present
    (copies, or a replayed batch) are skipped, so the log stays de-duplicated.
    """
    fresh = distinct_landings(batch)
    log = wh.log(log_name, schemas.GAME_PAGES)
    if log is not None:
        fresh = fresh.join(log.select("fetch_id"), "fetch_id", "left_anti")
    wh.append(fresh.select(*schemas.GAME_PAGES.fieldNames()), log_name)
    return distinct_landings(batch)


# ---- games landing table -------------------------------------------------------------------

STAMPED_GAMES = schemas.struct(*[(f.name, f.dataType) for f in schemas.RAW_GAMES], (RUN_STAMP[0], schemas.TS), (RUN_STAMP[1], schemas.L))
PAGE = schemas.GAME_PAGES.fieldNames()


class OpenRuns(StatefulProcessor):
    """Holds the pages of each run until its scan can end, then gives them out together.

    A scan ends at the first page that stops it, once that page and all before it have landed.  Pages
    that land later change nothing, so a released run leaves only a mark.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        text = T.StructType([T.StructField("page", T.StringType())])
        self.pages = handle.getMapState("pages", T.StructType([T.StructField("number", T.IntegerType())]), text)
        self.released = handle.getValueState("released", T.StructType([T.StructField("released", T.BooleanType())]))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if self.released.exists():
            return
        for row in rows:
            self.pages.updateValue((row.page,), (json.dumps([row.landed, row.stops]),))
        held = {number[0]: json.loads(text[0]) for number, text in self.pages.iterator()}
        number = 1
        while number in held and not held[number][1]:
            number += 1
        if number in held:
            self.pages.clear()
            self.released.update((True,))
            yield from (Row(landed=held[i][0]) for i in range(1, number + 1))

    def close(self) -> None:
        pass


def complete_runs(spark: SparkSession, pages: DataFrame, cap: int = 20) -> DataFrame:
    """Pages of a stream, held back until all that their run reads have landed."""
    parsed = parse_envelopes(pages.where(F.col("page") >= 1))
    stops = ~F.col("ok") | (F.col("n_results") == 0) | ~F.col("has_next") | (F.col("page") == cap)
    held = parsed.select("run_id", "page", stops.alias("stops"), F.to_json(F.struct(*PAGE)).alias("landed"))
    released = held.groupBy("run_id").transformWithState(OpenRuns(), "landed string", "Append", "None")
    return released.select(F.from_json("landed", schemas.GAME_PAGES).alias("p")).select("p.*")


def stream_upsert_games(spark: SparkSession, source: PageStream, seed: DataFrame, table: str = "games_stream") -> DataFrame:
    """Keeps the games landing table current from streamed page landings.

    The table is created from ``seed`` when absent.  Pages of runs that are still open are streaming
    state, so a micro-batch gets only the runs that it completes.  It adds their games as a file of
    changes of its own number, which a repeated batch writes again; no batch reads or rewrites anything
    older.  Returns the table with the last change of every game, that of the run which sorts last (by
    earliest landing, then run id), in whatever order the runs were completed.
    """
    wh = source.warehouse
    changes = f"{source.job}_changes"
    stored = wh.read("landing", table)
    stored = wh.write(seed.select(*schemas.RAW_GAMES.fieldNames()), "landing", table) if stored is None else stored

    def apply(pages: DataFrame, batch_id: int) -> None:
        ingest.game_batch_with_runs(pages).write.mode("overwrite").parquet(f"{wh.path('logs', changes)}/batch={batch_id}")

    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        source.run(complete_runs(spark, source.read(spark)), apply)
    finally:
        spark.conf.set(provider, before)
    changed = wh.log(changes, STAMPED_GAMES)
    if changed is None:
        return stored
    last = changed.groupBy("game_id").agg(F.max_by(F.struct(*schemas.RAW_GAMES.fieldNames()), F.struct(*RUN_STAMP)).alias("g"))
    return upsert(stored, last.select("g.*"), ["game_id"])


# ---- newest version per game -----------------------------------------------------------------

def _records(pages: DataFrame) -> DataFrame:
    """Records of streamed pages; repeated landings are harmless to max/min state."""
    return landing.page_records(pages, dedupe=False)


def stream_latest_versions(spark: SparkSession, source: PageStream, table: str = "latest_game_versions") -> DataFrame:
    """Maintains the newest version of every game as pages stream in.

    The newest version per game is streaming state (a ``max_by`` aggregation
    keyed by game); each micro-batch emits the games whose version changed and
    upserts them into the table.  A late record with an older update time
    never replaces a newer one.
    """
    wh = source.warehouse
    recs = _records(source.read(spark)).where(F.col("game_id").isNotNull())
    order = F.struct(F.col("updated").isNotNull(), "updated", "fetched_at", "fetch_id", "position")
    best = recs.groupBy("game_id").agg(F.max_by(F.struct(
        F.col("updated").alias("updated_at"), "fetch_id", "position", F.col("r.name").alias("name"),
        F.col("r.released").alias("released_text"), F.col("r.rating").alias("rating_text")), order).alias("v"))
    best = best.select("game_id", "v.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("game_id", "updated_at", "fetch_id", "position", "name",
                            strict_date(F.col("released_text")).alias("released"),
                            json_number(F.col("rating_text")).cast(T.DoubleType()).alias("rating"))
        current = wh.read("streams", table)
        if current is None:
            wh.write(rows, "streams", table)
        else:
            merged = current.join(rows.select("game_id"), "game_id", "left_anti").unionByName(rows)
            wh.write(merged, "streams", table)

    source.run(best, handle, output_mode="update")
    return wh.read("streams", table)


# ---- first sightings of new games ----------------------------------------------------------

def stream_new_games(spark: SparkSession, source: PageStream, known_games: DataFrame,
                     table: str = "first_sightings") -> DataFrame:
    """Counts games not in ``known_games`` by the day they were first seen, as pages stream in.

    Each new game's earliest sighting is streaming state (a ``min`` keyed by
    game; the static table joins as a stream-static anti-join), so a late page
    with an earlier landing moves the sighting back.  Returns the per-day counts.
    """
    wh = source.warehouse
    recs = _records(source.read(spark)).where(F.col("game_id").isNotNull())
    new = recs.join(known_games.select("game_id"), "game_id", "left_anti")
    firsts = new.groupBy("game_id").agg(F.min("fetched_at").alias("first_seen"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = wh.read("streams", table)
        if current is None:
            wh.write(batch, "streams", table)
        else:
            merged = current.join(batch.select("game_id"), "game_id", "left_anti").unionByName(batch)
            wh.write(merged, "streams", table)

    source.run(firsts, handle, output_mode="update")
    sightings = wh.read("streams", table)
    return sightings.groupBy(F.to_date("first_seen").alias("first_seen_date")).agg(F.count(F.lit(1)).alias("new_games"))


# ---- hourly health of the landing log ----------------------------------------------------------

def hourly_quality(fetches: DataFrame) -> DataFrame:
    ok200 = F.col("status") == 200
    return fetches.groupBy(F.date_trunc("hour", "fetched_at").cast(T.TimestampNTZType()).alias("window_start")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(~ok200, 1)).alias("error_pages"),
        F.count(F.when(ok200 & ~F.col("is_object"), 1)).alias("malformed_pages"),
        F.coalesce(F.sum(F.when(F.col("is_object") & F.col("results").isNotNull(), F.col("n_results"))),
                   F.lit(0)).cast(T.LongType()).alias("records"))


def stream_page_quality(spark: SparkSession, source: PageStream, table: str = "page_quality_hourly") -> DataFrame:
    """Hourly counts of pages, errors, malformed bodies and records as pages arrive.

    Distinct landings go to the job's page log; the hours a batch touches are
    recomputed from that log and upserted.  Late rows count in their own hour.
    """
    wh = source.warehouse

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = _append_new_landings(wh, "quality_pages_log", batch)
        hours = landed.select(F.date_trunc("hour", "fetched_at").cast(T.TimestampNTZType()).alias("window_start")).distinct()
        log = parse_envelopes(wh.log("quality_pages_log", schemas.GAME_PAGES))
        log = log.withColumn("window_start", F.date_trunc("hour", "fetched_at").cast(T.TimestampNTZType()))
        fresh = hourly_quality(log.join(hours, "window_start", "left_semi"))
        current = wh.read("streams", table)
        if current is None:
            wh.write(fresh, "streams", table)
        else:
            merged = current.join(fresh.select("window_start"), "window_start", "left_anti").unionByName(fresh)
            wh.write(merged, "streams", table)

    source.run(source.read(spark), handle)
    return wh.read("streams", table)
