"""Landed page logs: parsing, unnesting and the paged-scan stop rules.

A landing log holds one row per HTTP response of a paged API (``fetch_id``,
``run_id``, ``page``, ``status``, ``body``...).  A *run* fetched pages 1, 2, ...
of one request until a stop rule fired.  Everything here is a DataFrame
transformation: the scan of a run is evaluated with window functions over the
run's pages, never by looping on the driver, so runs scan in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from playmart import schemas
from playmart.functions.json import is_json_object

# Scan outcomes: pages that end a scan without being read, and pages read last.
NOT_READ_OUTCOMES = ("missing", "error", "malformed")
READ_OUTCOMES = ("empty", "end", "cap")


def distinct_landings(pages: DataFrame) -> DataFrame:
    """One row per fetch: rows equal in ``fetch_id`` are copies of one landing."""
    return pages.dropDuplicates(["fetch_id"])


def parse_envelopes(pages: DataFrame) -> DataFrame:
    """Adds the parsed envelope of each page.

    Columns added: ``is_object`` (body is a well-formed JSON object), ``ok``
    (status 200 and ``is_object``), ``results`` (array of record JSON texts; NULL
    when absent), ``n_results`` (0 when absent), ``has_next`` (``next`` is
    neither null, absent nor empty).
    """
    parsed = pages.withColumn("_is_obj", is_json_object("body")).withColumn(
        "_env", F.when(F.col("_is_obj"), F.from_json("body", schemas.ENVELOPE)))
    return (
        parsed.withColumn("is_object", F.col("_is_obj"))
        .withColumn("ok", (F.col("status") == 200) & F.col("_is_obj"))
        .withColumn("results", F.col("_env.results"))
        .withColumn("n_results", F.coalesce(F.size("results"), F.lit(0)).cast(T.LongType()))
        .withColumn("has_next", F.coalesce(F.length("_env.next") > 0, F.lit(False)))
        .drop("_is_obj", "_env")
    )


def usable_pages(pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct landings with status 200 whose body is a JSON object holding a results array.

    ``dedupe=False`` keeps repeated landings, for consumers (such as streaming
    max/min state) on which identical copies have no effect.
    """
    pages = distinct_landings(pages) if dedupe else pages
    return parse_envelopes(pages).where(F.col("ok") & F.col("results").isNotNull())


def unnest_records(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of each page's ``results``, with its 0-based ``position``.

    Repeated records stay.  ``record`` is the element's JSON text.
    """
    return pages.select(*keep, F.posexplode("results").alias("position", "record")).withColumn(
        "position", F.col("position").cast(T.IntegerType()))


def scan_runs(pages: DataFrame, run_cols: list[str] | None = None, cap: int | None = 20,
              empty_ends: bool = True) -> DataFrame:
    """Applies the paged-scan stop rules to every run of a parsed, de-duplicated log.

    A run reads pages k = 1, 2, ...  Reading page k: no landed row gives
    ``missing``; a status other than 200 gives ``error``; a body that is not a
    JSON object gives ``malformed`` -- these end the scan without reading the
    page.  Otherwise the page is read, and the scan ends with ``empty`` when its
    results are empty or absent (only when ``empty_ends``), else ``end`` when
    ``next`` is unset, else ``cap`` when k equals ``cap``; otherwise it goes on.

    Returns the page rows with ``outcome`` (of the run), ``is_read``,
    ``stop_page`` and ``run_first_fetched_at`` (the run's earliest landing) added.  One window pass over each run's pages does the work.
    """
    run_cols = run_cols or ["run_id"]
    code = (
        F.when(F.col("status") != 200, F.lit("error"))
        .when(~F.col("is_object"), F.lit("malformed"))
    )
    if empty_ends:
        code = code.when(F.col("n_results") == 0, F.lit("empty"))
    code = code.when(~F.col("has_next"), F.lit("end"))
    if cap is not None:
        code = code.when(F.col("page") == cap, F.lit("cap"))
    by_page = Window.partitionBy(*run_cols).orderBy("page")
    whole_run = Window.partitionBy(*run_cols)
    staged = (
        pages.where(F.col("page") >= 1)
        .withColumn("stop_code", code)
        .withColumn("_rank", F.dense_rank().over(by_page))
        .withColumn("_first_gap", F.min(F.when(F.col("page") != F.col("_rank"), F.col("_rank"))).over(whole_run))
        .withColumn("_landed", F.max("_rank").over(whole_run))
        .withColumn("_first_stop", F.min(F.when(F.col("stop_code").isNotNull(), F.col("page"))).over(whole_run))
        .withColumn("_missing_at", F.coalesce("_first_gap", F.col("_landed") + 1))
        .withColumn("run_first_fetched_at", F.min("fetched_at").over(whole_run))
    )
    if cap is not None:
        # Pages beyond the cap are never requested, so a gap after it is no miss.
        staged = staged.withColumn("_missing_at", F.when(F.col("_missing_at") <= cap, F.col("_missing_at")))
    stop_is_missing = F.col("_first_stop").isNull() | (F.col("_missing_at") < F.col("_first_stop"))
    staged = staged.withColumn("stop_page", F.when(stop_is_missing, F.col("_missing_at")).otherwise(F.col("_first_stop")))
    staged = staged.withColumn(
        "outcome",
        F.when(stop_is_missing, F.lit("missing")).otherwise(
            F.max(F.when(F.col("page") == F.col("_first_stop"), F.col("stop_code"))).over(whole_run)),
    )
    read = (F.col("page") < F.col("stop_page")) | (
        (F.col("page") == F.col("stop_page")) & F.col("outcome").isin(*READ_OUTCOMES))
    return staged.withColumn("is_read", F.coalesce(read, F.lit(False))).drop(
        "_rank", "_first_gap", "_landed", "_first_stop", "_missing_at")


def run_summary(scanned: DataFrame, run_cols: list[str] | None = None, extra: list | None = None) -> DataFrame:
    """One row per run: pages read, records read and the outcome."""
    run_cols = run_cols or ["run_id"]
    aggs = [
        F.count(F.when(F.col("is_read"), 1)).cast(T.IntegerType()).alias("pages_read"),
        F.coalesce(F.sum(F.when(F.col("is_read"), F.col("n_results"))), F.lit(0)).cast(T.LongType()).alias("records"),
        F.first("outcome").alias("outcome"),
        F.min("fetched_at").alias("first_fetched_at"),
    ]
    return scanned.groupBy(*run_cols).agg(*(extra or []), *aggs)
