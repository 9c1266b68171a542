"""Games stored by month of release, so that a load rewrites only the months whose games it touches.

A run asks the source for one release day, so nearly all games of a load lie in a few months.  Of the
other months a load reads only the ids, to find games whose release has moved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from playmart.schemas import RAW_GAMES, D, L, struct
from playmart.sources.tables import Warehouse

MONTH = "release_month"
COUNTS = ["rows_before", "rows_after", "inserted", "moved_in", "moved_out", "replaced"]
STORED = struct(*[(f.name, f.dataType) for f in RAW_GAMES], (MONTH, D))
MONTHS = struct(("month", D), *[(c, L) for c in COUNTS])


def with_month(games: DataFrame) -> DataFrame:
    return games.withColumn(MONTH, F.trunc("released", "month"))


def by_month(games: DataFrame) -> DataFrame:
    """Games in ranges of their month of release: a month with many games fills several files, one with few fills one."""
    parts = int(games.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return games.repartitionByRange(parts, MONTH, "game_id")


def read_games(wh: Warehouse, name: str = "games") -> DataFrame | None:
    """The stored games without their month, or None before the first load."""
    table = wh.read("landing", name, STORED)
    # A month that has lost its last game holds one row without an id in its place.
    return None if table is None else table.where(F.col("game_id").isNotNull()).drop(MONTH)


def create_games(wh: Warehouse, games: DataFrame, name: str = "games") -> None:
    wh.write(by_month(with_month(games)), "landing", name, partition_by=[MONTH])


def _within(months: list) -> Column:
    known = F.col(MONTH).isin([m for m in months if m is not None])
    return known | F.col(MONTH).isNull() if None in months else known


def merge_games(wh: Warehouse, batch: DataFrame, name: str = "games", seed: DataFrame | None = None) -> DataFrame:
    """Upserts ``batch`` (each game once) into the stored games, or into ``seed`` to create the table from both.

    Returns one row per month that was rewritten: month (null for undated games), rows_before,
    rows_after, inserted (games new to the table), moved_in and moved_out (games whose release moved
    from or to another month) and replaced (loaded games that stayed in the month).
    """
    table = wh.read("landing", name, STORED) if seed is None else with_month(seed)
    stored = table.where(F.col("game_id").isNotNull())
    held = stored.select("game_id", F.struct(F.col(MONTH).alias("month")).alias("old"))
    places = batch.select("game_id", F.struct(F.trunc("released", "month").alias("month")).alias("new")).join(
        held, "game_id", "left").checkpoint()
    ends = places.select(F.explode(F.array_compact(F.array("old", "new"))).alias("at")).select("at.month").distinct()
    # No more months than the calendar of releases has.
    touched = _within([r.month for r in ends.collect()])

    stays = F.col("old").eqNullSafe(F.col("new"))
    counted = lambda df, month, **columns: df.groupBy(month.alias("month")).agg(
        *[F.coalesce(F.sum(columns.get(c, F.lit(False)).cast("long")), F.lit(0)).alias(c) for c in COUNTS if c != "rows_after"])
    old = places.where(F.col("old").isNotNull())
    parts = [
        counted(stored.where(touched), F.col(MONTH), rows_before=F.lit(True)),
        counted(old, F.col("old.month"), moved_out=~stays, replaced=stays),
        counted(places, F.col("new.month"), inserted=F.col("old").isNull(), moved_in=F.col("old").isNotNull() & ~stays),
    ]
    sums = reduce(DataFrame.unionByName, parts).groupBy("month").agg(*[F.sum(c).alias(c) for c in COUNTS if c != "rows_after"])
    months = sums.withColumn("rows_after", F.expr("rows_before + inserted + moved_in - moved_out")).select("month", *COUNTS).checkpoint()

    # Loaded games leave their old month by a mark that meets their row there, so the rows move only once.
    emptied = months.where("rows_after = 0").select(F.col("month").alias("released"))
    new = with_month(batch.unionByName(emptied, allowMissingColumns=True)).withColumn("_new", F.lit(True))
    marks = old.select("game_id", F.col("old.month").alias(MONTH), F.lit(True).alias("_mark"))
    rows = by_month(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                           [stored if seed is not None else stored.where(touched), new, marks]))
    left = F.max("_mark").over(Window.partitionBy(MONTH, "game_id"))
    rows = rows.withColumn("_left", left).where("_mark is null and (_new or _left is null)").drop("_new", "_mark", "_left")
    if seed is None:
        wh.replace_partitions(rows, "landing", name, [MONTH])
    else:
        wh.write(rows, "landing", name, partition_by=[MONTH])
    return months
