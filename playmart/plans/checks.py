"""Tests of warehouse models: unique and filled keys, names that are there, links that lead somewhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from playmart.operators.links import KINDS
from playmart.sources.tables import Warehouse

#: Columns whose values together name a row, and columns that must be filled.
UNIQUE = {"dim_games": ["game_key"], "fact_games": ["game_key"]}
FILLED = {"dim_games": ["game_key", "game_id", "game_name"], "fact_games": ["game_key"]}
#: (model, column, dimension that must have the column's values).
LINKS = [("fact_games", "game_key", "dim_games")]
for _name, _kind in KINDS.items():
    _dim, _bridge = f"dim_{_name}s", f"bridge_games_{_name}s"
    UNIQUE |= {_dim: [_kind.id_col], _bridge: ["game_key", _kind.id_col]}
    FILLED |= {_dim: [_kind.id_col, f"{_name}_name"], _bridge: ["game_key", _kind.id_col]}
    LINKS += [(_bridge, "game_key", "dim_games"), (_bridge, _kind.id_col, _dim)]


def failing_rows(models: dict[str, DataFrame]) -> dict[tuple[str, str, str], DataFrame]:
    """(failing_rows, found) by model, columns and check: what fails, as JSON, and how many rows it stands for."""
    found = {}
    for model, columns in UNIQUE.items():
        repeated = models[model].dropna(subset=columns).groupBy(*columns).agg((F.count("*") - 1).alias("failing_rows")).where("failing_rows > 0")
        found[model, ",".join(columns), "unique"] = repeated.select("failing_rows", F.to_json(F.struct(*columns)).alias("found"))
    whole = lambda rows: rows.select(F.lit(1).cast("long").alias("failing_rows"), F.to_json(F.struct("*")).alias("found"))
    for model, columns in FILLED.items():
        for column in columns:
            found[model, column, "not_null"] = whole(models[model].where(F.col(column).isNull()))
    for model, column, dim in LINKS:
        lost = models[model].dropna(subset=[column]).join(models[dim].select(column), column, "left_anti")
        found[model, column, "relationship"] = whole(lost)
    return found


def check_models(models: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """One row for each check, passed or not; what fails is stored as ``reports.failed_checks``.

    All checks run in one job, whatever the others find.
    """
    names = ["model", "column_name", "check_name"]
    found = failing_rows(models)
    rows = [df.select(*[F.lit(v).alias(n) for n, v in zip(names, check, strict=True)], "*") for check, df in found.items()]
    failed = wh.write(reduce(DataFrame.unionByName, rows), "reports", "failed_checks")
    counts = failed.groupBy(*names).agg(F.sum("failing_rows").alias("failing_rows"))
    every = failed.sparkSession.createDataFrame(list(found), ", ".join(f"{n} string" for n in names))
    number = F.coalesce("failing_rows", F.lit(0).cast("long"))
    return every.join(counts, names, "left").select(*names, number.alias("failing_rows"), (number == 0).alias("passed"))
