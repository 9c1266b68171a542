"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from pathlib import Path

import duckdb
import pytest

from playmart.schemas import TABLES
from playmart.session import local_session


def data_dir(name: str) -> str:
    """Folder ``name`` (e.g. ``sf0.01`` or ``odd``) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / name)


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=8, app="playmart-tests")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, is_json: bool):
    if v is None:
        return None
    if is_json and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x if not isinstance(x, str) or True else x)
                 for x in row)


def normalize(rows, json_cols: set[int]):
    out = [tuple(_norm(v, i in json_cols) for i, v in enumerate(r)) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, con, json_cols: tuple[str, ...] = (), rel: float = 1e-9):
    """Spark result equals the DuckDB statement's rows (unordered; floats approximately)."""
    cols = spark_df.columns
    got_rows = [tuple(r) for r in spark_df.collect()]
    rel_ = con.sql(sql)
    assert [c.lower() for c in rel_.columns] == [c.lower() for c in cols], (rel_.columns, cols)
    want_rows = rel_.fetchall()
    idx = {cols.index(c) for c in json_cols}
    got, want = normalize(got_rows, idx), normalize(want_rows, idx)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
