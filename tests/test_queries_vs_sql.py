"""Each query with a DuckDB statement returns the same rows on the shared test tables.

The statements are written independently of the Spark plans (for example the
page scans walk each run one page at a time with a recursive query).
"""

from __future__ import annotations

import pytest

from playmart import jobs
from playmart.plans import reference_sql, reference_sql_names

from .conftest import assert_same_rows, data_dir, duck

JSON_COLUMNS = {
    "page_records": ("record",),
    "ingest_games_daily": ("ratings", "added_by_status", "platforms", "genres", "stores", "tags", "esrb_rating"),
    "ingest_genres": ("games",), "ingest_platforms": ("games",), "ingest_stores": ("games",), "ingest_tags": ("games",),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_sql(spark, name, folder):
    src = data_dir(folder)
    df = getattr(jobs, name)(spark, src)
    assert_same_rows(df, reference_sql(name), duck(src), JSON_COLUMNS.get(name, ()))
