"""Name normalisation for duplicate detection.

Unicode NFKC and full case folding have no built-in Spark expression, so this
is one vectorised pandas UDF (Arrow batches, no per-row JVM round trips).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T


def normal_form(name: str | None) -> str | None:
    """NFKC, then full case folding, then trimmed with inner white space runs collapsed."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(normal_form, na_action="ignore")


def normalized_name(c: str | Column) -> Column:
    """Column form of :func:`normal_form`."""
    return _normalize_names(F.col(c) if isinstance(c, str) else c)
