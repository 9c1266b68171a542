"""Keys and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from playmart.functions.json import col_


def surrogate_key(*cols: str | Column) -> Column:
    """Hashed surrogate key: lower-case hex MD5 of the key columns' text joined by ``-``.

    A single integer key hashes its plain decimal text (game 1000 hashes ``'1000'``).
    NULL parts hash a fixed sentinel so that no key is NULL.
    """
    parts = [F.coalesce(col_(c).cast(T.StringType()), F.lit("_null_key_")) for c in cols]
    return F.md5(parts[0] if len(parts) == 1 else F.concat_ws("-", *parts))


def short_key(key: str | Column) -> Column:
    """A surrogate key as its 16 bytes instead of 32 digits, for joins and groups that move many keys.

    Digits of a hash don't compress.  Any other text gives its own bytes, so different keys stay different.
    """
    c = col_(key)
    return F.when(c.rlike("^[0-9a-f]{32}$"), F.unhex(c)).otherwise(c.cast(T.BinaryType()))


def day_range(start: str | Column, end: str | Column) -> Column:
    """Array of every day from ``start`` to ``end`` inclusive."""
    return F.sequence(F.to_date(col_(start)), F.to_date(col_(end)), F.expr("interval 1 day"))


def day_filter_value(day: str | Column) -> Column:
    """The API's inclusive one-day filter, ``YYYY-MM-DD,YYYY-MM-DD``."""
    d = F.date_format(col_(day), "yyyy-MM-dd")
    return F.concat_ws(",", d, d)


def decade(released: str | Column) -> Column:
    """Release year minus (year mod 10): 2024 gives 2020, 1999 gives 1990."""
    y = F.year(col_(released))
    return (y - F.pmod(y, F.lit(10))).cast(T.IntegerType())
