"""Parsing, flattening, validating and casting API records.

Records arrive as JSON texts.  They are parsed once with a declared schema in
which every field is read as its JSON text; the casts below then decide, per
field, what loads, what becomes NULL and what fails a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from playmart import schemas
from playmart.functions.json import col_, is_json_object
from playmart.schemas import struct

DATE_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
TIMESTAMP_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-5][0-9])$"


def strict_date(text: str | Column) -> Column:
    """``YYYY-MM-DD`` text as a date; any other text (``""`` included) gives NULL."""
    c = col_(text)
    return F.when(c.rlike(DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def strict_timestamp(text: str | Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` text as a zone-less timestamp; anything else gives NULL."""
    c = col_(text)
    part = [F.regexp_extract(c, TIMESTAMP_RE, i).cast(T.IntegerType()) for i in range(1, 7)]
    return F.when(c.rlike(TIMESTAMP_RE), F.try_make_timestamp_ntz(*part))


def json_number(text: str | Column) -> Column:
    """Exact value of a JSON number's text; strings, words and objects give NULL."""
    c = col_(text)
    return F.when(c.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"), c.try_cast(T.DecimalType(38, 12)))


def round_half_away(value: Column, scale: int) -> Column:
    """Decimal rounding half away from zero (Spark's ``round`` on decimals)."""
    return F.round(value, scale)


def strict_long(record: str | Column, field: str) -> Column:
    """The field when it is a JSON integer number, else NULL (``"7"`` and ``7.5`` give NULL)."""
    return F.from_json(col_(record), struct((field, T.LongType()))).getField(field)


def parse_game_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Adds ``r``: the record's fields as JSON texts, and ``rid``: its integer id."""
    return records.withColumn("r", F.from_json(record_col, schemas.GAME_RECORD_TEXT)).withColumn(
        "rid", strict_long(record_col, "id"))


# Numeric fields of the landing table and their failure bound (absolute value).
DECIMAL_FIELDS = {"rating": (schemas.RATING, 10), "rating_top": (schemas.SCORE, 1000),
                  "metacritic": (schemas.SCORE, 1000), "playtime": (schemas.SCORE, 1000)}
INT_FIELDS = ["ratings_count", "reviews_text_count", "added", "suggestions_count", "reviews_count"]
JSON_FIELDS = ["ratings", "added_by_status", "platforms", "genres", "stores", "tags", "esrb_rating"]


def field_failures(r: Column, fields: list[str] | None = None) -> Column:
    """Array of the names of fields whose value cannot load into the landing table.

    ``released`` fails when present and not a ``YYYY-MM-DD`` date; ``updated``
    when present and not a ``YYYY-MM-DDTHH:MM:SS`` timestamp; a decimal field
    when it is not a number or, rounded half away from zero to 2 places, reaches
    its bound (10 for rating, 1000 for the scores).  NULL values never fail.
    """
    checks: list[tuple[str, Column]] = []
    released = r.getField("released")
    checks.append(("released", released.isNotNull() & strict_date(released).isNull()))
    updated = r.getField("updated")
    checks.append(("updated", updated.isNotNull() & strict_timestamp(updated).isNull()))
    for name, (_, bound) in DECIMAL_FIELDS.items():
        raw = r.getField(name)
        num = json_number(raw)
        checks.append((name, raw.isNotNull() & (num.isNull() | (F.abs(round_half_away(num, 2)) >= bound))))
    if fields is not None:
        checks = [(n, c) for n, c in checks if n in fields]
    return F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())


def landing_columns(r: Column, rid: Column) -> list[Column]:
    """The 23 landing-table columns from a parsed record (absent fields give NULL)."""
    def text(n: str) -> Column:
        return r.getField(n)

    out = {
        "game_id": rid,
        "name": text("name"),
        "slug": text("slug"),
        "released": strict_date(text("released")),
        "tba": text("tba").try_cast(T.BooleanType()),
        "background_image": text("background_image"),
    }
    for name, (dtype, _) in DECIMAL_FIELDS.items():
        out[name] = round_half_away(json_number(text(name)), 2).try_cast(dtype)
    for name in INT_FIELDS:
        out[name] = json_number(text(name)).try_cast(T.IntegerType())
    for name in JSON_FIELDS:
        out[name] = text(name)
    out["updated_at"] = strict_timestamp(text("updated"))
    return [out[f.name].cast(f.dataType).alias(f.name) for f in schemas.RAW_GAMES.fields]


def flatten_game_record(r: Column) -> list[Column]:
    """Flat view of a game record: nested objects become prefixed columns.

    Strings stay as sent, arrays stay JSON text, absent or null fields give NULL.
    """
    esrb = F.from_json(r.getField("esrb_rating"), struct(("id", T.StringType()), ("name", T.StringType()), ("slug", T.StringType())))
    abs_ = F.from_json(r.getField("added_by_status"), struct(("owned", T.StringType()), ("beaten", T.StringType()), ("playing", T.StringType())))

    def whole(c: Column) -> Column:
        return json_number(c).try_cast(T.LongType())

    return [
        whole(r.getField("id")).alias("id"),
        r.getField("slug").alias("slug"),
        r.getField("name").alias("name"),
        r.getField("released").alias("released"),
        r.getField("updated").alias("updated"),
        r.getField("tba").try_cast(T.BooleanType()).alias("tba"),
        json_number(r.getField("rating")).cast(T.DoubleType()).alias("rating"),
        whole(r.getField("rating_top")).alias("rating_top"),
        whole(r.getField("ratings_count")).alias("ratings_count"),
        whole(r.getField("metacritic")).alias("metacritic"),
        whole(r.getField("playtime")).alias("playtime"),
        whole(esrb.getField("id")).alias("esrb_rating_id"),
        esrb.getField("name").alias("esrb_rating_name"),
        esrb.getField("slug").alias("esrb_rating_slug"),
        whole(abs_.getField("owned")).alias("added_by_status_owned"),
        whole(abs_.getField("beaten")).alias("added_by_status_beaten"),
        whole(abs_.getField("playing")).alias("added_by_status_playing"),
        *[r.getField(n).alias(n) for n in ("ratings", "platforms", "genres", "stores", "tags")],
    ]


def clean_nulls(df: DataFrame) -> DataFrame:
    """Top-level float NaN and the exact text ``"NaT"`` become NULL; nested values are untouched.

    Batches exported through pandas carry missing values as NaN or as the text of
    a missing timestamp; clearing them before the casts keeps ANSI casts from
    failing on them.  Only columns of those types are rewritten.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        elif isinstance(f.dataType, T.StringType):
            c = F.nullif(c, F.lit("NaT"))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def record_keys(record: str | Column) -> Column:
    """Top-level keys of a record object (a key with a null value is present)."""
    return F.json_object_keys(col_(record))


__all__ = ["is_json_object", "clean_nulls", "parse_game_records", "field_failures", "landing_columns",
           "flatten_game_record", "record_keys", "strict_date", "strict_timestamp", "json_number"]
