"""JSON helpers over JSON text columns.

JSON stays text at rest.  These functions parse only the parts a query needs,
with declared schemas, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from playmart.schemas import struct


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_integer(text: str | Column) -> Column:
    """Integer value of a JSON scalar's text.

    A number with no fraction (``4`` or ``4.0``) or a numeric string (``"4"``)
    reads as that integer; anything else (fractions, words, objects) is NULL.
    """
    d = col_(text).try_cast(T.DecimalType(38, 9))
    return F.when(d == F.floor(d), d.try_cast(T.LongType()))


def is_json_object(text: str | Column) -> Column:
    """True when the text is a well-formed JSON object; NULL text gives False."""
    return F.coalesce(F.json_object_keys(col_(text)).isNotNull(), F.lit(False))


def json_array(text: str | Column, element: T.DataType) -> Column:
    """Parses a JSON array; SQL NULL, JSON null, non-arrays and malformed text give NULL.

    An element of another kind than ``element`` becomes NULL and leaves the others as they are.
    """
    c = col_(text)
    parsed = F.from_json(c, T.ArrayType(element))
    if isinstance(element, T.StructType):
        one_by_one = F.transform(F.from_json(c, T.ArrayType(T.StringType())), lambda e: F.from_json(e, element))
        parsed = F.coalesce(parsed, one_by_one)
    return F.when(c.rlike(r"^[ \t\r\n]*\["), parsed)


def id_path_schema(path: list[str]) -> T.DataType:
    """Element schema that reads the JSON text at ``path`` (e.g. ``["platform", "id"]``)."""
    t: T.DataType = T.StringType()
    for name in reversed(path):
        t = struct((name, t))
    return t


def element_id(element: Column, path: list[str]) -> Column:
    """Integer id at ``path`` inside a parsed array element (see :func:`json_integer`)."""
    c = element
    for name in path:
        c = c.getField(name)
    return json_integer(c)


def json_field_text(text: str | Column, field: str) -> Column:
    """Text of one top-level field of a JSON object (strings unquoted, objects as JSON)."""
    return F.from_json(col_(text), struct((field, T.StringType()))).getField(field)
