"""Many-to-many links read from JSON arrays inside a game row.

A game's genres, platforms, stores and tags arrive as JSON arrays; each element
names a lookup id at a fixed path.  Links are produced by exploding the parsed
array in place (no shuffle) and resolving ids against a lookup dimension with
an equi-join that the planner turns into a broadcast when the lookup is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from playmart.functions.json import element_id, id_path_schema, json_array


@dataclass(frozen=True)
class LinkKind:
    name: str          # dimension label, e.g. "genre"
    array_col: str     # games column holding the JSON array
    path: tuple        # path of the id inside one element
    id_col: str        # id column name in the lookup

    def element_schema(self):
        return id_path_schema(list(self.path))


GENRE = LinkKind("genre", "genres", ("id",), "genre_id")
PLATFORM = LinkKind("platform", "platforms", ("platform", "id"), "platform_id")
STORE = LinkKind("store", "stores", ("store", "id"), "store_id")
TAG = LinkKind("tag", "tags", ("id",), "tag_id")
KINDS = {k.name: k for k in (GENRE, PLATFORM, STORE, TAG)}


def link_elements(games: DataFrame, kind: LinkKind, carry: list[str]) -> DataFrame:
    """One row per element of each game's array, with the element's integer id.

    SQL NULL, JSON null, ``[]`` and malformed arrays give no rows; an element
    without a readable id gives a row with a NULL id; repeats stay.
    """
    arr = json_array(kind.array_col, kind.element_schema())
    return games.select(*carry, F.explode(arr).alias("_e")).select(
        *carry, element_id(F.col("_e"), list(kind.path)).alias(kind.id_col))


def all_link_elements(games: DataFrame, carry: list[str | Column]) -> DataFrame:
    """The carried columns, kind and id of every element of all four arrays, read in one pass over the games."""
    def elements(kind: LinkKind) -> Column:
        one = lambda e: F.struct(F.lit(kind.name).alias("kind"), element_id(e, list(kind.path)).alias("id"))
        return F.transform(F.coalesce(json_array(kind.array_col, kind.element_schema()), F.array()), one)

    found = games.select(*carry, F.explode(F.concat(*map(elements, KINDS.values()))).alias("_e"))
    return found.select("*", "_e.kind", "_e.id").drop("_e")


def known_links(games: DataFrame, kind: LinkKind, lookup: DataFrame, carry: list[str]) -> DataFrame:
    """Elements whose id the lookup knows (unknown and missing ids drop out)."""
    ids = lookup.select(kind.id_col)
    return link_elements(games, kind, carry).join(ids, on=kind.id_col, how="inner").select(*carry, kind.id_col)
