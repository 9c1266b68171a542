"""The raw catalogue tables of one source folder and the models derived from them lazily."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import marts, staging
from playmart.sources.tables import read_table


class Catalogue:
    """Raw tables of ``source_dir`` plus the staging models and lookup dimensions over them.

    Nothing is computed until a query runs; every property is a lazy DataFrame.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @cached_property
    def raw_games(self) -> DataFrame:
        return self.table("raw_games")

    @cached_property
    def stg_games(self) -> DataFrame:
        return staging.stg_games(self.raw_games)

    @cached_property
    def genres(self) -> DataFrame:
        return marts.dim_genres(staging.stg_genres(self.table("raw_genres")))

    @cached_property
    def platforms(self) -> DataFrame:
        return marts.dim_platforms(staging.stg_platforms(self.table("raw_platforms")))

    @cached_property
    def stores(self) -> DataFrame:
        return marts.dim_stores(staging.stg_stores(self.table("raw_stores")))

    @cached_property
    def tags(self) -> DataFrame:
        return marts.dim_tags(staging.stg_tags(self.table("raw_tags")))

    def dims(self) -> dict[str, DataFrame]:
        return {"genre": self.genres, "platform": self.platforms, "store": self.stores, "tag": self.tags}

    def bridges(self) -> dict[str, DataFrame]:
        d = self.dims()
        return {
            "genre": marts.bridge_games_genres(self.stg_games, d["genre"]),
            "platform": marts.bridge_games_platforms(self.stg_games, d["platform"]),
            "store": marts.bridge_games_stores(self.stg_games, d["store"]),
            "tag": marts.bridge_games_tags(self.stg_games, d["tag"]),
        }
