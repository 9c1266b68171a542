"""Keyed upserts and incremental loads as DataFrame-to-DataFrame functions.

Plain Parquet tables have no MERGE, so every load computes the new table as a
DataFrame: an anti-join removes replaced keys and a union adds the batch.  The
caller writes the result.  Joins are on the key only, so Spark shuffles both
sides by key (or broadcasts a batch the planner finds small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def latest_per_key(batch: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Keeps, per key, the row that sorts last by ``order_by`` (NULLs lowest)."""
    w = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in order_by])
    return batch.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Inserts new keys and replaces every column of existing keys, NULLs included.

    The batch must hold each key once (see :func:`latest_per_key`).  Rows of the
    target whose key is not in the batch stay as they are.
    """
    batch = batch.select(*target.columns)
    kept = target.join(batch.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(batch)


def upsert_columns(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Upserts only the batch's columns.

    An existing key gets the batch's columns replaced (NULLs included) and keeps
    the others; an inserted key has NULL in the columns the batch lacks.  The
    choice is by match, not ``coalesce``, so an incoming NULL still overwrites.
    """
    t = target.alias("t")
    b = batch.withColumn("_in_batch", F.lit(True)).alias("b")
    joined = t.join(b, on=keys, how="full_outer")
    cols = []
    for f in target.schema.fields:
        if f.name in keys:
            cols.append(F.col(f.name))
        elif f.name in batch.columns:
            cols.append(F.when(F.col("b._in_batch"), F.col(f"b.{f.name}")).otherwise(F.col(f"t.{f.name}")).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"t.{f.name}").alias(f.name))
    return joined.select(*cols)


def delete_insert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Deletes target rows whose key is in the batch, then inserts the batch as is.

    Keys repeated in the batch stay repeated (no de-duplication).
    """
    batch = batch.select(*target.columns)
    return target.join(batch.select(*keys).distinct(), on=keys, how="left_anti").unionByName(batch)


def high_water_mark(target: DataFrame, col: str) -> Column:
    """The target's maximum non-NULL ``col`` as a scalar subquery (NULL when none)."""
    return target.agg(F.max(col)).scalar()


def newer_than_mark(source: DataFrame, target: DataFrame, col: str) -> DataFrame:
    """Rows of ``source`` strictly newer than the target's high-water mark.

    NULL ``col`` values never qualify, nor values equal to the mark.  When the
    target holds no non-NULL value every row qualifies.  The mark is one
    uncorrelated scalar subquery, evaluated once; the source is never shuffled.
    """
    mark = high_water_mark(target, col)
    return source.where(mark.isNull() | (F.col(col) > mark))
