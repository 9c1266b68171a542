"""Rankings that stay balanced when one group holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T


def rank_desc(df: DataFrame, group_cols: list[str], value_col: str, rank_col: str) -> DataFrame:
    """SQL ``rank()`` by ``value_col`` descending within each group.

    rank = 1 + the number of rows of the group with a strictly larger value, so
    ties share a rank and gaps follow.  Instead of one window partition per
    group (a single task for a hot group), rows are first counted per
    (group, value) with map-side combining; the rank is a running sum over that
    small histogram and joins back on (group, value).  The histogram is sent to
    every task, so that the rows stay where they are: use it for values that few
    rows can differ in, such as counts or ratings with two decimals.
    """
    hist = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    hist = hist.withColumn(rank_col, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast(T.IntegerType())).drop("_n")
    return df.join(F.broadcast(hist), on=[*group_cols, value_col], how="inner")


def top_ranked(df: DataFrame, group_cols: list[str], value_col: str, rank_col: str, k: int) -> DataFrame:
    """Rows whose ``rank()`` by ``value_col`` descending is at most ``k`` (ties kept).

    Spark plans the rank filter with a group limit before the shuffle, so each
    task forwards at most its own top-k (plus ties) per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    return df.withColumn(rank_col, F.rank().over(w).cast(T.IntegerType())).where(F.col(rank_col) <= k)
