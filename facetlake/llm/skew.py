"""Joins whose rows may gather at a few keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with over one in so many of the rows is common; there are at most so many common keys.
SHARE = 1000


def join_unique(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``table``, which has one row for each key at most.

    Rows of common keys are matched by broadcast where they lie, all others by a shuffle, so no task
    gets more than its share however unevenly the keys are spread. ``rows`` is read several times: pass a
    stored table. ``how`` is inner or left.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("rows"))
    found = counts.where(F.col("rows") > rows.count() / SHARE).select(key).where(F.col(key).isNotNull()).collect()
    if not found:
        return rows.join(table, key, how)
    common = F.broadcast(rows.sparkSession.createDataFrame(found, rows.select(key).schema))
    held = rows.join(common, key, "left_semi").join(F.broadcast(table.join(common, key, "left_semi")), key, how)
    return held.unionByName(rows.join(common, key, "left_anti").join(table, key, how))
