"""Dense 1..n numbering of a large table in sort order, without gathering it in one task.

A window with no partition key sends every row to a single task.  Instead, rows are range
partitioned on the sort order, numbered inside each partition, and shifted by the number of
rows in earlier partitions (of the same group).  The per-partition counts have at most
partitions x groups rows, so they are broadcast.  The numbered partitions are written once so
that the partition a row landed in cannot change if part of the job is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetlake.session import stash


def number_rows(
    df: DataFrame, order: list[Column], group: list[str] = (), name: str = "row_number", label: str = "numbered"
) -> DataFrame:
    """Adds ``name``: 1, 2, 3, ... per ``group`` in ``order`` (ties broken as ``order`` says)."""
    group = list(group)
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(parts, *[F.col(g).asc() for g in group], *order)
    ranged = ranged.withColumn("_pid", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid", *group).orderBy(*order)))
    local = stash(local, label)
    counts = local.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    out = local.join(F.broadcast(offsets), ["_pid", *group])
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("int")).drop("_pid", "_local", "_off")
