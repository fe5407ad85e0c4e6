"""An item's figures through its successive source updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetlake.functions import nan_to_null
from facetlake.session import stash
from facetlake.spec import CATALOG, CatalogSpec

FIGURES = ("added", "ratings_count", "reviews_count", "playtime")


def metric_history(bronze: DataFrame, spec: CatalogSpec = CATALOG) -> DataFrame:
    """One row per item and source update, with its highest figures, the next update and the players gained.

    Updates are sorted over the whole table by ranges, so an item with very many of them is spread over several
    tasks. Each task looks one update back and ahead by itself; only the first and last row of each range, a few
    hundred in all, are passed on to the neighbouring ranges.
    """
    figures = [F.max(nan_to_null("rating")).alias("rating"), *[F.max(c).alias(c) for c in FIGURES]]
    updates = bronze.groupBy(F.col(spec.key).alias("item_id"), F.col(spec.freshness).alias("updated")).agg(*figures)
    ranged = stash(updates.repartitionByRange("item_id", "updated").withColumn("part", F.spark_partition_id()), "updates")

    row = F.struct("item_id", "updated", "added")
    ends = ranged.groupBy("part").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    ranges = Window.orderBy("part")
    around = ends.select("part", F.lag("last").over(ranges).alias("before"), F.lead("first").over(ranges).alias("after"))

    own = Window.partitionBy("part", "item_id").orderBy("updated")
    seen = ranged.select(
        "*",
        F.row_number().over(own).alias("place"),
        F.lag("added").over(own).alias("previous"),
        F.lead("updated").over(own).alias("next_updated"),
    ).join(F.broadcast(around), "part")
    previous = F.when(F.col("place") > 1, F.col("previous")).when(F.col("before.item_id") == F.col("item_id"), F.col("before.added"))
    following = F.coalesce("next_updated", F.when(F.col("after.item_id") == F.col("item_id"), F.col("after.updated")))
    return seen.select(
        "item_id",
        "updated",
        following.alias("next_updated"),
        "rating",
        "added",
        "ratings_count",
        "reviews_count",
        "playtime",
        (F.col("added") - previous).alias("added_gain"),
    )
