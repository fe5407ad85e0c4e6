"""The bronze -> silver -> gold refresh.

Columns that are empty in every row and the unused columns are dropped; the model (see
``facetlake.operators.model``) is materialised once under the lake, with its parsed records; the
deduplication audit is worked out from those and reported; every silver table is derived from the
model, so that all eight come from the same run and agree on keys.  Gold tables are then built from the written
silver tables, as a separate job would.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetlake.operators.clean import dedup_audit, drop_all_null_columns, drop_listed_columns
from facetlake.operators.model import CatalogModel
from facetlake.sources.lake import layer_read, layer_write
from facetlake.spec import CATALOG, CatalogSpec

SILVER_TABLES = (
    "dim_items",
    "dim_genre",
    "dim_platform",
    "dim_store",
    "fact_metrics",
    "bridge_genre",
    "bridge_platform",
    "bridge_store",
)
GOLD_TABLES = ("gold_items", "gold_item_genres", "gold_item_platforms", "gold_item_stores")


def prepare_bronze(bronze: DataFrame, spec: CatalogSpec = CATALOG) -> DataFrame:
    """Bronze without the unused columns (never scanned) and those that are null in every row.

    The source update time, although unused by the tables, is kept for choosing survivors.
    """
    keep = set(spec.unused_columns) - {spec.freshness}
    return drop_all_null_columns(drop_listed_columns(bronze, sorted(keep)))


def bronze_to_silver(
    bronze: DataFrame, base: str, spec: CatalogSpec = CATALOG, audit: dict | None = None
) -> DataFrame:
    """Writes the eight silver tables under ``base``; one row per table with its row count.

    The flat relation's deduplication audit (rows before, after and removed) is logged, and added to
    ``audit`` if given.
    """
    prepared = prepare_bronze(bronze, spec)
    model = CatalogModel(prepared, spec).materialize(f"{base.rstrip('/')}/_work/catalog_model", profile=False)
    found = dedup_audit(model.bronze, spec).first().asDict()
    logging.getLogger(__name__).info("deduplication: %(rows_before)d rows, %(rows_after)d kept, %(removed)d removed", found)
    if audit is not None:
        audit.update(found)
    tables = {
        "dim_items": model.dim_items,
        "dim_genre": model.dim("genre"),
        "dim_platform": model.dim("platform"),
        "dim_store": model.dim("store"),
        "fact_metrics": model.fact_metrics,
        "bridge_genre": model.bridge("genre"),
        "bridge_platform": model.bridge("platform"),
        "bridge_store": model.bridge("store"),
    }
    reports = [layer_write(tables[name], base, "silver", name, report_bytes=False) for name in SILVER_TABLES]
    return _union(reports).select("table_name", "rows")


def silver_to_gold(spark: SparkSession, base: str) -> DataFrame:
    """Reads the silver tables under ``base`` and writes the four gold tables."""
    silver = {name: layer_read(spark, base, "silver", name) for name in SILVER_TABLES}
    items = silver["dim_items"].join(silver["fact_metrics"], "item_id", "inner").select(
        "item_id",
        "name",
        "released",
        "maturity",
        "rating",
        "playtime",
        "ratings_count",
        "reviews_text_count",
        "reviews_count",
        "added",
    )
    tables = {"gold_items": items}
    for facet in ("genre", "platform", "store"):
        tables[f"gold_item_{facet}s"] = silver[f"bridge_{facet}"].join(
            silver[f"dim_{facet}"], f"{facet}_id", "inner"
        ).select("item_id", f"{facet}_name")
    reports = [layer_write(tables[name], base, "gold", name, report_bytes=False) for name in GOLD_TABLES]
    return _union(reports).select("table_name", "rows")


def medallion_refresh(bronze: DataFrame, base: str, spec: CatalogSpec = CATALOG) -> DataFrame:
    """Silver then gold in one job; (layer, table_name, rows) for the twelve tables."""
    spark = bronze.sparkSession
    silver = bronze_to_silver(bronze, base, spec).select(F.lit("silver").alias("layer"), "table_name", "rows")
    gold = silver_to_gold(spark, base).select(F.lit("gold").alias("layer"), "table_name", "rows")
    return silver.unionByName(gold)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def integrity_report(spark: SparkSession, base: str) -> DataFrame:
    """Six checks over the written silver and gold tables; zero violations when consistent."""
    t = {name: layer_read(spark, base, "silver", name) for name in SILVER_TABLES}
    g = {name: layer_read(spark, base, "gold", name) for name in GOLD_TABLES}

    def count(df):
        return df.agg(F.count(F.lit(1)).alias("n"))

    checks = []
    repeated_items = t["dim_items"].groupBy("item_id").count().where("count > 1")
    checks.append(("items_key_unique", repeated_items.agg(F.sum(F.col("count") - 1).alias("n"))))
    dim_ids = t["dim_items"].select("item_id").distinct()
    fact_ids = t["fact_metrics"].groupBy("item_id").count()
    mismatch = fact_ids.join(dim_ids.withColumn("_d", F.lit(1)), "item_id", "full_outer").where(
        F.col("_d").isNull() | F.col("count").isNull() | (F.col("count") > 1)
    )
    checks.append(("metrics_match_items", count(mismatch)))
    dense = []
    for facet in ("genre", "platform", "store"):
        d = t[f"dim_{facet}"]
        agg = d.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(f"{facet}_id").alias("ids"),
            F.count_distinct(f"{facet}_name").alias("names"),
            F.min(f"{facet}_id").alias("lo"),
            F.max(f"{facet}_id").alias("hi"),
        )
        dense.append(
            agg.select(
                (
                    (F.col("rows") - F.col("ids"))
                    + (F.col("rows") - F.col("names"))
                    + F.when((F.col("rows") > 0) & ((F.col("lo") != 1) | (F.col("hi") != F.col("rows"))), 1).otherwise(0)
                ).alias("n")
            )
        )
    checks.append(("dim_keys_dense", _union(dense).agg(F.sum("n").alias("n"))))
    def differs(left: DataFrame, right: DataFrame) -> DataFrame:
        # 1 when the two tables' row counts differ; both counts land in one aggregation.
        signed = left.select(F.lit(1).alias("s")).unionByName(right.select(F.lit(-1).alias("s")))
        return signed.agg(F.when(F.sum("s") != 0, 1).otherwise(0).alias("n"))

    unknown_keys, unknown_items, gold_bad = [], [], []
    for facet in ("genre", "platform", "store"):
        b = t[f"bridge_{facet}"]
        unknown_keys.append(count(b.join(t[f"dim_{facet}"], f"{facet}_id", "left_anti")))
        unknown_items.append(count(b.join(t["dim_items"], "item_id", "left_anti")))
        gold_bad.append(differs(g[f"gold_item_{facet}s"], b))
    gold_bad.append(differs(g["gold_items"], t["dim_items"]))
    checks.append(("bridge_keys_known", _union(unknown_keys).agg(F.sum("n").alias("n"))))
    checks.append(("bridge_items_known", _union(unknown_items).agg(F.sum("n").alias("n"))))
    checks.append(("gold_counts_match", _union(gold_bad).agg(F.sum("n").alias("n"))))
    rows = [df.select(F.lit(name).alias("check_name"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("violations")) for name, df in checks]
    return _union(rows)
