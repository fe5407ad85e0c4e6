"""Storage layers of the lakehouse: bronze, silver and gold folders of Parquet tables.

A table lives at ``<base>/<layer>/<name>`` and is replaced whole on each write.  Writes count
their rows with an ``Observation`` (no second pass over the data) and report the stored size
from the file listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")


def layer_path(base: str, layer: str, name: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return f"{base.rstrip('/')}/{layer}/{name}"


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the Parquet data files under ``path`` (listing only, contents unread)."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    row = listing.agg(F.sum("length").alias("n")).first()
    return int(row["n"] or 0)


def write_counted(df: DataFrame, target: str) -> int:
    """Writes ``df`` to ``target``, replacing it, and returns the rows written."""
    written = Observation("written")
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(target)
    return int(written.get["rows"])


def layer_write(
    df: DataFrame,
    base: str,
    layer: str,
    name: str,
    partition_by: list[str] | None = None,
    report_bytes: bool = True,
) -> DataFrame:
    """Replaces table ``name`` in ``layer``; returns one row of layer, table_name, rows, bytes.

    An unknown layer is refused before anything is written.  The stored size needs a listing
    of the written files; callers that only report rows skip it (bytes is then null).
    """
    target = layer_path(base, layer, name)
    obs = Observation(f"write-{layer}-{name}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    rows = int(obs.get["rows"])
    size = stored_bytes(df.sparkSession, target) if report_bytes else None
    return df.sparkSession.createDataFrame(
        [(layer, name, rows, size)], "layer string, table_name string, rows bigint, bytes bigint"
    )


def layer_read(spark: SparkSession, base: str, layer: str, name: str) -> DataFrame:
    """Every row of table ``name`` in ``layer`` with its stored columns; missing tables fail."""
    return spark.read.parquet(layer_path(base, layer, name))


GOLD_TABLES = ("gold_items", "gold_item_genres", "gold_item_platforms", "gold_item_stores")


def export_tables(spark: SparkSession, base: str, serving: str, tables: tuple[str, ...] = GOLD_TABLES) -> DataFrame:
    """Copies gold tables to a serving folder, replacing earlier copies; rows and bytes per table.

    Executors read and write the files directly; nothing passes through the driver.
    """
    reports = []
    for name in tables:
        src = layer_read(spark, base, "gold", name)
        target = f"{serving.rstrip('/')}/{name}"
        obs = Observation(f"export-{name}")
        src.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(target)
        reports.append((name, int(obs.get["rows"]), stored_bytes(spark, target)))
    return spark.createDataFrame(reports, "table_name string, rows bigint, bytes bigint")


def serving_views(spark: SparkSession, base: str, tables: tuple[str, ...] = GOLD_TABLES) -> DataFrame:
    """Registers each gold table as a temporary view of the same name; rows per view."""
    counts = []
    for name in tables:
        layer_read(spark, base, "gold", name).createOrReplaceTempView(name)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("view_name", F.col("rows").cast("bigint"))
