"""Reading the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``; Spark prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_records")


def catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_pages")


def dashboard_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_selections")
