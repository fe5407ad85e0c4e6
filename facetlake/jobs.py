"""Named jobs over a data folder holding the landed tables.

Each job takes a Spark session and the folder holding ``catalog_records.parquet`` (and, where
needed, ``catalog_pages.parquet`` and ``dashboard_selections.parquet``) and returns a
DataFrame.  Dashboard jobs accept the four filter patterns as keyword arguments; ``%`` means
"all".  These are the entry points a scheduler or notebook calls; the operators they compose
live in ``facetlake.operators``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from facetlake.operators import panels
from facetlake.operators.filters import (
    cross_filter as _cross_filter,
    facet_value_counts as _facet_value_counts,
    filter_by_attribute as _filter_by_attribute,
    filter_by_facet as _filter_by_facet,
    filter_by_year as _filter_by_year,
    restrict_to_top_values as _restrict_to_top_values,
    selected_rows,
)
from facetlake.operators.model import CatalogModel
from facetlake.sources.tables import catalog_records, table_path
from facetlake.spec import ALL, FilterState

_MODELS: dict[tuple, CatalogModel] = {}


def _listing_signature(spark: SparkSession, path: str) -> int:
    """A hash of the table's file names, sizes and modification times (file contents unread).

    The files' hashes are added up as decimals, since the sum of a few 64-bit hashes leaves the range of a long.
    """
    from pyspark.sql import functions as F

    listing = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    file_hash = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    row = listing.agg(F.sum(file_hash).alias("h")).first()
    return int(row["h"] or 0)


def catalog_model(spark: SparkSession, data_dir: str, refresh: bool = False) -> CatalogModel:
    """The silver/gold model of the folder's bronze records, materialised once per version.

    The model is written under the checkpoint folder the first time a session asks for it,
    and reused by every later job while the bronze files are unchanged, just as dashboard
    queries read gold tables that a refresh wrote.  ``refresh`` forces a rebuild.
    """
    path = table_path(data_dir, "catalog_records")
    key = (spark.sparkContext.applicationId, path, _listing_signature(spark, path))
    if refresh or key not in _MODELS:
        _MODELS[key] = CatalogModel(catalog_records(spark, data_dir)).materialize()
    return _MODELS[key]


def _state(year, genre, platform, maturity) -> FilterState:
    return FilterState(year=year, genre=genre, platform=platform, maturity=maturity)


# ---- landing API pages ----------------------------------------------------------------------


def _pages(spark: SparkSession, data_dir: str):
    from facetlake.sources.pages import read_pages

    return read_pages(spark, table_path(data_dir, "catalog_pages"))


def paged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.sources import pages as P

    return P.paged_records(_pages(spark, data_dir))


def land_pages_to_bronze(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Lands the pages as a bronze table (``target`` or a new folder) and returns it."""
    from facetlake.session import scratch_path
    from facetlake.sources import pages as P

    target = target or scratch_path(spark, "bronze")
    rows = P.write_bronze(_pages(spark, data_dir), target)
    logging.getLogger(__name__).info("%d records landed at %s", rows, target)
    return spark.read.parquet(target)


def page_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.sources import pages as P

    return P.page_run_audit(_pages(spark, data_dir))


def serialize_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.sources import pages as P

    return P.serialize_nested(P.paged_records(_pages(spark, data_dir)))


def infer_record_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.sources import pages as P

    return P.infer_record_table(P.paged_records(_pages(spark, data_dir)))


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.sources import pages as P

    return P.parse_release_dates(P.paged_records(_pages(spark, data_dir)))


def page_attempt_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.sources import pages as P

    return P.page_attempt_latency(_pages(spark, data_dir))


# ---- bringing the stored catalogue up to date -----------------------------------------------


def catalog_upsert(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The bronze table with the landed pages merged in, written to ``target`` or a new folder.

    The stored table is left as it is, so a failed job loses nothing; readers switch to the new folder.
    """
    from facetlake.operators.refetch import upsert_records
    from facetlake.session import scratch_path
    from facetlake.sources.lake import write_counted

    target = target or scratch_path(spark, "bronze-updated")
    rows = write_counted(upsert_records(_bronze(spark, data_dir), land_pages_to_bronze(spark, data_dir)), target)
    logging.getLogger(__name__).info("%d records in the updated bronze table at %s", rows, target)
    return spark.read.parquet(target)


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the landed pages would change in the stored bronze table."""
    from facetlake.operators.refetch import refetch_changes as changes

    return changes(_bronze(spark, data_dir), land_pages_to_bronze(spark, data_dir))


def extend_dimensions(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Writes the three facet dimensions, extended by what landed, into the silver layer and returns them as one table."""
    from pyspark.sql import functions as F

    from facetlake.operators.refetch import extend_dimensions as extend
    from facetlake.session import stash
    from facetlake.sources.lake import layer_write
    from facetlake.sources.pages import landed_facet_lists

    model = catalog_model(spark, data_dir)
    lists = landed_facet_lists(_pages(spark, data_dir), tuple(f.source_column for f in model.spec.facets))
    extended, lake = stash(extend(model, lists), "extended-dimensions"), _lake(spark, base)
    for f in model.spec.facets:
        dim = extended.where(F.col("facet") == f.name)
        dim = dim.select(F.col("value_id").alias(f.key_column), F.col("value_name").alias(f.value_column))
        layer_write(dim, lake, "silver", f"dim_{f.name}", report_bytes=False)
    return extended


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators.history import metric_history as history

    return history(_bronze(spark, data_dir))


# ---- bronze parsing and cleaning steps -----------------------------------------------------


def _bronze(spark: SparkSession, data_dir: str):
    return catalog_records(spark, data_dir)


def drop_all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the bronze columns that hold no value in any row."""
    from facetlake.operators.clean import all_null_columns

    names = all_null_columns(_bronze(spark, data_dir))
    return spark.createDataFrame([(n,) for n in names], "column_name string")


def drop_listed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators.clean import drop_listed_columns as drop
    from facetlake.spec import CATALOG

    return drop(_bronze(spark, data_dir), CATALOG.unused_columns)


def json_list_names(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators.clean import with_list_names

    b = _bronze(spark, data_dir).select("id", "genres", "platforms", "stores")
    return with_list_names(b).select("id", "genre_names", "platform_names", "store_names")


def json_field(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators.clean import maturity_raw

    return _bronze(spark, data_dir).select("id", maturity_raw().alias("esrb_name"))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from facetlake.functions import parse_date_strict

    b = _bronze(spark, data_dir)
    return b.select("id", F.col("released").alias("released_text"), parse_date_strict("released").alias("released"))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.functions import blank_to_null as blank
    from facetlake.operators.clean import maturity_raw

    b = _bronze(spark, data_dir)
    return b.select("id", blank("slug").alias("slug"), blank("name").alias("name"), blank(maturity_raw()).alias("esrb_name"))


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.functions import nan_to_null as nan

    return _bronze(spark, data_dir).select("id", nan("rating").alias("rating"))


def remap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    from facetlake.functions import remap_exact
    from facetlake.functions import json_list_names as list_names
    from facetlake.spec import CATALOG

    platform = CATALOG.facet("platform")
    aliases = platform.aliases
    b = _bronze(spark, data_dir).select("id", list_names(platform.source_column, platform.path).alias("platform_names"))
    b = b.where(F.col("platform_names").isNotNull())
    return b.select("id", F.transform("platform_names", lambda n: remap_exact(n, aliases)).alias("platform_names"))


def fill_default(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators.clean import maturity_clean, maturity_raw

    return _bronze(spark, data_dir).select("id", maturity_clean(maturity_raw()).alias("maturity"))


def explode_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators.clean import explode_facets as explode, with_list_names

    flat = explode(with_list_names(_bronze(spark, data_dir).select("id", "genres", "platforms", "stores")))
    return flat.select("id", "genre_name", "platform_name", "store_name")


def clean_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators.clean import clean_flat as flat

    return flat(_bronze(spark, data_dir))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators.clean import dedup_by_key as dedup, facet_versions

    return dedup(facet_versions(_bronze(spark, data_dir)))


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators.clean import dedup_audit as audit

    return audit(_bronze(spark, data_dir))


# ---- data-quality audits --------------------------------------------------------------------


def validate_bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offending bronze values, written as a quarantine table and read back."""
    from facetlake.operators.quality import validate_bronze_records as validate
    from facetlake.session import scratch_path

    target = scratch_path(spark, "quarantine")
    validate(_bronze(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def dropped_items_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators.quality import dropped_items_audit as audit

    return audit(_bronze(spark, data_dir))


def bronze_conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators.quality import bronze_conflicting_copies as conflicts

    return conflicts(_bronze(spark, data_dir))


def facet_links_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators.quality import facet_links_keep_empty as links

    return links(_bronze(spark, data_dir))


# ---- silver ---------------------------------------------------------------------------------


def dim_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_model(spark, data_dir).dim_items


def dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_model(spark, data_dir).dim("genre")


def dim_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_model(spark, data_dir).dim("platform")


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_model(spark, data_dir).dim("store")


def fact_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_model(spark, data_dir).fact_metrics


def bridge_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_model(spark, data_dir).bridge("genre")


def bridge_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_model(spark, data_dir).bridge("platform")


def bridge_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_model(spark, data_dir).bridge("store")


# ---- gold -----------------------------------------------------------------------------------


def gold_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_model(spark, data_dir).gold_items


def gold_item_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_model(spark, data_dir).gold_links("genre")


def gold_item_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_model(spark, data_dir).gold_links("platform")


def gold_item_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_model(spark, data_dir).gold_links("store")


# ---- filters --------------------------------------------------------------------------------


def filter_by_facet(spark: SparkSession, data_dir: str, facet: str = "genre", pattern: str | None = ALL) -> DataFrame:
    return _filter_by_facet(catalog_model(spark, data_dir), facet, pattern)


def filter_by_attribute(spark: SparkSession, data_dir: str, pattern: str | None = ALL) -> DataFrame:
    return _filter_by_attribute(catalog_model(spark, data_dir), pattern)


def filter_by_year(spark: SparkSession, data_dir: str, pattern: str | None = ALL) -> DataFrame:
    return _filter_by_year(catalog_model(spark, data_dir), pattern)


def cross_filter(
    spark: SparkSession, data_dir: str, year=ALL, genre=ALL, platform=ALL, maturity=ALL, skip: str | None = None
) -> DataFrame:
    return _cross_filter(catalog_model(spark, data_dir), _state(year, genre, platform, maturity), skip)


def restrict_to_top_values(spark: SparkSession, data_dir: str, facet: str = "genre", n: int = 10) -> DataFrame:
    return _restrict_to_top_values(catalog_model(spark, data_dir), facet, n)


def facet_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facet_value_counts(catalog_model(spark, data_dir))


def item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item: gold attributes, release-year text and sorted genre, platform and
    store arrays; the table every dashboard panel reads."""
    return catalog_model(spark, data_dir).profile


# ---- dashboard panels -----------------------------------------------------------------------


def year_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.year_options(catalog_model(spark, data_dir))


def genre_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.facet_options(catalog_model(spark, data_dir), "genre")


def platform_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.facet_options(catalog_model(spark, data_dir), "platform")


def maturity_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.maturity_options(catalog_model(spark, data_dir))


def _rows(model, year, genre, platform, maturity, skip=None):
    return selected_rows(model, _state(year, genre, platform, maturity), skip)


def kpis(spark: SparkSession, data_dir: str, year=ALL, genre=ALL, platform=ALL, maturity=ALL) -> DataFrame:
    m = catalog_model(spark, data_dir)
    return panels.kpis(_rows(m, year, genre, platform, maturity))


def kpis_unweighted(spark: SparkSession, data_dir: str, year=ALL, genre=ALL, platform=ALL, maturity=ALL) -> DataFrame:
    m = catalog_model(spark, data_dir)
    return panels.kpis(_rows(m, year, genre, platform, maturity), weighted=False)


def approx_kpis(spark: SparkSession, data_dir: str, year=ALL, genre=ALL, platform=ALL, maturity=ALL) -> DataFrame:
    m = catalog_model(spark, data_dir)
    return panels.approx_kpis(_rows(m, year, genre, platform, maturity))


def top_genres(spark: SparkSession, data_dir: str, year=ALL, genre=ALL, platform=ALL, maturity=ALL) -> DataFrame:
    m = catalog_model(spark, data_dir)
    return panels.top_facet(_rows(m, year, genre, platform, maturity, skip="genre"), "genre")


def top_platforms(spark: SparkSession, data_dir: str, year=ALL, genre=ALL, platform=ALL, maturity=ALL) -> DataFrame:
    m = catalog_model(spark, data_dir)
    return panels.top_facet(_rows(m, year, genre, platform, maturity, skip="platform"), "platform")


def top_stores(spark: SparkSession, data_dir: str, year=ALL, genre=ALL, platform=ALL, maturity=ALL) -> DataFrame:
    m = catalog_model(spark, data_dir)
    return panels.top_facet(_rows(m, year, genre, platform, maturity), "store")


def facet_matrix(spark: SparkSession, data_dir: str, year=ALL, genre=ALL, platform=ALL, maturity=ALL) -> DataFrame:
    m = catalog_model(spark, data_dir)
    return panels.facet_matrix(_rows(m, year, genre, platform, maturity), m)


def items_per_year(spark: SparkSession, data_dir: str, year=ALL, genre=ALL, platform=ALL, maturity=ALL) -> DataFrame:
    m = catalog_model(spark, data_dir)
    return panels.items_per_year(_rows(m, year, genre, platform, maturity, skip="year"))


def rating_histogram(spark: SparkSession, data_dir: str, year=ALL, genre=ALL, platform=ALL, maturity=ALL) -> DataFrame:
    m = catalog_model(spark, data_dir)
    return panels.rating_histogram(_rows(m, year, genre, platform, maturity))


def median_by_facet_pair(
    spark: SparkSession, data_dir: str, year=ALL, genre=ALL, platform=ALL, maturity=ALL
) -> DataFrame:
    m = catalog_model(spark, data_dir)
    return panels.median_by_facet_pair(_rows(m, year, genre, platform, maturity), m)


def approx_median_by_facet_pair(
    spark: SparkSession, data_dir: str, year=ALL, genre=ALL, platform=ALL, maturity=ALL
) -> DataFrame:
    m = catalog_model(spark, data_dir)
    return panels.median_by_facet_pair(_rows(m, year, genre, platform, maturity), m, approximate=True)


def metric_scatter(spark: SparkSession, data_dir: str, year=ALL, genre=ALL, platform=ALL, maturity=ALL) -> DataFrame:
    m = catalog_model(spark, data_dir)
    return panels.metric_scatter(_rows(m, year, genre, platform, maturity))


def top_items(spark: SparkSession, data_dir: str, year=ALL, genre=ALL, platform=ALL, maturity=ALL) -> DataFrame:
    m = catalog_model(spark, data_dir)
    return panels.top_items(_rows(m, year, genre, platform, maturity))


# ---- batches over stored selections ---------------------------------------------------------

_PLANS: dict[tuple, tuple] = {}


def _selections(spark: SparkSession, data_dir: str):
    from facetlake.sources.tables import dashboard_selections

    return dashboard_selections(spark, data_dir)


def _batch_inputs(spark: SparkSession, data_dir: str, skip: str | None = None):
    """The model, the selections and their state plan, the plan shared per table version.

    Every panel of a batch over the same selections and filters reads the same
    (state, item) pairs, so they are computed once per version of both tables.
    """
    from facetlake.operators import selections as S
    from facetlake.spec import FILTERS

    model = catalog_model(spark, data_dir)
    sel = _selections(spark, data_dir)
    filters = tuple(f for f in FILTERS if f != skip)
    path = table_path(data_dir, "dashboard_selections")
    key = (
        spark.sparkContext.applicationId,
        _listing_signature(spark, table_path(data_dir, "catalog_records")),
        path,
        _listing_signature(spark, path),
        filters,
    )
    if key not in _PLANS:
        _PLANS[key] = S.plan_states(model, sel, filters)
    return model, sel, _PLANS[key]


def selection_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted filter states that select no item, and which filter, if dropped, would bring items back."""
    from facetlake.operators.dead_ends import selection_dead_ends as dead_ends

    return dead_ends(catalog_model(spark, data_dir), _selections(spark, data_dir))


def kpis_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators import selections as S

    model, sel, plan = _batch_inputs(spark, data_dir)
    return S.kpis_by_selection(model, sel, plan=plan)


def kpis_unweighted_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch headline figures where every selected item counts once in the medians."""
    from facetlake.operators import selections as S

    model, sel, plan = _batch_inputs(spark, data_dir)
    return S.kpis_by_selection(model, sel, weighted=False, plan=plan)


def top_genres_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators import selections as S

    model, sel, plan = _batch_inputs(spark, data_dir, skip="genre")
    return S.top_facet_by_selection(model, sel, "genre", plan=plan)


def top_platforms_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators import selections as S

    model, sel, plan = _batch_inputs(spark, data_dir, skip="platform")
    return S.top_facet_by_selection(model, sel, "platform", plan=plan)


def top_stores_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators import selections as S

    model, sel, plan = _batch_inputs(spark, data_dir)
    return S.top_facet_by_selection(model, sel, "store", plan=plan)


def items_per_year_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators import selections as S

    model, sel, plan = _batch_inputs(spark, data_dir, skip="year")
    return S.items_per_year_by_selection(model, sel, plan=plan)


def rating_histogram_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators import selections as S

    model, sel, plan = _batch_inputs(spark, data_dir)
    return S.rating_histogram_by_selection(model, sel, plan=plan)


def facet_matrix_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators import selections as S

    model, sel, plan = _batch_inputs(spark, data_dir)
    return S.facet_matrix_by_selection(model, sel, plan=plan)


def median_by_facet_pair_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators import selections as S

    model, sel, plan = _batch_inputs(spark, data_dir)
    return S.median_by_facet_pair_by_selection(model, sel, plan=plan)


def top_items_by_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.operators import selections as S

    model, sel, plan = _batch_inputs(spark, data_dir)
    return S.top_items_by_selection(model, sel, plan=plan)


# ---- storage layers and the medallion refresh -----------------------------------------------


def _lake(spark: SparkSession, base: str | None) -> str:
    from facetlake.session import scratch_path

    return base or scratch_path(spark, "lake")


def layer_write(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Writes the bronze records into the bronze layer as ``bronze_records``."""
    from facetlake.sources.lake import layer_write as write

    return write(catalog_records(spark, data_dir), _lake(spark, base), "bronze", "bronze_records")


def layer_read(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Writes the bronze records into a layer and reads them back."""
    from facetlake.sources.lake import layer_read as read, layer_write as write

    lake = _lake(spark, base)
    write(catalog_records(spark, data_dir), lake, "bronze", "bronze_records")
    return read(spark, lake, "bronze", "bronze_records")


def bronze_to_silver(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    from facetlake.plans.medallion import bronze_to_silver as run

    return run(catalog_records(spark, data_dir), _lake(spark, base))


def silver_to_gold(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    from facetlake.plans.medallion import bronze_to_silver as silver, silver_to_gold as gold

    lake = _lake(spark, base)
    silver(catalog_records(spark, data_dir), lake)
    return gold(spark, lake)


def medallion_refresh(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    from facetlake.plans.medallion import medallion_refresh as run

    return run(catalog_records(spark, data_dir), _lake(spark, base))


_LAKES: dict[tuple, str] = {}


def refreshed_lake(spark: SparkSession, data_dir: str) -> str:
    """A lake holding a medallion refresh of the folder's bronze records, made once per version.

    Exporting, serving and checking the gold tables all start from a refresh; they share one
    while the bronze files are unchanged.
    """
    from facetlake.plans.medallion import medallion_refresh as run

    path = table_path(data_dir, "catalog_records")
    key = (spark.sparkContext.applicationId, path, _listing_signature(spark, path))
    if key not in _LAKES:
        lake = _lake(spark, None)
        run(catalog_records(spark, data_dir), lake).collect()
        _LAKES[key] = lake
    return _LAKES[key]


def export_gold_tables(spark: SparkSession, data_dir: str, serving: str | None = None) -> DataFrame:
    from facetlake.session import scratch_path
    from facetlake.sources.lake import export_tables

    return export_tables(spark, refreshed_lake(spark, data_dir), serving or scratch_path(spark, "serving"))


def serving_views(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.sources.lake import serving_views as register

    return register(spark, refreshed_lake(spark, data_dir))


def silver_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from facetlake.plans.medallion import integrity_report

    return integrity_report(spark, refreshed_lake(spark, data_dir))


# ---- streams --------------------------------------------------------------------------------


def stream_pages_to_bronze(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Runs the landing stream over the folder's page table until it is drained.

    Returns the bronze table the stream wrote.  The checkpoint lives beside it, so calling
    again with the same ``root`` resumes instead of starting over.
    """
    from facetlake.session import scratch_path
    from facetlake.streaming.pages_stream import bronze_table, start_pages_stream

    root = root or scratch_path(spark, "pages-stream")
    query = start_pages_stream(
        spark, data_dir, f"{root}/bronze", f"{root}/checkpoint", files_per_trigger=1, path_glob="catalog_pages.parquet"
    )
    query.awaitTermination()
    return bronze_table(spark, f"{root}/bronze")


def stream_selection_kpis(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Answers the folder's stored selections as a stream; returns the results table."""
    from facetlake.session import scratch_path
    from facetlake.streaming.selections_stream import results_table, start_selection_stream

    root = root or scratch_path(spark, "selections-stream")
    model = catalog_model(spark, data_dir)
    query = start_selection_stream(
        spark,
        data_dir,
        model,
        f"{root}/results",
        f"{root}/checkpoint",
        files_per_trigger=1,
        path_glob="dashboard_selections.parquet",
    )
    query.awaitTermination()
    return results_table(spark, f"{root}/results")


def dashboard_refresh(spark: SparkSession, data_dir: str, year=ALL, genre=ALL, platform=ALL, maturity=ALL) -> DataFrame:
    """Every dashboard panel for one filter state, as (panel, position, row JSON)."""
    from facetlake.plans.dashboard import dashboard_refresh as refresh

    return refresh(catalog_model(spark, data_dir), _state(year, genre, platform, maturity))
