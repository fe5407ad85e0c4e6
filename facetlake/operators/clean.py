"""Bronze cleaning: from landed records to the flat relation and its parts.

The flat relation has one row per item, genre, platform and store.  It is the documented
meaning of the silver tables, but it multiplies every record by the product of its list
sizes, so the silver model (``facetlake.operators.model``) never materialises it: it explodes
each list on its own.  The operators here expose every cleaning step so that each can be used
and checked separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from facetlake.functions import (
    blank_to_null,
    fill_default,
    json_field,
    json_list_names,
    nan_to_null,
    parse_date_strict,
    remap_exact,
)
from facetlake.spec import CATALOG, CatalogSpec

FLAT_KEY = ("id", "genre_name", "platform_name", "store_name")


# Order in which the cleaned values of two copies of an item are compared, after the source
# update time, to decide which copy survives.  The item tables use the same order.
PREFERENCE = (
    "slug",
    "name",
    "released",
    "tba",
    "esrb_name",
    "rating",
    "ratings_count",
    "reviews_text_count",
    "added",
    "playtime",
    "reviews_count",
)


def all_null_columns(df: DataFrame) -> list[str]:
    """Names of the columns that hold no value in any row (NaN counts as no value).

    One aggregation computes every column's count of values; only that single row of counts
    reaches the driver.
    """
    counts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c), c)
        counts.append(F.count(c).alias(f.name))
    row = df.agg(*counts).first()
    return [name for name in df.columns if row[name] == 0]


def drop_all_null_columns(df: DataFrame) -> DataFrame:
    """The table without the columns that are null (or NaN) in every row."""
    return df.drop(*all_null_columns(df))


def drop_listed_columns(df: DataFrame, names: tuple[str, ...] | list[str]) -> DataFrame:
    """Removes the named columns, skipping names that are absent."""
    present = set(df.columns)
    return df.drop(*[n for n in names if n in present])


def with_list_names(df: DataFrame, spec: CatalogSpec = CATALOG) -> DataFrame:
    """Adds ``<facet>_names`` arrays parsed from each facet's JSON list (raw names).

    Arrays that the table already has, as that of ``facetlake.operators.model.parse_records``, are kept.
    """
    return df.withColumns(
        {f.names_column: json_list_names(f.source_column, f.path) for f in spec.facets if f.names_column not in df.columns}
    )


def eligible(spec: CatalogSpec = CATALOG) -> Column:
    """A record feeds the item tables only when every facet list is a non-empty JSON array.

    Elements with null or blank names still count; a null, malformed or empty list removes
    the whole record (and its other lists) from the item tables.
    """
    cond = F.lit(True)
    for f in spec.facets:
        cond = cond & F.coalesce(F.array_size(F.col(f.names_column)) > 0, F.lit(False))
    return cond


def explode_facets(df: DataFrame, spec: CatalogSpec = CATALOG, keep_empty: bool = False) -> DataFrame:
    """One row per combination of a record's facet list elements (inner explodes).

    Expects the ``<facet>_names`` arrays of ``with_list_names``.  With ``keep_empty`` a null or
    empty list yields one null value instead of removing the record.
    """
    gen = F.explode_outer if keep_empty else F.explode
    out = df
    for f in spec.facets:
        out = out.withColumn(f.value_column, gen(F.col(f.names_column)))
    return out.drop(*[f.names_column for f in spec.facets])


def maturity_raw(spec: CatalogSpec = CATALOG) -> Column:
    """The maturity label as written in the record's JSON object, unchanged."""
    return json_field(spec.maturity_source, spec.maturity_path)


def maturity_clean(raw: Column | str, spec: CatalogSpec = CATALOG) -> Column:
    """Blank, missing or sentinel labels become the default label."""
    return fill_default(raw, spec.maturity_default, spec.maturity_sentinels)


def clean_facet_value(col: Column | str, facet) -> Column:
    """A facet value after blank-to-null and the facet's exact aliases."""
    v = blank_to_null(col)
    return remap_exact(v, facet.aliases) if facet.aliases else v


def _clean_scalars(df: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Cleans the item's own columns: text blanks, strict date, NaN ratings, maturity."""
    exprs = {c: blank_to_null(c) for c in ("slug", "name") if c in df.columns}
    exprs["esrb_name"] = maturity_clean(maturity_raw(spec), spec)
    if "released" in df.columns:
        exprs["released"] = parse_date_strict("released")
    for f in df.schema.fields:
        if f.name in spec.measures and isinstance(f.dataType, (DoubleType, FloatType)):
            exprs[f.name] = nan_to_null(f.name)
    return df.withColumns(exprs)


FLAT_COLUMNS = (
    "id",
    "slug",
    "name",
    "released",
    "tba",
    "rating",
    "ratings_count",
    "reviews_text_count",
    "added",
    "playtime",
    "reviews_count",
    "genre_name",
    "platform_name",
    "store_name",
    "esrb_name",
)


def _value_set(facet) -> Column:
    """The distinct cleaned values of a record's facet list, in order."""
    return F.array_sort(F.array_distinct(F.transform(facet.names_column, lambda n: clean_facet_value(n, facet))))


def facet_versions(bronze: DataFrame, spec: CatalogSpec = CATALOG) -> DataFrame:
    """One row per item and distinct combination of its three sets of cleaned facet values.

    Copies of an item mostly carry the same lists, so they are folded here, before the lists are
    multiplied out.  ``attrs`` holds the newest copy's cleaned attributes (then the largest
    values), ``flat_rows`` the rows that all folded copies have in the flat relation, and
    ``versions`` how many combinations the item has.
    """
    fresh = F.col(spec.freshness) if spec.freshness in bronze.columns else F.lit(None).cast("string")
    df = _clean_scalars(with_list_names(bronze.withColumn("_fresh", fresh), spec).where(eligible(spec)), spec)
    names = [f.names_column for f in spec.facets]
    rows = F.lit(1).cast("bigint")
    for n in names:
        rows = rows * F.size(n)
    sets = [_value_set(f).alias(f.names_column) for f in spec.facets]
    attrs = F.struct("_fresh", *[c for c in PREFERENCE if c in df.columns])
    folded = df.select(spec.key, attrs.alias("attrs"), rows.alias("flat_rows"), *sets)
    folded = folded.groupBy(spec.key, *names).agg(F.max("attrs").alias("attrs"), F.sum("flat_rows").alias("flat_rows"))
    return folded.withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy(spec.key)))


def dedup_by_key(versions: DataFrame, spec: CatalogSpec = CATALOG) -> DataFrame:
    """The flat relation with one row per item, genre, platform and store (nulls equal).

    ``versions`` is as from ``facet_versions``.  An item with one version has distinct rows as
    soon as its sets are multiplied out; only the others are compared row by row, where the newest
    copy wins as in the item tables.  All columns of a row come from one copy.
    """
    single = explode_facets(versions.where("versions = 1"), spec).select(*FLAT_KEY, "attrs")
    several = explode_facets(versions.where("versions > 1"), spec).groupBy(*FLAT_KEY).agg(F.max("attrs").alias("attrs"))
    flat = single.unionByName(several)
    return flat.select(*[c if c in FLAT_KEY else F.col(f"attrs.{c}").alias(c) for c in FLAT_COLUMNS])


def clean_flat(bronze: DataFrame, spec: CatalogSpec = CATALOG) -> DataFrame:
    """The whole flat cleaning, deduplicated, with the documented column order."""
    return dedup_by_key(facet_versions(bronze, spec), spec)


def dedup_audit(bronze: DataFrame, spec: CatalogSpec = CATALOG) -> DataFrame:
    """One row: flat rows before and after deduplication, and how many were removed.

    Rows before follow from the sizes of the lists, and so do the rows left of an item with one
    version; only items with several are multiplied out to count what they have in common.
    """
    versions = facet_versions(bronze, spec)
    names = [f.names_column for f in spec.facets]
    one = F.col("versions") == 1
    cells = F.lit(1).cast("bigint")
    for n in names:
        cells = cells * F.size(n)
    blank = F.array(F.lit(None).cast("string"))
    flat = versions.select(
        spec.key, "flat_rows", F.when(one, cells).otherwise(1).alias("cells"), *[F.when(one, blank).otherwise(F.col(n)).alias(n) for n in names]
    )
    first = F.lit(True)
    for f in spec.facets:
        flat = flat.select("*", F.posexplode(f.names_column).alias(f"{f.name}_at", f.value_column)).drop(f.names_column)
        first = first & (F.col(f"{f.name}_at") == 0)
    per_key = flat.groupBy(*FLAT_KEY).agg(F.max("cells").alias("cells"), F.sum(F.when(first, F.col("flat_rows"))).alias("flat_rows"))
    return per_key.agg(
        F.coalesce(F.sum("flat_rows"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("cells"), F.lit(0)).cast("bigint").alias("rows_after"),
    ).withColumn("removed", F.col("rows_before") - F.col("rows_after"))
