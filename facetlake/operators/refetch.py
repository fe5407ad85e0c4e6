"""Bringing a stored catalogue up to date from freshly landed records.

``stored`` is the bronze table as it is, ``landed`` the records of new fetches with the same columns.
A landed record speaks for its item: every stored copy of the item gives way to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetlake.functions import json_field, json_list_names, nan_to_null
from facetlake.operators.clean import clean_facet_value, eligible, with_list_names
from facetlake.operators.model import CatalogModel
from facetlake.operators.numbering import number_rows
from facetlake.spec import CATALOG, CatalogSpec, FacetSpec


def upsert_records(stored: DataFrame, landed: DataFrame, spec: CatalogSpec = CATALOG) -> DataFrame:
    """All landed records, and the stored ones of items that didn't land; both with their repeats.

    Columns and types are those of ``stored``. A landed record without a key replaces nothing.
    Only the distinct landed keys meet the stored rows, which are otherwise passed through.
    """
    keys = landed.where(F.col(spec.key).isNotNull()).select(spec.key).distinct()
    kept = stored.join(keys, spec.key, "left_anti").select(stored.columns)
    present = set(landed.columns)
    fresh = landed.select(
        *[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in stored.schema.fields]
    )
    return kept.unionByName(fresh)


def _compared(df: DataFrame, spec: CatalogSpec) -> dict[str, Column]:
    """The compared fields as text: equal values give equal text."""
    fields = {c: F.col(c).cast("string") for c in ("name", "released", *spec.measures)}
    fields["rating"] = (nan_to_null("rating") + F.lit(0.0)).cast("string")  # adding zero drops the sign of -0.0
    fields[spec.maturity_source] = json_field(spec.maturity_source, spec.maturity_path)
    for f in spec.facets:
        names = F.coalesce(json_list_names(f.source_column, f.path), F.array().cast("array<string>"))
        fields[f.source_column] = F.to_json(F.array_sort(F.array_distinct(names)), {"ignoreNullFields": "false"})
    return dict(sorted(fields.items()))


def _values(df: DataFrame, spec: CatalogSpec, landed: bool) -> DataFrame:
    """(item_id, field, value, landed) for each record and field; the field '' stands for the item itself."""
    pairs = [F.struct(F.lit("").alias("field"), F.lit(None).cast("string").alias("value"))]
    pairs += [F.struct(F.lit(name).alias("field"), value.alias("value")) for name, value in _compared(df, spec).items()]
    rows = df.select(F.col(spec.key).alias("item_id"), F.explode(F.array(*pairs)).alias("f"))
    return rows.select("item_id", "f.field", "f.value", F.lit(landed).alias("landed"))


def refetch_changes(stored: DataFrame, landed: DataFrame, spec: CatalogSpec = CATALOG) -> DataFrame:
    """(item_id, change, changed_fields) for every landed item that is new or has a value no stored copy has.

    Facet lists are compared as sets of names and the maturity by its label. Values are
    compared one by one, in a grouping that folds repeats before the shuffle, so an item with very many
    copies never gathers in one place.
    """
    landed = landed.where(F.col(spec.key).isNotNull())
    known = stored.join(landed.select(spec.key).distinct(), spec.key, "left_semi")
    values = _values(landed, spec, True).unionByName(_values(known, spec, False))
    unknown = values.groupBy("item_id", "field", "value").agg(F.bool_and("landed").alias("unknown")).where("unknown")
    fields = unknown.groupBy("item_id").agg(F.array_sort(F.collect_set("field")).alias("fields"))
    new = F.array_contains("fields", "")
    return fields.select(
        "item_id",
        F.when(new, "new").otherwise("changed").alias("change"),
        F.when(new, "").otherwise(F.array_join("fields", ",")).alias("changed_fields"),
    )


def landed_facet_values(landed: DataFrame, spec: CatalogSpec = CATALOG) -> DataFrame:
    """(facet, value_name, run_id): the cleaned facet values of landed records and the first run that has each.

    ``landed`` has the facet lists and the ``run_id``. As in the item tables, a record counts only if none of its lists is
    missing or empty.
    """
    lists = with_list_names(landed.select("run_id", *[f.source_column for f in spec.facets]), spec).where(eligible(spec))

    def named(facet: FacetSpec):
        return lambda n: F.struct(F.lit(facet.name).alias("facet"), clean_facet_value(n, facet).alias("value_name"))

    values = [F.transform(f.names_column, named(f)) for f in spec.facets]
    rows = lists.select("run_id", F.explode(F.concat(*values)).alias("v")).select("run_id", "v.*")
    return rows.where("value_name is not null").groupBy("facet", "value_name").agg(F.min("run_id").alias("run_id"))


def extend_dimensions(model: CatalogModel, landed: DataFrame) -> DataFrame:
    """(facet, value_name, value_id, is_new): the model's facet keys, and further ones for values that landed first.

    Existing keys stay. New values are numbered on from the facet's highest key, by the run that landed them first, then
    by name.
    """
    dims = None
    for f in model.spec.facets:
        dim = model.dim(f.name).select(F.lit(f.name).alias("facet"), F.col(f.value_column).alias("value_name"), F.col(f.key_column).alias("value_id"))
        dims = dim if dims is None else dims.unionByName(dim)
    fresh = landed_facet_values(landed, model.spec).join(dims, ["facet", "value_name"], "left_anti")
    numbered = number_rows(fresh, [F.col("run_id").asc(), F.col("value_name").asc()], group=["facet"], name="step", label="new-values")
    highest = dims.groupBy("facet").agg(F.max("value_id").alias("highest"))  # one row a facet
    value_id = (F.coalesce("highest", F.lit(0)) + F.col("step")).cast("int").alias("value_id")
    added = numbered.join(F.broadcast(highest), "facet", "left").select("facet", "value_name", value_id, F.lit(True).alias("is_new"))
    return dims.withColumn("is_new", F.lit(False)).unionByName(added)
