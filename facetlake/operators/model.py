"""The silver and gold model of a catalogue, built from bronze records that are parsed once.

One aggregation of the eligible records yields the surviving version of each item (its cleaned
attributes and measures); a single explode turns each record into one *link entry* per facet
value, whose distinct rows are the item-value links.  This replaces the cross product of the
three lists, which multiplies each record by genres x platforms x stores, with their sum.

``facts`` holds both.  ``materialize`` writes the parsed records, and then the facts as Parquet
partitioned by kind, under the checkpoint folder, so that the item table and each link table
become pruned scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetlake.functions import blank_to_null, nan_to_null, parse_date_strict
from facetlake.operators.clean import (
    PREFERENCE,
    clean_facet_value,
    eligible,
    maturity_clean,
    maturity_raw,
    with_list_names,
)
from facetlake.session import scratch_path
from facetlake.spec import CATALOG, CatalogSpec

ITEM_KIND = 0

ITEM_COLUMNS = (
    "item_id",
    "slug",
    "name",
    "released",
    "tba",
    "maturity",
    "rating",
    "ratings_count",
    "reviews_text_count",
    "added",
    "playtime",
    "reviews_count",
)


def _facet_kind(spec: CatalogSpec, facet: str) -> int:
    return 1 + [f.name for f in spec.facets].index(facet)


def with_missing_columns(bronze: DataFrame, spec: CatalogSpec = CATALOG) -> DataFrame:
    """Adds, as nulls, the columns the model reads but the table lacks.

    A column that was empty in every row may have been dropped before cleaning; the model
    then treats it as null instead of failing.
    """
    types = {"tba": "boolean", "rating": "double"}
    wanted = [spec.key, *spec.attributes, *spec.measures, spec.maturity_source, spec.freshness]
    wanted += [f.source_column for f in spec.facets]
    present = set(bronze.columns)
    missing = {}
    for c in wanted:
        if c not in present:
            t = types.get(c, "bigint" if c in spec.measures else "string")
            missing[c] = F.lit(None).cast(t)
    return bronze.withColumns(missing) if missing else bronze


def parse_records(bronze: DataFrame, spec: CatalogSpec = CATALOG) -> DataFrame:
    """The columns the item tables are made from, with each facet's JSON list parsed into its raw names."""
    wanted = [spec.key, *spec.attributes, *spec.measures, spec.maturity_source, spec.freshness]
    parsed = with_list_names(with_missing_columns(bronze, spec), spec)
    return parsed.select(*wanted, *[f.names_column for f in spec.facets])


def build_facts(bronze: DataFrame, spec: CatalogSpec = CATALOG) -> DataFrame:
    """(kind, item_id, value, attrs): one row per surviving item and per distinct link.

    kind 0 rows carry the surviving copy's cleaned attributes in ``attrs`` (value null);
    kind k rows are the distinct (item, value) links of the k-th facet (attrs null).
    The surviving copy is the newest by source update time, then by value, as in the flat
    deduplication.  Dates are parsed strictly over every eligible copy.

    Items and links are aggregated apart, so that the many narrow links are hashed instead of
    being sorted together with the items' wide text.  Both read ``bronze``, which may be the
    written result of ``parse_records``; nothing is then parsed twice.
    """
    parsed = parse_records(bronze, spec).withColumnRenamed(spec.freshness, "_fresh").where(eligible(spec))

    cleaned = {
        "_fresh": F.col("_fresh"),
        "slug": blank_to_null("slug"),
        "name": blank_to_null("name"),
        "released": parse_date_strict("released"),
        "tba": F.col("tba"),
        "maturity": maturity_clean(maturity_raw(spec), spec),
        "rating": nan_to_null("rating"),
    }
    for m in spec.measures:
        cleaned.setdefault(m, F.col(m))
    # Field order follows the flat deduplication's preference order.
    order = ["_fresh"] + [("maturity" if c == "esrb_name" else c) for c in PREFERENCE]
    attrs = F.struct(*[cleaned[c].alias(c) for c in order])
    items = parsed.select(F.col(spec.key).alias("item_id"), attrs.alias("attrs")).groupBy("item_id").agg(F.max("attrs").alias("attrs"))
    items = items.select(F.lit(ITEM_KIND).alias("kind"), "item_id", F.lit(None).cast("string").alias("value"), "attrs")

    # The lists are exploded end to end; where each one ends tells which facet a value belongs to.
    names = [F.col(f.names_column) for f in spec.facets]
    ends = [sum((F.size(n) for n in names[1:k]), F.size(names[0])).alias(f"_end{k}") for k in range(1, len(names) + 1)]
    exploded = parsed.select(F.col(spec.key).alias("item_id"), *ends, F.posexplode(F.concat(*names)).alias("_at", "raw"))
    kind, value = F.lit(None).cast("int"), F.lit(None).cast("string")
    for k, f in reversed([*enumerate(spec.facets, start=1)]):
        within = F.col("_at") < F.col(f"_end{k}")
        kind, value = F.when(within, k).otherwise(kind), F.when(within, clean_facet_value("raw", f)).otherwise(value)
    links = exploded.select(kind.alias("kind"), "item_id", value.alias("value"))
    links = links.where(F.col("value").isNotNull()).distinct()
    return items.unionByName(links, allowMissingColumns=True)


class CatalogModel:
    """Lazily derived silver and gold tables of one bronze record table."""

    def __init__(
        self,
        bronze: DataFrame | None,
        spec: CatalogSpec = CATALOG,
        facts: DataFrame | None = None,
        profile: DataFrame | None = None,
    ):
        self.spec = spec
        self.bronze = bronze
        self._facts = facts
        self._profile = profile
        self._dims: dict[str, DataFrame] = {}
        # Written once by the selection batch (see facetlake.operators.selections).
        self._filter_vocabulary: DataFrame | None = None

    @property
    def spark(self):
        src = self._facts if self._facts is not None else self.bronze
        return src.sparkSession

    @cached_property
    def facts(self) -> DataFrame:
        return self._facts if self._facts is not None else build_facts(self.bronze, self.spec)

    def materialize(self, path: str | None = None, profile: bool = True) -> "CatalogModel":
        """Writes the parsed records, the facts (partitioned by kind) and, unless told not to, the item profile.

        Returns a model reading them, so that every later table is a pruned scan.  Its ``bronze`` is
        the table of parsed records.
        """
        target = path or scratch_path(self.spark, "catalog-model")
        parse_records(self.bronze, self.spec).write.mode("overwrite").parquet(f"{target}/records")
        records = self.spark.read.parquet(f"{target}/records")
        build_facts(records, self.spec).write.mode("overwrite").partitionBy("kind").parquet(f"{target}/facts")
        facts = self.spark.read.parquet(f"{target}/facts")
        written = CatalogModel(records, self.spec, facts=facts)
        if not profile:
            return written
        written.profile.write.mode("overwrite").parquet(f"{target}/profile")
        profile = self.spark.read.parquet(f"{target}/profile")
        return CatalogModel(records, self.spec, facts=facts, profile=profile)

    @cached_property
    def profile(self) -> DataFrame:
        """One row per item: its gold attributes, year text and sorted facet value arrays.

        Every dashboard panel reads this table alone: filters become row predicates over the
        arrays and no panel needs to join the link tables again.  Arrays hold an item's
        distinct values, so their size is bounded by the item's own lists.
        """
        if self._profile is not None:
            return self._profile
        f = self.facts
        arrays = [
            F.array_sort(F.collect_list(F.when(F.col("kind") == k, F.col("value")))).alias(fs.name + "s")
            for k, fs in enumerate(self.spec.facets, start=1)
        ]
        per_item = f.groupBy("item_id").agg(F.max("attrs").alias("attrs"), *arrays)
        per_item = per_item.where(F.col("attrs").isNotNull())
        return per_item.select(
            "item_id",
            *[F.col(f"attrs.{c}").alias(c) for c in ITEM_COLUMNS[1:] if c not in ("slug", "tba", "reviews_text_count", "added")],
            F.coalesce(F.year("attrs.released").cast("string"), F.lit("%")).alias("year_text"),
            *[fs.name + "s" for fs in self.spec.facets],
        )

    # ---- silver -------------------------------------------------------------------------

    @cached_property
    def items(self) -> DataFrame:
        """One row per surviving item with all cleaned attributes and measures."""
        f = self.facts.where(F.col("kind") == ITEM_KIND)
        return f.select("item_id", *[F.col(f"attrs.{c}").alias(c) for c in ITEM_COLUMNS[1:]])

    def links(self, facet: str) -> DataFrame:
        """Distinct (item_id, <facet>_name) pairs; the gold item-facet table."""
        fs = self.spec.facet(facet)
        f = self.facts.where(F.col("kind") == _facet_kind(self.spec, facet))
        return f.select("item_id", F.col("value").alias(fs.value_column))

    def dim(self, facet: str) -> DataFrame:
        """Distinct names numbered 1..n in binary name order.

        The names are reduced to the distinct vocabulary in parallel and numbered by range
        partitions (see ``facetlake.operators.numbering``), so no task holds the whole
        vocabulary.  The numbering is kept, so a dimension and its bridge always agree.
        """
        fs = self.spec.facet(facet)
        numbered = self._numbered_vocabularies().where(F.col("kind") == _facet_kind(self.spec, facet))
        return numbered.select(F.col("id").alias(fs.key_column), F.col("value").alias(fs.value_column))

    def _numbered_vocabularies(self) -> DataFrame:
        """(kind, value, id) for every facet's distinct values, numbered per facet in one pass."""
        from facetlake.operators.numbering import number_rows

        if "all" not in self._dims:
            links = self.facts.where(F.col("kind") != ITEM_KIND).select("kind", "value").distinct()
            self._dims["all"] = number_rows(
                links, [F.col("value").asc()], group=["kind"], name="id", label="dimensions"
            )
        return self._dims["all"]

    def bridge(self, facet: str) -> DataFrame:
        """Distinct (item_id, <facet>_id) pairs."""
        fs = self.spec.facet(facet)
        return self.links(facet).join(self.dim(facet), fs.value_column, "inner").select(
            "item_id", fs.key_column
        )

    @property
    def dim_items(self) -> DataFrame:
        return self.items.select("item_id", "slug", "name", "released", "tba", "maturity")

    @property
    def fact_metrics(self) -> DataFrame:
        return self.items.select(
            "item_id", "rating", "ratings_count", "reviews_text_count", "added", "playtime", "reviews_count"
        )

    # ---- gold ---------------------------------------------------------------------------

    @property
    def gold_items(self) -> DataFrame:
        """Attributes and measures of each item; both come from the same surviving copy."""
        return self.items.select(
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

    def gold_links(self, facet: str) -> DataFrame:
        return self.links(facet)

    def facet_counts(self, facet: str) -> DataFrame:
        """(item_id, n): number of values each item has in a facet."""
        return self.links(facet).groupBy("item_id").agg(F.count(F.lit(1)).alias(f"{facet}_n"))
