"""Dashboard filters for one filter state, and the catalogue-wide facet rankings.

A filter state selects items: an item passes when its release-year text and maturity label
match their patterns and when it has at least one genre and one platform matching theirs.
Facet filters are semi-joins, so they never multiply items, and "all" (``%``) still requires a
link, exactly as the dashboard means it.  Patterns are bound as literals, so exact names turn
into equalities that the Parquet scan can push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetlake.functions import like_pattern, year_text
from facetlake.operators.model import CatalogModel
from facetlake.spec import ALL, FilterState

FACET_FILTERS = ("genre", "platform")


def filter_by_facet(model: CatalogModel, facet: str, pattern: str | None = ALL) -> DataFrame:
    """Items with at least one value of ``facet`` matching ``pattern`` (each item once)."""
    col = model.spec.facet(facet).value_column
    hits = model.links(facet).where(like_pattern(col, pattern)).select("item_id")
    return model.items.select("item_id").join(hits, "item_id", "left_semi")


def filter_by_attribute(model: CatalogModel, pattern: str | None = ALL) -> DataFrame:
    """Items whose maturity label matches ``pattern``."""
    return model.items.where(like_pattern("maturity", pattern)).select("item_id")


def filter_by_year(model: CatalogModel, pattern: str | None = ALL) -> DataFrame:
    """Items whose release-year text matches; an undated item's text is ``%``."""
    return model.items.where(like_pattern(year_text("released"), pattern)).select("item_id")


def array_like(col: str, pattern: str | None):
    """True when some element of the array column matches the dashboard pattern."""
    c = F.col(col)
    if pattern is None:
        return F.lit(False)
    if pattern and set(pattern) == {"%"}:
        return F.size(c) > 0
    if "%" not in pattern and "_" not in pattern:
        return F.array_contains(c, F.lit(pattern))
    escaped = pattern.replace("\\", "\\\\")
    return F.exists(c, lambda v: v.like(escaped))


def selected_rows(model: CatalogModel, state: FilterState, skip: str | None = None) -> DataFrame:
    """Profile rows of the items passing every filter of ``state`` except ``skip``.

    Each filter is a predicate on the item's own row: its year text, its maturity label, or
    the existence of a matching value in its genre or platform array.
    """
    rows = model.profile
    if skip != "year":
        rows = rows.where(like_pattern("year_text", state.year))
    if skip != "maturity":
        rows = rows.where(like_pattern("maturity", state.maturity))
    for facet in FACET_FILTERS:
        if skip != facet:
            rows = rows.where(array_like(f"{facet}s", state.pick(facet)))
    return rows


def selected_items(model: CatalogModel, state: FilterState, skip: str | None = None) -> DataFrame:
    """Rows of the item table passing every filter of ``state`` except ``skip``."""
    items = model.items
    if skip != "year":
        items = items.where(like_pattern(year_text("released"), state.year))
    if skip != "maturity":
        items = items.where(like_pattern("maturity", state.maturity))
    for facet in FACET_FILTERS:
        if skip == facet:
            continue
        col = model.spec.facet(facet).value_column
        hits = model.links(facet).where(like_pattern(col, state.pick(facet))).select("item_id")
        items = items.join(hits, "item_id", "left_semi")
    return items


def cross_filter(model: CatalogModel, state: FilterState = FilterState(), skip: str | None = None) -> DataFrame:
    """Item ids selected by the four filters, optionally leaving out the panel's own."""
    return selected_items(model, state, skip).select("item_id")


def facet_value_counts(model: CatalogModel, facets: tuple[str, ...] | None = None) -> DataFrame:
    """Items per facet value over the whole catalogue, ranked within each facet.

    Rank 1 is the value with the most items; ties go to the smaller name in binary order.
    Ranks are assigned by range partitions, so no task holds a whole facet's values.
    """
    names = facets or tuple(f.name for f in model.spec.facets)
    parts = []
    for facet in names:
        col = model.spec.facet(facet).value_column
        counts = model.links(facet).groupBy(col).agg(F.count(F.lit(1)).alias("game_count"))
        parts.append(counts.select(F.lit(facet).alias("facet"), F.col(col).alias("value_name"), "game_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    from facetlake.operators.numbering import number_rows

    order = [F.col("game_count").desc(), F.col("value_name").asc()]
    ranked = number_rows(out, order, group=["facet"], name="value_rank", label="facet-ranks")
    return ranked.select("facet", "value_name", "game_count", "value_rank")


def top_value_names(model: CatalogModel, facet: str, n: int) -> list[str]:
    """The catalogue's top ``n`` values of ``facet`` as a list (at most ``n`` names)."""
    col = model.spec.facet(facet).value_column
    return [r[col] for r in top_values(model, facet, n).collect()]


def top_values(model: CatalogModel, facet: str, n: int) -> DataFrame:
    """The ``n`` values of ``facet`` with the most items (ties by name), at most ``n`` rows."""
    col = model.spec.facet(facet).value_column
    counts = model.links(facet).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col(col).asc()).limit(n).select(col)


def restrict_to_top_values(model: CatalogModel, facet: str = "genre", n: int = 10) -> DataFrame:
    """Item-facet rows whose value is among the catalogue's top ``n``; the filters play no part.

    The top list has at most ``n`` rows, so broadcasting it is safe at any scale.
    """
    col = model.spec.facet(facet).value_column
    links = model.links(facet)
    return links.join(F.broadcast(top_values(model, facet, n)), col, "left_semi").select(*links.columns)
