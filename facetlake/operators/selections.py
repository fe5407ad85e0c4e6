"""Dashboard panels for every stored selection in one batch.

Thousands of submitted filter states cannot each run as a separate job, and pairing every
selection with every item would grow as selections x items.  The batch instead works on
*states*: selections with the same picks share one state, and each state only touches the
items it selects.

1. Each distinct pick is matched against its filter's vocabulary (release-year texts,
   maturity labels, genre and platform names).  Exact picks are equi-joins; only distinct
   wildcard picks are tested with LIKE against the distinct vocabulary.  Both sides are
   bounded by the catalogue's value sets, not by its rows.  A pick's matches are kept as one
   array with an estimate of how many items they reach.
2. Each state enumerates candidate items from its most selective filter: its matched values
   are joined to the items carrying them (an equi-join on the value).
3. The candidates are joined once to the item profile, and the other filters are checked on
   the row itself: the item's year text and maturity must be in the pick's matched values, and
   its genre and platform arrays must overlap them.  No further shuffle is needed.
4. Each state carries a compact id; the (state_id, item_id) pairs are written once, and the
   keyed panels of ``facetlake.operators.panels`` aggregate them per state id before the
   states are joined back to their selection ids.

A null pick matches nothing; a skipped filter is not applied at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetlake.functions import escape_like
from facetlake.operators import panels
from facetlake.operators.model import CatalogModel
from facetlake.session import stash
from facetlake.spec import FILTERS

PICK_COLUMNS = {f: f"{f}_pick" for f in FILTERS}
NULL_PICK = "!"
# The profile column each filter tests, and whether it holds an array of values.
FILTER_COLUMNS = {"year": ("year_text", False), "maturity": ("maturity", False), "genre": ("genres", True),
                  "platform": ("platforms", True)}


def key_column(f: str) -> str:
    return f"k_{f}"


def encode_pick(pick: Column) -> Column:
    """A non-null join key for a pick: '=' + pick, or '!' for a null pick."""
    return F.coalesce(F.concat(F.lit("="), pick), F.lit(NULL_PICK))


def _decode(key: Column) -> Column:
    return F.when(key.startswith("="), F.substring(key, 2, 1 << 30))


def distinct_selections(selections: DataFrame) -> DataFrame:
    """One row per selection id (resent copies are identical) with its encoded picks."""
    sel = selections.dropDuplicates(["selection_id"])
    return sel.select("selection_id", *[encode_pick(F.col(PICK_COLUMNS[f])).alias(key_column(f)) for f in FILTERS])


def _value_index(profile: DataFrame, f: str) -> DataFrame:
    """(value, item_id): the values each item offers to filter ``f``."""
    col, is_array = FILTER_COLUMNS[f]
    value = F.explode(col) if is_array else F.col(col)
    return profile.select(value.alias("value"), "item_id")


def filter_vocabulary(model: CatalogModel) -> DataFrame:
    """(filter, value, n): every value each filter can match and how many items carry it.

    It depends on the model alone, so it is written once per model and kept on it.
    """
    cached = model._filter_vocabulary
    if cached is None:
        vocabulary = None
        for f in FILTERS:
            part = _value_index(model.profile, f).select(F.lit(f).alias("filter"), "value")
            vocabulary = part if vocabulary is None else vocabulary.unionByName(part)
        cached = stash(vocabulary.groupBy("filter", "value").agg(F.count(F.lit(1)).alias("n")), "vocabulary")
        model._filter_vocabulary = cached
    return cached


def match_picks(picks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(filter, key, value, n) for every distinct pick and each vocabulary value it matches."""
    pick = _decode(F.col("key"))
    wild = pick.contains("%") | pick.contains("_")
    exact = picks.where(pick.isNotNull() & ~wild).select("filter", "key", pick.alias("value"))
    exact_hits = exact.join(vocabulary, ["filter", "value"]).select("filter", "key", "value", "n")
    pattern = picks.where(pick.isNotNull() & wild).select(
        F.col("filter").alias("_f"), "key", escape_like(pick).alias("_pattern")
    )
    cond = (F.col("_f") == F.col("filter")) & F.expr("value LIKE _pattern")
    wild_hits = pattern.join(vocabulary, cond).select("filter", "key", "value", "n")
    return exact_hits.unionByName(wild_hits)


def plan_states(model: CatalogModel, selections: DataFrame, filters: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """(assignment, pairs) for the distinct filter states of ``selections`` over ``filters``.

    ``assignment`` maps each selection id to its state id; ``pairs`` holds one
    (state_id, item_id) row per state and selected item.  The state table is written once,
    which fixes its ids, and so are the pairs, since every panel of a batch reads them.
    """
    keys = [key_column(f) for f in filters]
    profile = model.profile
    sel = distinct_selections(selections)
    states = sel.select(*keys).distinct()
    # All filters at once: one vocabulary, one match step, one small table.
    vocabulary = filter_vocabulary(model).where(F.col("filter").isin(*filters))
    picks = states.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("filter"), F.col(key_column(f)).alias("key")) for f in filters]))
    ).select("col.*").distinct()
    matches = match_picks(picks, vocabulary)
    matched = stash(
        matches.groupBy("filter", "key").agg(F.collect_set("value").alias("vals"), F.sum("n").alias("n")), "pick-matches"
    )
    sized = states
    for f in filters:
        mf = matched.where(F.col("filter") == f).select(
            F.col("key").alias(key_column(f)), F.col("vals").alias(f"_vals_{f}"), F.col("n").alias(f"_n_{f}")
        )
        sized = sized.join(mf, key_column(f), "left")
    sized = sized.withColumns({f"_n_{f}": F.coalesce(F.col(f"_n_{f}"), F.lit(0)) for f in filters})
    sized = stash(sized.withColumn("state_id", F.monotonically_increasing_id()), "states")
    assignment = sel.join(sized.select("state_id", *keys), keys).select("selection_id", "state_id")

    smallest = F.least(*[F.col(f"_n_{f}") for f in filters]) if len(filters) > 1 else F.col(f"_n_{filters[0]}")
    driver = F.lit(None).cast("string")
    for f in reversed(filters):
        driver = F.when(F.col(f"_n_{f}") == smallest, F.lit(f)).otherwise(driver)
    driven = sized.where(smallest > 0).withColumn("_driver", driver)

    candidates = None
    for f in filters:
        part = (
            driven.where(F.col("_driver") == f)
            .select("state_id", F.lit(f).alias("_driver"), F.explode(f"_vals_{f}").alias("_value"))
            .join(_value_index(profile, f).withColumnRenamed("value", "_value"), "_value")
            .select("state_id", "item_id", "_driver", "_value")
        )
        candidates = part if candidates is None else candidates.unionByName(part)

    tested = [FILTER_COLUMNS[f][0] for f in filters]
    checks = sized.select("state_id", *[f"_vals_{f}" for f in filters])
    rows = candidates.join(profile.select("item_id", *tested), "item_id").join(checks, "state_id")
    once = F.lit(True)
    for f in filters:
        col, is_array = FILTER_COLUMNS[f]
        vals = F.col(f"_vals_{f}")
        test = F.arrays_overlap(F.col(col), vals) if is_array else F.array_contains(vals, F.col(col))
        rows = rows.where(F.coalesce(test, F.lit(False)))
        if is_array:
            # An item reached through several matching values is kept once: through the smallest.
            first = F.array_min(F.array_intersect(F.col(col), vals))
            once = once & ((F.col("_driver") != f) | (F.col("_value") == first))
    rows = rows.where(once)
    pairs = stash(rows.select("state_id", "item_id"), "state-items")
    return assignment, pairs


STATE = ["state_id"]


def _batch(model, selections, skip, panel, plan=None):
    filters = tuple(f for f in FILTERS if f != skip)
    assignment, pairs = plan or plan_states(model, selections, filters)
    result = panel(pairs.join(model.profile, "item_id"), STATE)
    return assignment.join(result, STATE, "inner").drop(*STATE)


def kpis_by_selection(model: CatalogModel, selections: DataFrame, weighted: bool = True, plan=None) -> DataFrame:
    """Headline figures per selection; selections selecting nothing get zero counts.

    ``plan`` may pass a ``plan_states`` result over all four filters computed earlier.
    """
    assignment, pairs = plan or plan_states(model, selections, FILTERS)
    figures = panels.kpis(pairs.join(model.profile, "item_id"), STATE, weighted=weighted)
    out = assignment.join(figures, STATE, "left").drop(*STATE)
    return out.select(
        "selection_id",
        F.coalesce(F.col("total_games"), F.lit(0)).cast("bigint").alias("total_games"),
        "median_rating",
        "median_playtime_hrs",
        F.coalesce(F.col("total_genres"), F.lit(0)).cast("bigint").alias("total_genres"),
        F.coalesce(F.col("total_platforms"), F.lit(0)).cast("bigint").alias("total_platforms"),
    )


def top_facet_by_selection(
    model: CatalogModel, selections: DataFrame, facet: str, n: int = 10, plan=None
) -> DataFrame:
    """Top ``n`` values of ``facet`` per selection; the facet's own filter is skipped."""
    skip = facet if facet in FILTERS else None
    col = f"{facet}_name"
    out = _batch(model, selections, skip, lambda r, k: panels.top_facet(r, facet, k, n), plan)
    return out.select("selection_id", col, "game_count")


def items_per_year_by_selection(model: CatalogModel, selections: DataFrame, plan=None) -> DataFrame:
    out = _batch(model, selections, "year", lambda r, k: panels.items_per_year(r, k), plan)
    return out.select("selection_id", "release_year", "game_count")


def rating_histogram_by_selection(model: CatalogModel, selections: DataFrame, plan=None) -> DataFrame:
    out = _batch(model, selections, None, lambda r, k: panels.rating_histogram(r, k), plan)
    return out.select("selection_id", "rating_bucket", "game_count")


def facet_matrix_by_selection(model: CatalogModel, selections: DataFrame, plan=None) -> DataFrame:
    out = _batch(model, selections, None, lambda r, k: panels.facet_matrix(r, model, k), plan)
    return out.select("selection_id", "genre_name", "platform_name", "game_count")


def median_by_facet_pair_by_selection(model: CatalogModel, selections: DataFrame, plan=None) -> DataFrame:
    out = _batch(model, selections, None, lambda r, k: panels.median_by_facet_pair(r, model, k), plan)
    return out.select("selection_id", "genre_name", "platform_name", "median_rating")


def top_items_by_selection(model: CatalogModel, selections: DataFrame, n: int = 100, plan=None) -> DataFrame:
    out = _batch(model, selections, None, lambda r, k: panels.top_items(r, k, n, rank="rank"), plan)
    return out.select(
        "selection_id", "rank", "game", "year", "esrb", "rating", "playtime_hrs", "ratings_count", "reviews_count"
    )
