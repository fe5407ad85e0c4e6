"""A hand-made bronze table that exercises each cleaning and query rule.

All records are made up for the test.
"""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from facetlake.operators import panels
from facetlake.operators.clean import clean_flat, dedup_audit
from facetlake.operators.filters import selected_rows
from facetlake.operators.model import CatalogModel
from facetlake.spec import FilterState

SCHEMA = (
    "id bigint, slug string, name string, released string, tba boolean, rating double, ratings_count bigint, "
    "reviews_text_count bigint, added bigint, playtime bigint, reviews_count bigint, updated string, "
    "genres string, platforms string, stores string, esrb_rating string"
)


def _list(key, names):
    if names is None:
        return None
    if key == "name":
        return json.dumps([{"name": n} for n in names])
    return json.dumps([{key: {"name": n}} for n in names])


def _row(i, genres, platforms, stores, maturity, released, rating, playtime):
    esrb = None if maturity is None else json.dumps({"name": maturity})
    return (
        i, f"item-{i}", f"Item {i}", released, released is None, rating, 10 * i, 0, i, playtime, i,
        "2026-01-01T00:00:00", _list("name", genres), _list("platform", platforms), _list("store", stores), esrb,
    )


ROWS = [
    _row(1, ["A", "B"], ["PC", "Xbox"], ["S1"], "Teen", "2020-01-05", 4.5, 10),
    _row(1, ["A", "B"], ["PC", "Xbox"], ["S1"], "Teen", "2020-01-05", 4.5, 10),
    _row(2, ["A"], ["PC", "Windows"], ["S1", "S2"], None, "2020-06-01", 3.25, 2),
    _row(3, ["B"], ["Xbox"], ["S2"], "Not Rated", None, 1.0, 0),
    _row(4, ["A"], ["PC"], [], "Teen", "2019-01-01", 5.0, 1),
    _row(5, None, ["PC"], ["S1"], "Teen", "2019-01-01", 2.0, 1),
    _row(6, [" "], ["Xbox"], ["S1"], " ", "2031-01-01", float("nan"), 3),
    _row(7, ["A"], ["Xbox"], ["S1"], "Teen", "2021-03-01", 0.0, 4),
]


@pytest.fixture(scope="module")
def bronze(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def model(bronze):
    return CatalogModel(bronze).materialize()


def test_flat_relation_and_items(bronze, model):
    audit = dedup_audit(bronze).first()
    assert (audit["rows_before"], audit["rows_after"], audit["removed"]) == (15, 9, 6)
    assert clean_flat(bronze).count() == 9
    items = {r["item_id"]: r for r in model.dim_items.collect()}
    assert sorted(items) == [1, 2, 3, 6, 7]
    assert {i for i, r in items.items() if r["maturity"] == "Everyone"} == {2, 3, 6}
    assert [model.bridge(f).count() for f in ("genre", "platform", "store")] == [5, 6, 6]
    assert {r["platform_name"] for r in model.dim("platform").collect()} == {"Windows", "Xbox"}
    metrics = {r["item_id"]: r["rating"] for r in model.fact_metrics.collect()}
    assert metrics[6] is None and metrics[7] == 0.0


def test_panels_with_no_filter(model):
    rows = selected_rows(model, FilterState())
    assert [r[0] for r in panels.year_options(model).collect()] == ["2031", "2021", "2020"]
    k = panels.kpis(rows).first()
    assert (k["total_games"], k["median_rating"], k["median_playtime_hrs"]) == (4, 4.5, 10.0)
    assert (k["total_genres"], k["total_platforms"]) == (2, 2)
    u = panels.kpis(rows, weighted=False).first()
    assert (u["median_rating"], u["median_playtime_hrs"]) == (3.25, 4.0)
    g = selected_rows(model, FilterState(), skip="genre")
    assert [tuple(r) for r in panels.top_facet(g, "genre").collect()] == [("A", 3), ("B", 2)]
    p = selected_rows(model, FilterState(), skip="platform")
    assert [tuple(r) for r in panels.top_facet(p, "platform").collect()] == [("Xbox", 3), ("Windows", 2)]
    assert [tuple(r) for r in panels.top_facet(rows, "store").collect()] == [("S1", 3), ("S2", 2)]
    matrix = [tuple(r) for r in panels.facet_matrix(rows, model).collect()]
    assert matrix == [("A", "Windows", 2), ("A", "Xbox", 2), ("B", "Xbox", 2), ("B", "Windows", 1)]
    medians = {(r[0], r[1]): r[2] for r in panels.median_by_facet_pair(rows, model).collect()}
    assert medians == {("A", "Windows"): 3.88, ("A", "Xbox"): 4.5, ("B", "Windows"): 4.5, ("B", "Xbox"): 2.75}
    y = selected_rows(model, FilterState(), skip="year")
    assert [tuple(r) for r in panels.items_per_year(y).collect()] == [(2020, 2), (2021, 1)]
    buckets = [(float(r[0]), r[1]) for r in panels.rating_histogram(rows).collect()]
    assert buckets == [(1.0, 1), (3.5, 1), (4.5, 1)]


def test_filters_follow_like_rules(model):
    def ids(state, skip=None):
        return sorted(r["item_id"] for r in selected_rows(model, state, skip).collect())

    assert ids(FilterState(maturity="Everyone")) == [2, 3]
    assert ids(FilterState(maturity="everyone")) == []
    assert ids(FilterState(year="2020")) == [1, 2]
    assert ids(FilterState(year="_")) == [3]
    assert ids(FilterState(genre="B")) == [1, 3]
    assert ids(FilterState(platform="W%")) == [1, 2]
    assert ids(FilterState(genre=None)) == []
    assert ids(FilterState(genre=None), skip="genre") == [1, 2, 3, 6, 7]
    k = panels.kpis(selected_rows(model, FilterState(genre="nothing"))).first()
    assert (k["total_games"], k["median_rating"], k["total_genres"]) == (0, None, 0)


def test_nan_is_not_a_positive_rating(bronze):
    assert math.isnan(bronze.where(F.col("id") == 6).first()["rating"])
    rated = panels.metric_scatter(selected_rows(CatalogModel(bronze), FilterState(), skip="genre")).collect()
    assert all(r["rating"] > 0 for r in rated)
