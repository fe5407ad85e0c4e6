"""Row-count reports of the refresh jobs, and the approximate figures within their bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from facetlake import jobs
from facetlake.operators import reference_sql as R
from tests.conftest import assert_same_rows, duck

CASES = [
    ("bronze_to_silver", R.SILVER_TABLE_ROWS_SQL),
    ("silver_to_gold", R.GOLD_TABLE_ROWS_SQL),
    ("medallion_refresh", R.MEDALLION_TABLE_ROWS_SQL),
    ("serving_views", R.SERVING_VIEW_ROWS_SQL),
    ("silver_integrity_report", R.INTEGRITY_CHECKS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, sf0001, name, sql):
    actual = getattr(jobs, name)(spark, sf0001).collect()
    assert_same_rows(actual, duck(sf0001).execute(sql).fetchall())


def _weighted_rank_ok(values_weights, m):
    total = sum(w for _, w in values_weights)
    below = sum(w for v, w in values_weights if v <= m)
    above = sum(w for v, w in values_weights if v >= m)
    return below >= 0.49 * total and above >= 0.49 * total


@pytest.mark.parametrize("state", [{}, {"genre": "Action"}, {"year": "20%", "maturity": "Teen"}])
def test_approx_kpis_within_bounds(spark, sf001, state):
    exact = jobs.kpis(spark, sf001, **state).first()
    approx = jobs.approx_kpis(spark, sf001, **state).first()
    for c in ("total_games", "total_genres", "total_platforms"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    model = jobs.catalog_model(spark, sf001)
    rows = jobs._rows(model, state.get("year", "%"), state.get("genre", "%"), state.get("platform", "%"),
                      state.get("maturity", "%")).select(
        "rating", "playtime", (F.size("genres") * F.size("platforms")).alias("w")).collect()
    ratings = [(r["rating"], r["w"]) for r in rows if r["rating"] and r["rating"] > 0]
    playtimes = [(r["playtime"], r["w"]) for r in rows if r["playtime"] and r["playtime"] > 0]
    assert approx["median_rating"] in {v for v, _ in ratings}
    assert _weighted_rank_ok(ratings, approx["median_rating"])
    assert _weighted_rank_ok(playtimes, approx["median_playtime_hrs"])


def test_approx_kpis_empty_selection(spark, sf001):
    row = jobs.approx_kpis(spark, sf001, genre="no such genre").first()
    assert (row["total_games"], row["median_rating"], row["total_genres"]) == (0, None, 0)


def test_approx_median_by_facet_pair_within_bounds(spark, sf001):
    exact = {(r[0], r[1]) for r in jobs.median_by_facet_pair(spark, sf001).collect()}
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_median_by_facet_pair(spark, sf001).collect()}
    assert set(approx) == exact
    model = jobs.catalog_model(spark, sf001)
    prof = model.profile.where(F.col("rating") > 0).select("rating", "genres", "platforms").collect()
    for (g, p), m in approx.items():
        vals = [(r["rating"], 1) for r in prof if g in r["genres"] and p in r["platforms"]]
        assert m in {v for v, _ in vals}
        assert _weighted_rank_ok(vals, m)
