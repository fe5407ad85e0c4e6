"""Batch panels over stored selections against row-by-row reference SQL."""

from __future__ import annotations

import pytest

from facetlake import jobs
from facetlake.operators import reference_sql as R
from tests.conftest import assert_same_rows, duck

CASES = [
    ("top_genres_by_selection", R.TOP_GENRES_BY_SELECTION_SQL),
    ("top_platforms_by_selection", R.TOP_PLATFORMS_BY_SELECTION_SQL),
    ("top_stores_by_selection", R.TOP_STORES_BY_SELECTION_SQL),
    ("items_per_year_by_selection", R.ITEMS_PER_YEAR_BY_SELECTION_SQL),
    ("rating_histogram_by_selection", R.RATING_HISTOGRAM_BY_SELECTION_SQL),
    ("top_items_by_selection", R.TOP_ITEMS_BY_SELECTION_SQL),
    ("kpis_unweighted_by_selection", R.KPIS_UNWEIGHTED_BY_SELECTION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_batch_matches_reference_sql(spark, sf0001, name, sql):
    actual = getattr(jobs, name)(spark, sf0001).collect()
    expected = duck(sf0001).execute(sql).fetchall()
    assert_same_rows(actual, expected)
