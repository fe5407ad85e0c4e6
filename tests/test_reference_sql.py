"""Each job against its reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from facetlake import jobs
from facetlake.operators import reference_sql as R
from tests.conftest import assert_same_rows, duck

CASES = [
    ("dim_items", R.DIM_ITEMS_SQL, False),
    ("fact_metrics", R.FACT_METRICS_SQL, False),
    ("dim_genre", R.DIM_GENRE_SQL, False),
    ("dim_platform", R.DIM_PLATFORM_SQL, False),
    ("dim_store", R.DIM_STORE_SQL, False),
    ("bridge_genre", R.BRIDGE_GENRE_SQL, False),
    ("bridge_platform", R.BRIDGE_PLATFORM_SQL, False),
    ("bridge_store", R.BRIDGE_STORE_SQL, False),
    ("gold_items", R.GOLD_ITEMS_SQL, False),
    ("gold_item_genres", R.GOLD_ITEM_GENRES_SQL, False),
    ("gold_item_platforms", R.GOLD_ITEM_PLATFORMS_SQL, False),
    ("gold_item_stores", R.GOLD_ITEM_STORES_SQL, False),
    ("filter_by_year", R.FILTER_BY_YEAR_SQL, False),
    ("filter_by_attribute", R.FILTER_BY_MATURITY_SQL, False),
    ("filter_by_facet", R.FILTER_BY_GENRE_SQL, False),
    ("restrict_to_top_values", R.TOP_GENRE_LINKS_SQL, False),
    ("year_options", R.YEAR_OPTIONS_SQL, True),
    ("genre_options", R.GENRE_OPTIONS_SQL, True),
    ("platform_options", R.PLATFORM_OPTIONS_SQL, True),
    ("maturity_options", R.MATURITY_OPTIONS_SQL, True),
    ("facet_value_counts", R.FACET_VALUE_COUNTS_SQL, False),
    ("item_profile", R.ITEM_PROFILE_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, sql, ordered):
    actual = getattr(jobs, name)(spark, sf001).collect()
    expected = duck(sf001).execute(sql).fetchall()
    assert_same_rows(actual, expected, ordered=ordered)
