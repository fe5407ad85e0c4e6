"""Jobs over the small tables with nulls, repeated rows and repeated keys, against reference SQL."""

from __future__ import annotations

import pytest

from facetlake import jobs
from facetlake.operators import reference_sql as R
from tests.conftest import assert_same_rows, duck

CASES = [
    ("clean_flat", R.CLEAN_FLAT_SQL),
    ("dedup_audit", R.DEDUP_AUDIT_SQL),
    ("dim_items", R.DIM_ITEMS_SQL),
    ("dim_platform", R.DIM_PLATFORM_SQL),
    ("bridge_genre", R.BRIDGE_GENRE_SQL),
    ("gold_item_stores", R.GOLD_ITEM_STORES_SQL),
    ("validate_bronze_records", R.VALIDATE_BRONZE_RECORDS_SQL),
    ("dropped_items_audit", R.DROPPED_ITEMS_AUDIT_SQL),
    ("bronze_conflicting_copies", R.BRONZE_CONFLICTING_COPIES_SQL),
    ("facet_links_keep_empty", R.FACET_LINKS_KEEP_EMPTY_SQL),
    ("page_run_audit", R.PAGE_RUN_AUDIT_SQL),
    ("top_genres_by_selection", R.TOP_GENRES_BY_SELECTION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd_dir, name, sql):
    actual = getattr(jobs, name)(spark, odd_dir).collect()
    assert_same_rows(actual, duck(odd_dir).execute(sql).fetchall())
