"""Bronze parsing, cleaning and audit jobs against their reference SQL."""

from __future__ import annotations

import pytest

from facetlake import jobs
from facetlake.operators import reference_sql as R
from tests.conftest import assert_same_rows, duck

CASES = [
    ("json_list_names", R.JSON_LIST_NAMES_SQL),
    ("json_field", R.JSON_FIELD_SQL),
    ("parse_date", R.PARSE_DATE_SQL),
    ("blank_to_null", R.BLANK_TO_NULL_SQL),
    ("nan_to_null", R.NAN_TO_NULL_SQL),
    ("remap_values", R.REMAP_PLATFORM_ALIAS_SQL),
    ("fill_default", R.FILL_DEFAULT_MATURITY_SQL),
    ("explode_facets", R.EXPLODE_FACETS_SQL),
    ("clean_flat", R.CLEAN_FLAT_SQL),
    ("dedup_by_key", R.CLEAN_FLAT_SQL),
    ("dedup_audit", R.DEDUP_AUDIT_SQL),
    ("drop_all_null_columns", R.DROP_ALL_NULL_COLUMNS_SQL),
    ("drop_listed_columns", R.DROP_LISTED_COLUMNS_SQL),
    ("validate_bronze_records", R.VALIDATE_BRONZE_RECORDS_SQL),
    ("dropped_items_audit", R.DROPPED_ITEMS_AUDIT_SQL),
    ("bronze_conflicting_copies", R.BRONZE_CONFLICTING_COPIES_SQL),
    ("facet_links_keep_empty", R.FACET_LINKS_KEEP_EMPTY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_bronze_job_matches_reference_sql(spark, sf001, name, sql):
    actual = getattr(jobs, name)(spark, sf001).collect()
    expected = duck(sf001).execute(sql).fetchall()
    assert_same_rows(actual, expected)
