"""Landing paged responses: jobs against reference SQL, plus hand-made edge cases."""

from __future__ import annotations

import json

import pytest

from facetlake import jobs
from facetlake.operators import reference_sql as R
from tests.conftest import assert_same_rows, duck

JSON_COLUMNS = {"record", "ratings", "added_by_status", "platforms", "parent_platforms", "genres", "stores", "tags",
                "esrb_rating", "short_screenshots", "user_game", "clip"}


def _canonical(rows, columns):
    out = []
    for r in rows:
        vals = []
        for c, v in zip(columns, r):
            if c in JSON_COLUMNS and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
            vals.append(v)
        out.append(tuple(vals))
    return out


CASES = [
    ("paged_records", R.PAGED_RECORDS_SQL),
    ("page_run_audit", R.PAGE_RUN_AUDIT_SQL),
    ("land_pages_to_bronze", R.LAND_PAGES_TO_BRONZE_SQL),
    ("serialize_nested", R.SERIALIZE_NESTED_SQL),
    ("parse_date_lenient", R.PARSE_DATE_LENIENT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_page_job_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    actual = _canonical(df.collect(), df.columns)
    cur = duck(sf001).execute(sql)
    cols = [d[0] for d in cur.description]
    expected = _canonical(cur.fetchall(), cols)
    assert_same_rows(actual, expected)


def test_inferred_types(spark, sf001):
    got = dict(jobs.infer_record_table(spark, sf001).collect())
    bigints = {"id", "rating_top", "ratings_count", "reviews_text_count", "added", "metacritic", "playtime",
               "suggestions_count", "reviews_count"}
    assert got["rating"] == "double"
    assert got["tba"] == "boolean"
    for k, v in got.items():
        if k in bigints:
            assert v == "bigint", k
        elif k not in ("rating", "tba"):
            assert v == "string", k


def _body(*ids):
    return json.dumps({"count": 9, "results": [{"id": i, "name": f"T{i}"} for i in ids]})
