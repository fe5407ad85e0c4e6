"""Jobs over a bronze table that is stored in many files."""

from __future__ import annotations

import json

import pytest

from facetlake import jobs

N = 40

# Made-up games: half of them Action, half Puzzle, all on one platform and in one store.
# The rows each job returns for them:
CASES = [
    ("approx_kpis", 1),
    ("approx_median_by_facet_pair", 2),
    ("bridge_store", N),
    ("bridge_platform", N),
    ("dim_genre", 2),
    ("bridge_genre", N),
    ("dashboard_refresh", 96),
    ("cross_filter", N),
    ("dim_platform", 1),
    ("dim_items", N),
    ("export_gold_tables", 4),
    ("extend_dimensions", 5),
    ("dim_store", 1),
    ("facet_matrix", 2),
    ("facet_value_counts", 4),
    ("facet_matrix_by_selection", 2),
    ("fact_metrics", N),
    ("filter_by_attribute", N),
    ("filter_by_facet", N),
    ("filter_by_year", N),
    ("genre_options", 2),
    ("gold_item_genres", N),
    ("gold_item_stores", N),
]


def _record(i: int, genre: str) -> dict:
    return {
        "id": i,
        "slug": f"game-{i}",
        "name": f"Game {i}",
        "released": "2020-01-01",
        "updated": "2021-01-01T00:00:00",
        "tba": False,
        "rating": 4.0,
        **dict.fromkeys(("ratings_count", "reviews_text_count", "added", "playtime", "reviews_count"), 2),
        "genres": json.dumps([{"name": genre}]),
        "platforms": json.dumps([{"platform": {"name": "PC"}}]),
        "stores": json.dumps([{"store": {"name": "Steam"}}]),
        "esrb_rating": json.dumps({"name": "Teen"}),
    }


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("many-files"))
    columns = (
        "id bigint, slug string, name string, released string, updated string, tba boolean, rating double, ratings_count bigint, "
        "reviews_text_count bigint, added bigint, playtime bigint, reviews_count bigint, genres string, platforms string, "
        "stores string, esrb_rating string"
    )
    records = [_record(i, ("Action", "Puzzle")[i % 2]) for i in range(N)]
    spark.createDataFrame(records, columns).repartition(N, "id").write.option("maxRecordsPerFile", 1).parquet(f"{root}/catalog_records.parquet")
    landed = {"id": N, "genres": [{"name": "Arcade"}], "platforms": [{"platform": {"name": "PC"}}], "stores": [{"store": {"name": "Steam"}}]}
    body = json.dumps({"results": [landed]})
    page = f"1 run_id, 1 page, 1 attempt, timestamp'2021-01-01' fetched_at, 200 http_status, '{body}' body"
    spark.sql(f"SELECT {page}").selectExpr("bigint(run_id) run_id", "* EXCEPT (run_id)").write.parquet(f"{root}/catalog_pages.parquet")
    picks = "bigint(1) selection_id, timestamp'2021-01-01' selected_at, '%' year_pick, '%' genre_pick, '%' platform_pick, '%' maturity_pick"
    spark.sql(f"SELECT {picks}").write.parquet(f"{root}/dashboard_selections.parquet")
    return root


@pytest.mark.parametrize("name,rows", CASES, ids=[c[0] for c in CASES])
def test_table_in_many_files(spark, many_files, name, rows):
    assert getattr(jobs, name)(spark, many_files).count() == rows
