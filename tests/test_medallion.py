"""The medallion refresh, storage layers and integrity report."""

from __future__ import annotations

import pytest

from facetlake import jobs
from facetlake.operators import reference_sql as R
from facetlake.plans.medallion import integrity_report, medallion_refresh
from facetlake.session import scratch_path
from facetlake.sources import lake
from facetlake.sources.tables import catalog_records
from tests.conftest import assert_same_rows, duck

EXPECTED = {
    "dim_items": R.DIM_ITEMS_SQL,
    "dim_genre": R.DIM_GENRE_SQL,
    "dim_platform": R.DIM_PLATFORM_SQL,
    "dim_store": R.DIM_STORE_SQL,
    "fact_metrics": R.FACT_METRICS_SQL,
    "bridge_genre": R.BRIDGE_GENRE_SQL,
    "bridge_platform": R.BRIDGE_PLATFORM_SQL,
    "bridge_store": R.BRIDGE_STORE_SQL,
    "gold_items": R.GOLD_ITEMS_SQL,
    "gold_item_genres": R.GOLD_ITEM_GENRES_SQL,
    "gold_item_platforms": R.GOLD_ITEM_PLATFORMS_SQL,
    "gold_item_stores": R.GOLD_ITEM_STORES_SQL,
}


@pytest.fixture(scope="module")
def refreshed(spark, sf001):
    base = scratch_path(spark, "test-lake")
    report = medallion_refresh(catalog_records(spark, sf001), base).collect()
    return base, report


def test_refresh_writes_every_table_with_its_rows(spark, sf001, refreshed):
    base, report = refreshed
    assert {(r["layer"], r["table_name"]) for r in report} == {
        ("silver", t) for t in list(EXPECTED)[:8]
    } | {("gold", t) for t in list(EXPECTED)[8:]}
    con = duck(sf001)
    for r in report:
        written = lake.layer_read(spark, base, r["layer"], r["table_name"])
        expected = con.execute(EXPECTED[r["table_name"]]).fetchall()
        assert r["rows"] == len(expected), r["table_name"]
        assert_same_rows(written.collect(), expected)


def test_integrity_report_is_clean(spark, refreshed):
    base, _ = refreshed
    rows = dict(integrity_report(spark, base).collect())
    assert len(rows) == 6
    assert all(v == 0 for v in rows.values()), rows


def test_integrity_report_finds_orphans(spark, refreshed):
    base, _ = refreshed
    broken = scratch_path(spark, "broken-lake")
    for layer, names in (("silver", list(EXPECTED)[:8]), ("gold", list(EXPECTED)[8:])):
        for name in names:
            df = lake.layer_read(spark, base, layer, name)
            if name == "dim_genre":
                df = df.where("genre_id <> 1")
            lake.layer_write(df, broken, layer, name)
    rows = dict(integrity_report(spark, broken).collect())
    assert rows["bridge_keys_known"] > 0
    assert rows["dim_keys_dense"] > 0


def test_layer_round_trip_and_refusal(spark, sf001):
    base = scratch_path(spark, "test-layers")
    src = catalog_records(spark, sf001)
    report = lake.layer_write(src, base, "bronze", "bronze_records").first()
    assert report["rows"] == src.count() and report["bytes"] > 0
    back = lake.layer_read(spark, base, "bronze", "bronze_records")
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    with pytest.raises(ValueError):
        lake.layer_write(src, base, "platinum", "x")
    with pytest.raises(Exception):
        lake.layer_read(spark, base, "silver", "missing_table").collect()


def test_export_and_views(spark, sf001):
    exported = {r["table_name"]: r for r in jobs.export_gold_tables(spark, sf001).collect()}
    views = dict(jobs.serving_views(spark, sf001).collect())
    con = duck(sf001)
    for name in ("gold_items", "gold_item_genres", "gold_item_platforms", "gold_item_stores"):
        n = len(con.execute(EXPECTED[name]).fetchall())
        assert exported[name]["rows"] == n and exported[name]["bytes"] > 0
        assert views[name] == n
        assert spark.sql(f"SELECT count(*) AS n FROM {name}").first()["n"] == n
