"""Merging landed records into the stored catalogue, on hand-worked rows and on whole tables."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from facetlake import jobs
from facetlake.operators.history import metric_history
from facetlake.operators.refetch import extend_dimensions, refetch_changes, upsert_records


def _list(*names, key=None):
    return json.dumps([{key: {"name": n}} if key else {"name": n} for n in names])


def test_upsert_of_whole_tables(spark, sf0001):
    updated, stored, landed = jobs.catalog_upsert(spark, sf0001), jobs.catalog_records(spark, sf0001), jobs.land_pages_to_bronze(spark, sf0001)
    ids = {r["id"] for r in landed.select("id").collect()}
    kept = stored.where(~F.col("id").isin(list(ids - {None}))).count()
    assert updated.count() == kept + landed.count()
    assert sorted(map(str, upsert_records(updated, landed).where("id is not null").collect())) == sorted(map(str, updated.where("id is not null").collect()))


def test_changes_of_whole_tables(spark, sf0001):
    changes = {r["item_id"]: r["change"] for r in jobs.refetch_changes(spark, sf0001).collect()}
    stored = {r["id"] for r in jobs.catalog_records(spark, sf0001).select("id").collect()}
    landed = {r["id"] for r in jobs.land_pages_to_bronze(spark, sf0001).select("id").collect()} - {None}
    assert {i for i, c in changes.items() if c == "new"} == landed - stored and set(changes) <= landed


def test_extended_dimensions_of_whole_tables(spark, sf0001):
    got = jobs.extend_dimensions(spark, sf0001).collect()
    for facet in ("genre", "platform", "store"):
        rows = {r["value_name"]: r["value_id"] for r in got if r["facet"] == facet}
        assert sorted(rows.values()) == list(range(1, len(rows) + 1))
        old = {tuple(r)[::-1] for r in getattr(jobs, f"dim_{facet}")(spark, sf0001).collect()}
        assert old == {(r["value_name"], r["value_id"]) for r in got if r["facet"] == facet and not r["is_new"]}
