"""Physical plan checks: no Python evaluation, one explode for the model, filters reach scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from facetlake import jobs
from facetlake.operators.clean import dedup_audit
from facetlake.operators.model import CatalogModel, build_facts
from facetlake.sources.tables import catalog_records


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name", ["kpis", "facet_matrix", "median_by_facet_pair", "clean_flat", "land_pages_to_bronze", "page_run_audit",
             "validate_bronze_records", "top_items_by_selection"]
)
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert node not in plan, name


def test_model_explodes_once(spark, sf0001):
    plan = _plan(build_facts(catalog_records(spark, sf0001)))
    assert plan.count("Generate ") == 1


def test_links_are_hashed_without_the_items_text(spark, sf0001):
    plan = _plan(build_facts(catalog_records(spark, sf0001)).where("kind > 0"))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_audit_reads_the_parsed_records_of_the_model(spark, sf0001):
    model = CatalogModel(catalog_records(spark, sf0001)).materialize(profile=False)
    assert "parse_json" not in _plan(dedup_audit(model.bronze))
    assert dedup_audit(model.bronze).collect() == dedup_audit(catalog_records(spark, sf0001)).collect()


def test_maturity_is_parsed_once_a_record(spark, sf0001):
    assert _plan(jobs.fill_default(spark, sf0001)).count("parseJson") == 1


def test_equality_picks_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.top_items(spark, sf0001, year="2019", maturity="Teen"))
    assert "EqualTo(year_text,2019)" in plan and "EqualTo(maturity,Teen)" in plan


def test_per_state_top_k_is_limited_map_side(spark, sf0001):
    plan = _plan(jobs.top_items_by_selection(spark, sf0001))
    assert "WindowGroupLimit" in plan
