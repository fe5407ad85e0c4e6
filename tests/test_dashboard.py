"""The whole-dashboard refresh agrees with the individual panel jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from facetlake import jobs
from facetlake.plans.dashboard import PANELS

ORDERED = ("top_genres", "top_stores", "rating_histogram", "top_items", "facet_matrix", "items_per_year")


def test_refresh_holds_every_panel(spark, sf001):
    state = {"year": "%", "genre": "Action", "platform": "%", "maturity": "%"}
    rows = jobs.dashboard_refresh(spark, sf001, **state).collect()
    by_panel = {}
    for r in rows:
        by_panel.setdefault(r["panel"], []).append((r["position"], r["row"]))
    assert set(by_panel) <= set(PANELS)
    for name in ("kpis", "metric_scatter", *ORDERED):
        df = getattr(jobs, name)(spark, sf001, **state)
        single = [r[0] for r in df.select(F.to_json(F.struct(*df.columns))).collect()]
        refreshed = [row for _, row in sorted(by_panel.get(name, []))]
        if name in ORDERED:
            assert refreshed == single, name
        else:
            assert sorted(refreshed) == sorted(single), name
