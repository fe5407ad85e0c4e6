"""Every dashboard panel for one filter state.

``dashboard_panels`` returns the panels as separate DataFrames, for callers that render them.
``dashboard_refresh`` returns them as one long table (panel, position, row as JSON), so that
a single job can publish a whole refresh.  All panels read the same model, and the filter
state's picks are bound as literals, so each panel's filters reach the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetlake.operators import panels
from facetlake.operators.filters import selected_rows
from facetlake.operators.model import CatalogModel
from facetlake.spec import FilterState

PANELS = (
    "year_options",
    "genre_options",
    "platform_options",
    "maturity_options",
    "kpis",
    "top_genres",
    "top_platforms",
    "facet_matrix",
    "items_per_year",
    "rating_histogram",
    "median_by_facet_pair",
    "metric_scatter",
    "top_stores",
    "top_items",
)


def dashboard_panels(model: CatalogModel, state: FilterState = FilterState()) -> dict[str, DataFrame]:
    def rows(skip=None):
        return selected_rows(model, state, skip)

    everything = rows()
    return {
        "year_options": panels.year_options(model),
        "genre_options": panels.facet_options(model, "genre"),
        "platform_options": panels.facet_options(model, "platform"),
        "maturity_options": panels.maturity_options(model),
        "kpis": panels.kpis(everything),
        "top_genres": panels.top_facet(rows("genre"), "genre"),
        "top_platforms": panels.top_facet(rows("platform"), "platform"),
        "facet_matrix": panels.facet_matrix(everything, model),
        "items_per_year": panels.items_per_year(rows("year")),
        "rating_histogram": panels.rating_histogram(everything),
        "median_by_facet_pair": panels.median_by_facet_pair(everything, model),
        "metric_scatter": panels.metric_scatter(everything),
        "top_stores": panels.top_facet(everything, "store"),
        "top_items": panels.top_items(everything),
    }


def dashboard_refresh(model: CatalogModel, state: FilterState = FilterState()) -> DataFrame:
    """(panel, position, row): every panel's rows as JSON.

    ``position`` increases with each ordered panel's own order (it is not dense); the
    scatter's positions are arbitrary.  No panel is gathered into a single task.
    """
    out = None
    for name, df in dashboard_panels(model, state).items():
        rows = df.select(
            F.lit(name).alias("panel"),
            F.monotonically_increasing_id().alias("position"),
            F.to_json(F.struct(*df.columns)).alias("row"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out
