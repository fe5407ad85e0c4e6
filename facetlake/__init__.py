"""facetlake: a Spark-native lakehouse for catalogues of items with multi-valued attributes.

Semi-structured item records (for example games with several genres, platforms and stores)
land as a bronze Parquet table, are cleaned into silver dimension, fact and bridge tables,
are published as query-ready gold tables, and feed cross-filtered dashboard analytics.
Every step is a DataFrame transformation built from Spark's own functions.
"""

from facetlake.spec import CATALOG, CatalogSpec, FacetSpec, FilterState

__all__ = ["CATALOG", "CatalogSpec", "FacetSpec", "FilterState"]
