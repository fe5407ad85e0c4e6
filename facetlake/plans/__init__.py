"""Multi-table jobs: the medallion refresh, its integrity report and the dashboard refresh."""
