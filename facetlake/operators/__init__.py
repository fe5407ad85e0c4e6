"""DataFrame operators: bronze cleaning, the silver/gold model, filters and dashboard panels."""
