"""DataFrame operators: deduplication, lookups, quality checks and KPI measures."""
