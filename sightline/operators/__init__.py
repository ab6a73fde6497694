"""DataFrame operators: deduplication, ranking, lookups, skew handling, schema checks, reports."""
