"""DataFrame operators: layouts, lookups, matching, enrichment and history."""
