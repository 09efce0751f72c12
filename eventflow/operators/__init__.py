"""DataFrame-to-DataFrame operators: ingestion, lookups, running results, windows, patterns, routing, text."""
