"""DataFrame operators: records, panes, watermarks and lateness, firings,
keyed state, enrichment, change logs, routing and user functions."""
