"""Structured Streaming forms of the jobs: sources (stored captures, topics,
text lines), idempotent and retried sinks, keyed state that survives
restarts, and a runner that drives a query over everything available."""
