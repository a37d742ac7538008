"""Readers for captured inputs: stored tables, message topics, text lines,
change envelopes, JDBC snapshots, side files and saved stream state."""
