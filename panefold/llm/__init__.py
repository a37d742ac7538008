"""Operators for preparing text corpora: deduplication, decontamination, filtering, mixing, formatting and scoring."""
