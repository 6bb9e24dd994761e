"""Structured Streaming variants: counts, vocabulary, pair counts and ingest as deliveries land."""
