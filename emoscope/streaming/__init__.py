"""Incremental ingest and continuously updated study tables."""
