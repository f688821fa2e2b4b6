"""DataFrame operators of the study: ingest, alignment, comparison, profiles, evaluation and models."""
