"""Ingestion, validation, publishing and deduplication of the raw feeds."""
