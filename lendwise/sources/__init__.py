"""Readers, raw-feed ingestion and export of the lending tables."""
