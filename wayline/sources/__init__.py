"""Schemas, table loading and file-format ingest."""
