"""Ingest fetch runs and service responses into the raw layer."""
