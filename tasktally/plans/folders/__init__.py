"""Batch processing of multiple raw layers stored as folders of small JSON files."""
