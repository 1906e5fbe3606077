"""Readers for the input tables, the response logs, raw JSON folders and the live service."""
