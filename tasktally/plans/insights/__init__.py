"""Breakdowns of completion beyond the six published reports."""
