"""Fetch monitoring metrics derived from the response logs."""
