"""Approximate jobs that use sketches and sampling to produce estimates with known error bounds."""
