"""Corpus preparation for language model training: filtering, deduplication and sequence packing.

Nothing else in the library depends on this package. Its operators take DataFrames and read only
the columns they specify, so extra columns do not affect them.
"""
