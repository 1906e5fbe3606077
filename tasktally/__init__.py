"""Task-completion analytics on Apache Spark: ingest, clean and report on todos and users."""

__version__ = "0.1.0"
