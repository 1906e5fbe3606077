"""The six published reports, their previews and their incremental refresh."""
