"""The processed layer: cleaned todos, flattened users and the merged table."""
