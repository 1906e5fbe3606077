"""Data quality checks that explain dropped rows, double counting and split groups in reports."""
