"""Model training jobs. Spark scans every row; only bounded-size aggregates reach the driver."""
