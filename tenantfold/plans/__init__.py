"""End-to-end jobs over a dataset folder. Each public job takes ``(spark, root)`` and returns a DataFrame."""
