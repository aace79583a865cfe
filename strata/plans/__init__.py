"""Ready-made jobs of the four studies. Each public job takes ``(spark, source_dir)`` and returns a DataFrame."""
