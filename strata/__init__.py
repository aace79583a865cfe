"""strata: DataFrame operators and study jobs for panel, video, catalog and job-posting analytics on Spark.

Every operator is a plain function over DataFrames or Columns, so jobs compose with ``DataFrame.transform``
and Catalyst sees the whole plan. The ``plans`` modules hold the ready-made jobs; each takes a SparkSession
and the folder holding the input tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
