"""cellforge: per-entity behaviour features, ETL, vector encoding and models on Spark.

The library turns an event log into one row of features per entity through a
two-level aggregation (sum each measure per entity and dimension value, then
summarise those cell sums per entity), chains SQL steps into wide tables,
encodes wide tables as ML vectors and trains, tunes and applies logistic
regression, all on DataFrames, Spark SQL and ``pyspark.ml``.
"""

from cellforge.spec import Calculator, DateRange, FeatureSpec, Task

__all__ = ["Calculator", "DateRange", "FeatureSpec", "Task"]
__version__ = "0.1.0"
