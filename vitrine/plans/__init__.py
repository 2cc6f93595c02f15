"""Predefined jobs. Each takes a SparkSession and the source table directory, and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with equivalent queries in plain DuckDB SQL.
"""

from datetime import UTC, datetime

# Default cutoff between the training data for models and graphs and the holdout data used to evaluate them.
HOLDOUT_START = datetime(2024, 1, 1, tzinfo=UTC)
