"""stowage: load raw landed files into analytics tables with Spark.

Delimited text and JSON lines are read under declared or example-derived
schemas, then appended to catalog tables or merged into them by key, cell by
cell.  Tables are ORC by default and can be partitioned by data columns or by
stamped values (a literal, the run date, an environment variable).  Every data
step is a DataFrame plan; Python only handles job descriptions and small
per-row helpers.
"""

from stowage.functions.types import FEED_FIELDS, declared_schema, spark_type_for
from stowage.session import Workspace

__all__ = ["FEED_FIELDS", "Workspace", "declared_schema", "spark_type_for"]
