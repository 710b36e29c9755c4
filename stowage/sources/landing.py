"""The landing area's own tables, stored as Parquet under one folder.

``landed_files`` lists delivered files (path, format, separator, header flag,
business date, arrival time); ``text_lines`` and ``json_lines`` hold the
files' physical lines keyed by (file_id, line_no); ``account_master`` is the
stored table that loads append to or merge into; ``load_jobs`` and
``load_runs`` hold job descriptions and their runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "landed_files", "text_lines", "json_lines", "account_master", "load_jobs", "load_runs",
)


# Tables whose rows are parsed line by line (the expensive per-row work).
LINE_TABLES = ("text_lines", "json_lines")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a table with fewer splits than cores, so that all of them parse it.

    Spark cuts larger tables into one split for each core at least; only tables
    under 4 MB a core (``spark.sql.files.openCostInBytes``) have fewer.  Several
    of their splits may also lie in one row group, which a single task reads.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_landing(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landing table; Parquet keeps pruning and filter pushdown at the scan."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if name in LINE_TABLES else df


class Landing:
    """Lazy accessors for the landing tables under ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDING_TABLES:
            return read_landing(self.spark, self.tables_dir, name)
        raise AttributeError(name)
