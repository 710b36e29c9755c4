"""Readers for landed files on a file system, selected by path glob.

These are the loader's entry points for real deliveries (HDFS, object
storage or ``file://``): Spark's CSV and text readers do the file splitting,
and the same typed-load rules as the line-table scans convert the cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.sources.delimited import typed_columns
from stowage.sources.json_lines import parse_json_lines


def read_delimited_files(
    spark: SparkSession,
    path: str,
    delimiter: str,
    fields: Sequence[tuple[str, str]],
    header: bool = False,
    mode: str = "classic",
) -> DataFrame:
    """Delimited files bound by position to declared fields, then typed.

    Tokens are read as text (so a bad cell never drops its row) and converted
    with the typed-load rules.  With ``header`` the first line of each file is
    skipped and its names are ignored.
    """
    names = [n for n, _ in fields]
    text_schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    raw = (
        spark.read.option("sep", delimiter)
        .option("header", str(bool(header)).lower())
        .option("enforceSchema", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .schema(text_schema)
        .csv(path)
    )
    return raw.select(*typed_columns(names, [t for _, t in fields], mode))


def read_json_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON-lines files under a fixed schema, by the same rules as the line-table scans."""
    lines = spark.read.text(path).select(F.lit(0).alias("file_id"), F.lit(0).alias("line_no"), F.col("value").alias("line"))
    return parse_json_lines(lines, schema).drop("file_id", "line_no")
