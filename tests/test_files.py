"""Readers over real files: globs, dirty delimited rows, JSON shaped by a sample.

All rows below are made up for the tests.
"""

import os
import tempfile

from pyspark.sql import types as T

from stowage.functions.types import declared_schema, spark_type_for
from stowage.sources.files import read_delimited_files, read_json_files


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_declared_types_keep_the_historical_mapping():
    schema = declared_schema([("field1", "int"), ("field2", "string"), ("field3", "boolean"), ("field4", "date"), ("field5", "float")])
    assert [f.dataType for f in schema] == [T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampType(), T.FloatType()]
    assert all(f.nullable for f in schema)
    assert spark_type_for("bigint") == "bigint"
    assert spark_type_for("BIGINT") == "bigint"
    assert spark_type_for("decimal") == "double" and spark_type_for("long") == "string"
    assert spark_type_for("smallint", "native") == "smallint" and spark_type_for("decimal", "native") == "decimal(38,18)"


def test_brace_and_range_glob_selects_days(spark):
    folder = tempfile.mkdtemp(prefix="stowage-files-")
    for day in range(25, 33):
        _write(folder, f"data_201703{day}.txt", f"{day}|d{day}|1.5\n")
    rows = read_delimited_files(
        spark, f"{folder}/data_201703{{2[7-9],3[0-1]}}.txt", "|",
        [("field1", "int"), ("field2", "string"), ("field3", "decimal")],
    ).collect()
    assert sorted(r.field1 for r in rows) == [27, 28, 29, 30, 31]
    assert all(isinstance(r.field3, float) for r in rows)


def test_dirty_delimited_rows_keep_their_row(spark):
    folder = tempfile.mkdtemp(prefix="stowage-files-")
    _write(folder, "dirty.txt", "1|a|1.5\n2||\n3|\"\"|2\n4|\"x|y\"|3\n5|short\n6|long|1|extra\nx|bad|1\n8|g|1,000.5\n")
    rows = read_delimited_files(spark, f"{folder}/dirty.txt", "|", [("a", "int"), ("b", "string"), ("c", "double")]).collect()
    got = {(r.a, r.b, r.c) for r in rows}
    assert (1, "a", 1.5) in got and (2, None, None) in got and (3, None, 2.0) in got
    assert (4, "x|y", 3.0) in got and (5, "short", None) in got and (6, "long", 1.0) in got
    assert (None, "bad", 1.0) in got and (8, "g", None) in got
    assert len(rows) == 8


def test_header_lines_are_skipped_by_position(spark):
    folder = tempfile.mkdtemp(prefix="stowage-files-")
    _write(folder, "a.tsv", "ID\tNAME\n1\tx\n")
    _write(folder, "b.tsv", "other\tnames\n2\ty\n")
    rows = read_delimited_files(spark, f"{folder}/*.tsv", "\t", [("id", "int"), ("name", "string")], header=True).collect()
    assert sorted((r.id, r.name) for r in rows) == [(1, "x"), (2, "y")]
