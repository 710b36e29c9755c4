"""Delimited records: split, bind to declared fields by position, convert to types.

Landed files arrive as rows of ``text_lines`` (file_id, line_no, line); a file
is its lines in line_no order and its separator and header flag come from
``landed_files``.  Everything is a narrow per-line map after one join of the
lines with the small per-file listing, so the largest table is read once,
never shuffled, and a file holding a large share of all lines does not create
a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions import parsing
from stowage.functions.globs import glob_to_regex
from stowage.functions.types import FEED_DECLARED, FEED_FIELDS, spark_type_for

DEFAULT_DELIMITER = "|"


def file_layouts(landed_files: DataFrame) -> DataFrame:
    """Per-file separator, header flag and token pattern (built once per file)."""
    return landed_files.select(
        "file_id", "delimiter", "has_header", parsing.token_pattern(F.col("delimiter")).alias("pattern")
    )


def lines_with_layout(text_lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Attach each line's file separator and header flag.

    A file missing from the listing is read with ``|`` and no header.
    """
    layout = file_layouts(landed_files)
    return text_lines.join(layout, "file_id", "left").select(
        "file_id",
        "line_no",
        parsing.strip_carriage_return(F.col("line")).alias("line"),
        F.coalesce(F.col("delimiter"), F.lit(DEFAULT_DELIMITER)).alias("delimiter"),
        F.coalesce(F.col("has_header"), F.lit(False)).alias("has_header"),
        F.coalesce(F.col("pattern"), parsing.token_pattern(F.lit(DEFAULT_DELIMITER))).alias("pattern"),
    )


def data_lines(text_lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Lines that become records: not blank, and not line 1 of a file with a header."""
    lines = lines_with_layout(text_lines, landed_files)
    return lines.where((F.col("line") != "") & ~(F.col("has_header") & (F.col("line_no") == 1)))


def conversion(declared: str, mode: str) -> tuple[str, str]:
    """(Spark type, conversion rule) for a declared type under a type mode."""
    spark_type = spark_type_for(declared, mode)
    rule = spark_type
    if mode == "native" and declared.lower() == "timestamp":
        rule = "timestamp_iso"
    return spark_type, rule


def with_tokens(lines: DataFrame) -> DataFrame:
    pattern = F.col("pattern") if "pattern" in lines.columns else None
    return parsing.with_computed(lines, "tokens", parsing.tokenize(F.col("line"), F.col("delimiter"), pattern))


def token_columns(fields: Sequence[str] = FEED_FIELDS) -> list[Column]:
    """Tokens bound by position; missing tokens are NULL and extra tokens are dropped."""
    return [parsing.field_token("tokens", i).alias(name) for i, name in enumerate(fields)]


def typed_columns(
    fields: Sequence[str] = FEED_FIELDS,
    declared: Sequence[str] = FEED_DECLARED,
    mode: str = "classic",
    source: str | None = None,
) -> list[Column]:
    """Typed cells from the text columns named like the fields (or ``source`` prefixed)."""
    out = []
    for name, decl in zip(fields, declared):
        spark_type, rule = conversion(decl, mode)
        text = f"`{source}{name}`" if source else f"`{name}`"
        out.append(F.expr(f"CAST({parsing.convert_sql(text, rule)} AS {spark_type}) AS `{name}`"))
    return out


def text_records(lines: DataFrame, fields: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """file_id, line_no and the fields as text, from data lines."""
    return with_tokens(lines).select("file_id", "line_no", *token_columns(fields))


def typed_records(
    lines: DataFrame,
    fields: Sequence[str] = FEED_FIELDS,
    declared: Sequence[str] = FEED_DECLARED,
    mode: str = "classic",
) -> DataFrame:
    """file_id, line_no and the fields converted to their declared types."""
    text = text_records(lines, fields)
    return text.select("file_id", "line_no", *typed_columns(fields, declared, mode))


def scan_delimited(text_lines: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Every data line of every file as the feed's fields, as text."""
    return text_records(data_lines(text_lines, landed_files))


def scan_typed(text_lines: DataFrame, landed_files: DataFrame, mode: str = "classic") -> DataFrame:
    """Every data line with the declared types applied (bad cells NULL, rows kept)."""
    return typed_records(data_lines(text_lines, landed_files), mode=mode)


def scan_with_forced_header(
    text_lines: DataFrame, landed_files: DataFrame, path_prefix: str, delimiter: str = DEFAULT_DELIMITER
) -> DataFrame:
    """Files under ``path_prefix`` read with one separator and the header flag set.

    The first non-empty line of each file is dropped whatever it holds; names
    always come from the declared fields.  The per-file first line is found by
    an aggregate (partial per task, one row per file), never by sorting a file.
    """
    files = landed_files.where(F.col("path").startswith(path_prefix)).select("file_id")
    lines = text_lines.join(files, "file_id", "left_semi").select(
        "file_id", "line_no", parsing.strip_carriage_return(F.col("line")).alias("line")
    ).where(F.col("line") != "")
    first = lines.groupBy("file_id").agg(F.min("line_no").alias("first_line"))
    kept = (
        lines.join(first, "file_id")
        .where(F.col("line_no") != F.col("first_line"))
        .select(
            "file_id", "line_no", "line", F.lit(delimiter).alias("delimiter"),
            parsing.token_pattern(F.lit(delimiter)).alias("pattern"),
        )
    )
    return text_records(kept)


def files_matching(landed_files: DataFrame, glob: str) -> DataFrame:
    """Listing rows whose whole path matches the glob; an empty match is an error."""
    matched = landed_files.where(F.col("path").rlike(glob_to_regex(glob)))
    if matched.limit(1).count() == 0:
        raise FileNotFoundError(f"no landed file matches {glob!r}")
    return matched


def scan_glob(text_lines: DataFrame, landed_files: DataFrame, glob: str, mode: str = "classic") -> DataFrame:
    """Typed records of exactly the files whose path matches ``glob`` (re-deliveries included)."""
    matched = files_matching(landed_files, glob)
    lines = text_lines.join(matched.select("file_id"), "file_id", "left_semi")
    return typed_records(data_lines(lines, matched), mode=mode)
