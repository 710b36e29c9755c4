"""JVM-side expressions that turn raw text into tokens and typed cells.

Everything here builds Catalyst expressions (regular expressions, try-casts),
so parsing runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers accepted by the typed load.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_MICROS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}$"

_QUOTED_TOKEN = r'^"[^"]*(?:""[^"]*)*"\z'
_REGEX_SPECIALS = r"([\\^$.|?*+()\[\]{}])"


def strip_carriage_return(line: Column) -> Column:
    """A trailing carriage return is line-ending residue, not data."""
    return F.regexp_replace(line, r"\r$", "")


def _regex_literal(text: Column) -> Column:
    return F.regexp_replace(text, _REGEX_SPECIALS, r"\\$1")


def _class_literal(ch: Column) -> Column:
    return F.regexp_replace(ch, r"([\\\]\[^&-])", r"\\$1")


def token_pattern(delimiter: Column) -> Column:
    """Regular expression matching one delimiter-led token of a record.

    A token wholly enclosed in double quotes may contain the delimiter (a
    doubled quote inside stands for one); any other token runs to the next
    delimiter.  Built once per file from the file's (possibly
    multi-character) delimiter.  Both alternatives are written in unrolled
    form (character classes, with a group repeated only at a doubled quote or
    a partial delimiter), so matching never recurses per character and very
    long values are safe.
    """
    d = _regex_literal(delimiter)
    first = F.substring(delimiter, 1, 1)
    first_cls = _class_literal(first)
    rest = _regex_literal(F.substring(delimiter, 2, 1 << 20))
    plain = F.when(
        F.length(delimiter) == 1, F.concat(F.lit("[^"), first_cls, F.lit("]*"))
    ).otherwise(
        F.concat(
            F.lit("[^"), first_cls, F.lit("]*(?:"), _regex_literal(first), F.lit("(?!"), rest,
            F.lit(")[^"), first_cls, F.lit("]*)*"),
        )
    )
    quoted = F.concat(F.lit(r'"[^"]*(?:""[^"]*)*"(?='), d, F.lit(r"|\z)"))
    return F.concat(F.lit("(?s)(?:"), d, F.lit(")("), quoted, F.lit("|"), plain, F.lit(")"))


def split_tokens(line: Column, delimiter: Column, pattern: Column | None = None) -> Column:
    """Split a record into raw tokens (quotes kept; see :func:`unquote`).

    ``pattern`` is the file's :func:`token_pattern`; Spark keeps the last
    compiled pattern, and the lines of one file share it.
    """
    if pattern is None:
        pattern = token_pattern(delimiter)
    return F.regexp_extract_all(F.concat(delimiter, line), pattern, F.lit(1))


def _raw(text: str) -> str:
    """A Spark SQL raw string literal (backslashes kept as written)."""
    if "'" in text:
        raise ValueError("raw literals here never hold a single quote")
    return f"r'{text}'"


def unquote_sql(token: str) -> str:
    """SQL: enclosing quotes removed (a doubled quote inside stands for one); empty -> NULL."""
    inner = f"""replace(substring({token}, 2, length({token}) - 2), '""', '"')"""
    return f"nullif(CASE WHEN {token} RLIKE {_raw(_QUOTED_TOKEN)} THEN {inner} ELSE {token} END, '')"


def tokenize(line: Column, delimiter: Column, pattern: Column | None = None) -> Column:
    """array<string> of a record's raw tokens; bind a field with :func:`field_token`.

    The array has one element per token after quote handling (a quoted
    delimiter does not split), so its size is the record's token count.
    """
    return split_tokens(line, delimiter, pattern)


def field_token(tokens: str, position: int) -> Column:
    """Token at a 0-based position of the named token array, quotes removed; missing or empty -> NULL."""
    return F.expr(unquote_sql(f"get(`{tokens}`, {position})"))


def convert_sql(token: str, rule: str) -> str:
    """SQL converting the text expression ``token`` with a typed-load rule (see :func:`convert`)."""
    t = rule.lower()
    if t in ("bigint", "int", "smallint", "tinyint"):
        return f"CASE WHEN {token} RLIKE {_raw(INTEGER_TEXT)} THEN try_cast({token} AS {t}) END"
    if t in ("double", "float"):
        return f"CASE WHEN {token} RLIKE {_raw(DECIMAL_TEXT)} OR {token} = 'NaN' THEN try_cast({token} AS {t}) END"
    if t.startswith("decimal"):
        return f"CASE WHEN {token} RLIKE {_raw(DECIMAL_TEXT)} THEN try_cast({token} AS {t}) END"
    if t == "timestamp":
        full = (
            f"CASE WHEN {token} RLIKE {_raw(DATE_TEXT)} THEN concat({token}, ' 00:00:00') "
            f"WHEN {token} RLIKE {_raw(DATETIME_TEXT)} THEN {token} END"
        )
        # The explicit offset makes the parse independent of the session time zone.
        return f"try_to_timestamp(concat({full}, ' +0000'), 'yyyy-MM-dd HH:mm:ss Z')"
    if t == "timestamp_iso":
        return (
            f"CASE WHEN {token} RLIKE {_raw(ISO_MICROS_TEXT)} THEN "
            f"""try_to_timestamp(concat({token}, ' +0000'), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS Z") END"""
        )
    if t == "date":
        return (
            f"CASE WHEN {token} RLIKE {_raw(DATE_TEXT)} OR {token} RLIKE {_raw(DATETIME_TEXT)} "
            f"THEN try_to_date(substring({token}, 1, 10), 'yyyy-MM-dd') END"
        )
    if t == "boolean":
        return f"CASE lower({token}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    return f"CAST({token} AS string)"


def convert(token: str, rule: str) -> Column:
    """Convert the text column named ``token`` with a typed-load rule.

    Integers: optional sign and digits, in range; doubles and floats: decimal
    or exponent notation or ``NaN`` (a thousands separator gives NULL);
    ``decimal(p,s)`` the same without NaN; ``timestamp``: ``yyyy-MM-dd``
    (midnight) or ``yyyy-MM-dd HH:mm:ss`` as UTC; ``timestamp_iso``:
    ``yyyy-MM-ddTHH:mm:ss.ffffff`` as UTC; ``date``: the date part of either
    date form; ``boolean``: true/false in any case.  Bad cells become NULL;
    the row is kept.  Built as one SQL expression, a single call to the JVM.
    """
    return F.expr(convert_sql(f"`{token}`", rule))


def with_computed(df, name: str, expr: Column):
    """Add an expensive column that is computed exactly once per row.

    Catalyst substitutes a projected expression into filters pushed below the
    projection and into collapsed projections, so a costly expression used by
    several later columns could run several times per row.  Producing it from
    a generator (one-element ``inline``) is a boundary neither rule crosses.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
