"""Declared field types and the Spark types a typed load applies.

Delimited sources declare their fields as ``name:type`` pairs.  By default
(``classic`` mode) the loader keeps the project's historical mapping, in which five names do not mean
what they mean in SQL (``smallint`` loads 32-bit, ``tinyint`` 16-bit,
``decimal`` as a double, ``date`` as a timestamp and ``timestamp`` as text) so
that existing jobs keep producing the same table schemas.  ``native`` mode is
the opt-in mapping in which every name keeps its SQL meaning.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fourteen fields of the account feed, in record order.
FEED_FIELDS = (
    "acct_id", "branch", "tier", "risk", "balance", "rate", "score", "flags",
    "holder", "opened", "updated", "active", "status", "region",
)

# The feed's declared field types, in record order.
FEED_DECLARED = (
    "bigint", "int", "smallint", "tinyint", "decimal", "double", "float", "byte",
    "string", "date", "timestamp", "boolean", "string", "string",
)

# Declared name -> Spark SQL type under the project's historical mapping.
# Any other name loads as a string.
CLASSIC_TYPES = {
    "bigint": "bigint",
    "int": "int",
    "smallint": "int",
    "tinyint": "smallint",
    "double": "double",
    "decimal": "double",
    "float": "float",
    "byte": "tinyint",
    "string": "string",
    "date": "timestamp",
    "timestamp": "string",
    "boolean": "boolean",
}

# Declared name -> Spark SQL type when names keep their SQL meaning.
NATIVE_TYPES = {
    "bigint": "bigint",
    "int": "int",
    "smallint": "smallint",
    "tinyint": "tinyint",
    "double": "double",
    "decimal": "decimal(38,18)",
    "float": "float",
    "byte": "tinyint",
    "string": "string",
    "date": "date",
    "timestamp": "timestamp",
    "boolean": "boolean",
}

MODES = {"classic": CLASSIC_TYPES, "native": NATIVE_TYPES}


_SIMPLE = {
    "bigint": T.LongType(), "int": T.IntegerType(), "smallint": T.ShortType(), "tinyint": T.ByteType(),
    "double": T.DoubleType(), "float": T.FloatType(), "string": T.StringType(), "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(), "date": T.DateType(),
}


def data_type(name: str) -> T.DataType:
    """DataType for a simple SQL type name (no session needed)."""
    name = name.strip().lower()
    if name in _SIMPLE:
        return _SIMPLE[name]
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return T._parse_datatype_string(name)


def struct_of(columns: str) -> T.StructType:
    """StructType from ``name type, ...`` with simple types (no session needed)."""
    fields = []
    for part in columns.split(","):
        name, typ = part.strip().split(None, 1)
        fields.append(T.StructField(name, data_type(typ), True))
    return T.StructType(fields)


def spark_type_for(declared: str, mode: str = "classic") -> str:
    """Spark SQL type name for one declared type name (matched after lower-casing)."""
    name = (declared or "").strip().lower()
    table = MODES[mode]
    if name in table:
        return table[name]
    if mode == "native":
        # Native mode accepts any Spark DDL type, e.g. decimal(12,2).
        return T._parse_datatype_string(name).simpleString()
    return "string"


def declared_schema(fields: Iterable[tuple[str, str]], mode: str = "classic") -> T.StructType:
    """StructType for an ordered list of (name, declared type); every field nullable."""
    return T.StructType(
        [T.StructField(n, data_type(spark_type_for(t, mode)), True) for n, t in fields]
    )


def feed_schema(mode: str = "classic") -> T.StructType:
    return declared_schema(zip(FEED_FIELDS, FEED_DECLARED), mode)


def spark_type_column(declared: Column, mode: str = "classic") -> Column:
    """Column form of :func:`spark_type_for` under a fixed mapping (unknown names -> string)."""
    table = MODES[mode]
    pairs: list[Column] = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.lower(declared)), F.lit("string"))


def field_list(names: Sequence[str], types: Sequence[str]) -> list[tuple[str, str]]:
    return list(zip(names, types))
