"""Read schemas shaped by a sample JSON document.

A JSON job gives an example document instead of a schema.  The loader asks
Spark (``schema_of_json``) for the schema of that one document; the data files
play no part.  :func:`infer_sample_ddl` restates the same inference rules in
plain Python so that a distributed job over many job descriptions can infer
each sample inside its task (Spark's function only accepts a literal).
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1
_MAX_PRECISION = 38


def schema_from_example(spark: SparkSession, sample: str) -> T.StructType:
    """Struct schema Spark infers from one sample document.

    A top-level array of objects gives the union of their fields; any other
    non-object sample is rejected.
    """
    ddl = spark.range(1).select(F.schema_of_json(F.lit(sample))).first()[0]
    dtype = T.DataType.fromDDL(ddl)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        dtype = dtype.elementType
    if not isinstance(dtype, T.StructType):
        raise ValueError(f"sample document must be an object or an array of objects, got {ddl}")
    return dtype


# --- the same rules in Python -------------------------------------------------
# Types are tuples: ("bigint",), ("double",), ("decimal", p), ("boolean",),
# ("string",), ("null",), ("struct", {name: type}), ("array", element).


def _infer(value: Any) -> tuple:
    if value is None:
        return ("null",)
    if isinstance(value, bool):
        return ("boolean",)
    if isinstance(value, int):
        if _LONG_MIN <= value <= _LONG_MAX:
            return ("bigint",)
        digits = len(str(abs(value)))
        return ("decimal", digits) if digits <= _MAX_PRECISION else ("double",)
    if isinstance(value, float):
        return ("double",)
    if isinstance(value, str):
        return ("string",)
    if isinstance(value, dict):
        return ("struct", {k: _infer(v) for k, v in value.items()})
    if isinstance(value, list):
        elem: tuple = ("null",)
        for v in value:
            elem = _compatible(elem, _infer(v))
        return ("array", elem)
    return ("string",)


def _compatible(a: tuple, b: tuple) -> tuple:
    if a == b:
        return a
    if a[0] == "null":
        return b
    if b[0] == "null":
        return a
    kinds = {a[0], b[0]}
    if kinds <= {"bigint", "double", "decimal"}:
        if "double" in kinds:
            return ("double",)
        pa = a[1] if a[0] == "decimal" else 20
        pb = b[1] if b[0] == "decimal" else 20
        p = max(pa, pb)
        return ("decimal", p) if p <= _MAX_PRECISION else ("double",)
    if a[0] == "struct" and b[0] == "struct":
        merged = dict(a[1])
        for k, v in b[1].items():
            merged[k] = _compatible(merged[k], v) if k in merged else v
        return ("struct", merged)
    if a[0] == "array" and b[0] == "array":
        return ("array", _compatible(a[1], b[1]))
    return ("string",)


def _canonical(t: tuple) -> tuple | None:
    """NULL becomes string; empty objects (and arrays of them) disappear."""
    if t[0] == "null":
        return ("string",)
    if t[0] == "array":
        e = _canonical(t[1])
        return None if e is None else ("array", e)
    if t[0] == "struct":
        fields = {}
        for k, v in t[1].items():
            c = _canonical(v) if k else None
            if c is not None:
                fields[k] = c
        return ("struct", fields) if fields else None
    return t


def _ddl(t: tuple) -> str:
    if t[0] == "decimal":
        return f"decimal({t[1]},0)"
    if t[0] == "array":
        return f"array<{_ddl(t[1])}>"
    if t[0] == "struct":
        return "struct<" + ",".join(f"{k}:{_ddl(v)}" for k, v in sorted(t[1].items())) + ">"
    return t[0]


def infer_sample_columns(sample: str) -> list[tuple[str, str]] | None:
    """(name, DDL type) per top-level column of a sample's schema, sorted by name.

    None when the sample is not JSON, or is neither an object nor an array of objects.
    """
    try:
        doc = json.loads(sample)
    except (TypeError, ValueError):
        return None
    if isinstance(doc, list):
        t: tuple = ("null",)
        for v in doc:
            t = _compatible(t, _infer(v))
        if t[0] not in ("struct", "null"):
            return None
        if t[0] == "null":
            return []
    elif isinstance(doc, dict):
        t = _infer(doc)
    else:
        return None
    c = _canonical(t)
    if c is None:
        return []
    return [(k, _ddl(v)) for k, v in sorted(c[1].items())]
