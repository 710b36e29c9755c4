"""Declarative loads: one job description drives reading, stamping and writing.

A job description (JSON) names its source (``delimitedfile`` with declared
FIELDS, DELIMITER_RAW and HEADER, or ``json`` with a sample document in
SCHEMA), the file pattern DIR_RAW_FILES, and its target (HIVE_TABLE, ACTION
``update`` with UPDATEKEY, or any other action to append; PARTITION columns
or CUSTOMPARTITION stamps).  :func:`parse_job` checks a description in the
same order as the distributed run validation, before any data is read;
:func:`run_job` composes the library's readers, stamps and writers.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.globs import glob_to_regex
from stowage.functions.types import declared_schema
from stowage.operators.columns import STAMP_ENV, resolve_stamps, stamp
from stowage.sinks import tables, upsert
from stowage.sources import delimited, files, json_lines
from stowage.sources.json_lines import schema_from_example
from stowage.sources.landing import Landing


class JobError(ValueError):
    """A job description that cannot run; ``code`` names the first fault."""

    def __init__(self, code: str, detail: str = ""):
        super().__init__(f"{code}: {detail}" if detail else code)
        self.code = code


@dataclass(frozen=True)
class JobSpec:
    source_type: str
    pattern: str
    table: str
    action: str
    fields: tuple[tuple[str, str], ...] = ()
    delimiter: str = "|"
    header: bool = False
    sample: str | None = None
    update_key: str | None = None
    partition: tuple[str, ...] = ()
    stamps: tuple[tuple[str, str], ...] = field(default_factory=tuple)

    @property
    def is_update(self) -> bool:
        return self.action.lower() == "update"


def _absent(d: Mapping, key: str) -> bool:
    return d.get(key) is None


def parse_job(text: str, env: Mapping[str, str] | None = None) -> JobSpec:
    """Parse and check a job description; raise :class:`JobError` at the first fault.

    File matching (``no_files``) is checked by :func:`run_job` against the listing.
    """
    try:
        spec = json.loads(text)
    except ValueError as e:
        raise JobError("bad_json", str(e)) from None
    if not isinstance(spec, dict):
        raise JobError("bad_json", "not an object")
    src = spec.get("SOURCE") if isinstance(spec.get("SOURCE"), dict) else {}
    tgt = spec.get("TARGET") if isinstance(spec.get("TARGET"), dict) else {}
    stype = src.get("TYPE")
    if not isinstance(stype, str) or stype not in ("delimitedfile", "json", "rdbms"):
        raise JobError("unknown_source", repr(stype))
    if stype == "rdbms":
        raise JobError("not_implemented", "rdbms sources")
    fields: tuple = ()
    if stype == "delimitedfile":
        raw = src.get("FIELDS")
        if not isinstance(raw, list) or any(
            not isinstance(f, dict) or "," in str(f.get("NAME") or "") or "," in str(f.get("TYPE") or "") for f in raw
        ):
            raise JobError("bad_fields")
        fields = tuple((str(f.get("NAME")), str(f.get("TYPE"))) for f in raw)
        if not isinstance(src.get("HEADER"), bool):
            raise JobError("bad_header")
    action = tgt.get("ACTION") if isinstance(tgt.get("ACTION"), str) else ""
    if action.lower() == "update" and _absent(tgt, "UPDATEKEY"):
        raise JobError("no_update_key")
    partition = tgt.get("PARTITION")
    parts = (partition,) if isinstance(partition, str) else tuple(partition or ())
    entries: tuple = ()
    if _absent(tgt, "PARTITION") and isinstance(tgt.get("CUSTOMPARTITION"), list):
        for e in tgt["CUSTOMPARTITION"]:
            if not isinstance(e, list) or len(e) != 2:
                raise JobError("bad_stamp", repr(e))
            m = STAMP_ENV.match(e[1]) if isinstance(e[1], str) else None
            if m and env is not None and m.group(1) not in env:
                raise JobError("unset_variable", m.group(1))
        entries = tuple((str(a), str(b)) for a, b in tgt["CUSTOMPARTITION"])
    return JobSpec(
        source_type=stype,
        pattern=str(src.get("DIR_RAW_FILES") or ""),
        table=str(tgt.get("HIVE_TABLE") or ""),
        action=action,
        fields=fields,
        delimiter=str(src.get("DELIMITER_RAW") or "|"),
        header=bool(src.get("HEADER")),
        sample=src.get("SCHEMA") if isinstance(src.get("SCHEMA"), str) else None,
        update_key=str(tgt["UPDATEKEY"]) if not _absent(tgt, "UPDATEKEY") else None,
        partition=parts,
        stamps=entries,
    )


def _read_files(spark: SparkSession, job: JobSpec) -> DataFrame:
    try:
        if job.source_type == "json":
            return files.read_json_files(spark, job.pattern, schema_from_example(spark, job.sample or "{}"))
        return files.read_delimited_files(spark, job.pattern, job.delimiter, job.fields, job.header)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise JobError("no_files", job.pattern) from None


def read_job_source(spark: SparkSession, job: JobSpec, L: Landing | None = None) -> DataFrame:
    """The rows of the files that match a job's pattern, with the job's own separator and header flag.

    The files come from the landing tables ``L``; without them the pattern is a
    path on a file system that Spark can read.
    """
    if L is None:
        return _read_files(spark, job)
    matched = L.landed_files.where(F.col("path").rlike(glob_to_regex(job.pattern)))
    if matched.isEmpty():
        raise JobError("no_files", job.pattern)
    ids = matched.select("file_id")
    if job.source_type == "json":
        schema = schema_from_example(spark, job.sample or "{}")
        return json_lines.parse_json_lines(L.json_lines.join(ids, "file_id", "left_semi"), schema).drop("file_id", "line_no")
    layout = matched.select(
        "file_id", F.lit(job.delimiter).alias("delimiter"), F.lit(job.header).alias("has_header"), "path",
        "file_date", "landed_at",
    )
    lines = delimited.data_lines(L.text_lines.join(ids, "file_id", "left_semi"), layout)
    names = [n for n, _ in job.fields]
    schema = declared_schema(job.fields)
    return delimited.typed_records(lines, names, [t for _, t in job.fields]).select(
        *[F.col(f"`{n}`").cast(schema[n].dataType) for n in names]
    )


def run_job(
    spark: SparkSession,
    job: JobSpec,
    L: Landing | None,
    run_time: dt.datetime,
    env: Mapping[str, str],
    journal_root: str,
    table_name: Callable[[str], str] = str,
    run_id: str | None = None,
) -> dict:
    """Run one load: read, stamp (before any merge), then append or upsert.

    An update that stopped is finished by running it again with its ``run_id``.
    """
    rows = read_job_source(spark, job, L)
    stamps = resolve_stamps([list(s) for s in job.stamps], run_time, env) if job.stamps else []
    rows = stamp(rows, stamps)
    table = table_name(job.table)
    partition_by = list(job.partition) or [name for name, _ in stamps]
    if job.is_update:
        if not tables.table_exists(spark, table):
            raise JobError("no_table", f"update needs an existing table {table}")
        # The merge reads its source several times: parse the files once.
        path = f"{journal_root.rstrip('/')}/source_rows-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        upsert.upsert(spark, table, spark.read.parquet(path), job.update_key, journal_root, run_id)
    else:
        tables.append(rows, table, partition_by=partition_by)
    return {"table": table, "action": "update" if job.is_update else "append"}


def safe_name(table: str) -> str:
    return re.sub(r"[^0-9A-Za-z_]", "_", table)
