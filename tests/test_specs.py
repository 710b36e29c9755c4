import brute
from helpers import assert_same_rows
from stowage.plans import reports


def test_glob_matches_recursive_matcher(spark, mid_dir):
    got = {(r.job_id, r.file_id) for r in reports.glob_matches(spark, mid_dir).collect()}
    assert got == brute.glob_matches(mid_dir)


def test_validate_runs_matches_checklist(spark, mid_dir):
    assert_same_rows(reports.validate_runs(spark, mid_dir).collect(), brute.validate_runs(mid_dir))


def test_declared_schemas_mapping(spark, small_dir):
    rows = reports.declared_schemas(spark, small_dir).collect()
    mapping = {r.declared: r.spark_type for r in rows}
    assert mapping.get("smallint") == "int" and mapping.get("tinyint") == "smallint"
    assert mapping.get("date") == "timestamp" and mapping.get("timestamp") == "string"
    for r in rows:
        assert "," not in (r.declared or "")


def test_example_schema_inference_agrees_with_spark(spark, mid_dir):
    from stowage.functions.json_schema import infer_sample_columns, schema_from_example

    samples = [
        '{"acct_id":1,"b":1.5,"geo":{"lat":1.5,"Lon":2},"tags":["x"],"e":{},"n":null,"arr":[]}',
        '[{"a":1},{"b":"x","a":2.5}]',
        '{"x":[1,2.5],"y":[{"p":1},{"q":true}],"z":123456789012345678901234}',
    ]
    for s in samples:
        expected = [(f.name, f.dataType.simpleString()) for f in schema_from_example(spark, s)]
        assert infer_sample_columns(s) == expected


def _simple_format(when, pattern):
    """The common date letters via strftime (week letters are not compared)."""
    import re

    if re.search(r"[YwuWEFDakKhzZXGL']", pattern):
        return None
    out = pattern
    for letters, code in (("yyyy", "%Y"), ("MM", "%m"), ("dd", "%d"), ("HH", "%H"), ("mm", "%M"), ("ss", "%S")):
        out = out.replace(letters, when.strftime(code))
    return re.sub(r"S+", lambda m: str(when.microsecond // 1000).zfill(len(m.group(0))), out)


def test_resolve_stamps_matches_run_values(spark, mid_dir):
    import datetime as dt
    import json
    import re

    faults = {r[0]: r[2] for r in brute.validate_runs(mid_dir)}
    jobs = {j["job_id"]: j["spec"] for j in brute.rows(mid_dir, "load_jobs")}
    expected = {}
    for r in brute.rows(mid_dir, "load_runs"):
        if faults[r["run_id"]] is not None:
            continue
        tgt = json.loads(jobs[r["job_id"]]).get("TARGET") or {}
        if tgt.get("PARTITION") is not None or not isinstance(tgt.get("CUSTOMPARTITION"), list):
            continue
        env = {e["name"]: e["value"] for e in r["env"]}
        when = r["run_time"].astimezone(dt.timezone.utc)
        for pos, (name, value) in enumerate(tgt["CUSTOMPARTITION"], 1):
            d = re.fullmatch(r"D\{(.*)\}", value, re.S)
            e = re.fullmatch(r"E\{(.*)\}", value, re.S)
            v = _simple_format(when, d.group(1)) if d else env[e.group(1)] if e else value
            expected[(r["run_id"], pos)] = (name, v, bool(d))
    got = {(r.run_id, r.pos): (r.name, r.value) for r in reports.resolve_stamps(spark, mid_dir).collect()}
    assert set(got) == set(expected)
    for k, (name, v, is_date) in expected.items():
        assert got[k][0] == name
        if v is not None:
            assert got[k][1] == v, (k, got[k], v)
