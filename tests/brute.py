"""Plain-Python restatements of the jobs' rules, used as independent checks.

These read the Parquet tables with pyarrow and apply each rule row by row,
with no shared code with the library: a character-scanning tokenizer, the
json module, a recursive glob matcher.  They are slow and only meant for the
small table sets.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import struct
from collections import Counter, defaultdict

import pyarrow.parquet as pq

FIELDS = ["acct_id", "branch", "tier", "risk", "balance", "rate", "score", "flags",
          "holder", "opened", "updated", "active", "status", "region"]
KIND = {"acct_id": ("int", 64), "branch": ("int", 32), "tier": ("int", 32), "risk": ("int", 16),
        "balance": ("double",), "rate": ("double",), "score": ("float",), "flags": ("int", 8),
        "holder": ("text",), "opened": ("ts",), "updated": ("text",), "active": ("bool",),
        "status": ("text",), "region": ("text",)}


def rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def split_line(line, d):
    """Tokens of a record: quoted tokens may hold the delimiter; "" inside is one quote."""
    out = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf, ok = i + 1, [], False
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    if j + 1 == n or line.startswith(d, j + 1):
                        ok = True
                    break
                buf.append(line[j])
                j += 1
            if ok:
                out.append("".join(buf))
                i = j + 1
                if i >= n:
                    break
                i += len(d)
                continue
        k = line.find(d, i)
        if k == -1:
            out.append(line[i:])
            break
        out.append(line[i:k])
        i = k + len(d)
    return [t if t != "" else None for t in out]


def listing(tables_dir):
    return {r["file_id"]: r for r in rows(tables_dir, "landed_files")}


def physical_lines(tables_dir):
    files = listing(tables_dir)
    for r in rows(tables_dir, "text_lines"):
        f = files.get(r["file_id"])
        d = f["delimiter"] if f and f["delimiter"] is not None else "|"
        h = bool(f["has_header"]) if f and f["has_header"] is not None else False
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        yield r["file_id"], r["line_no"], line, d, h


def data_lines(tables_dir):
    for fid, no, line, d, h in physical_lines(tables_dir):
        if line == "" or (h and no == 1):
            continue
        yield fid, no, line, d


def scan_delimited(tables_dir):
    out = []
    for fid, no, line, d in data_lines(tables_dir):
        toks = split_line(line, d)
        toks = (toks + [None] * 14)[:14]
        out.append((fid, no, *toks))
    return out


INT_RE = re.compile(r"[+-]?[0-9]+")
NUM_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def to_float32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def convert(tok, kind):
    if tok is None:
        return None
    k = kind[0]
    if k == "int":
        if not INT_RE.fullmatch(tok):
            return None
        v = int(tok)
        lim = 2 ** (kind[1] - 1)
        return v if -lim <= v < lim else None
    if k in ("double", "float"):
        if tok == "NaN":
            return float("nan")
        if not NUM_RE.fullmatch(tok):
            return None
        v = float(tok)
        return to_float32(v) if k == "float" else v
    if k == "ts":
        for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}" + (" [0-9]{2}:[0-9]{2}:[0-9]{2}" if " " in fmt else ""), tok):
                try:
                    return dt.datetime.strptime(tok, fmt)
                except ValueError:
                    return None
        return None
    if k == "bool":
        return {"true": True, "false": False}.get(tok.lower())
    return tok


def scan_typed(tables_dir):
    return [(r[0], r[1], *[convert(t, KIND[f]) for t, f in zip(r[2:], FIELDS)]) for r in scan_delimited(tables_dir)]


def quarantine(tables_dir):
    out = []
    for fid, no, line, d in data_lines(tables_dir):
        toks = split_line(line, d)
        if len(toks) < 14:
            out.append((fid, no, "too_few_fields", None, line))
        elif len(toks) > 14:
            out.append((fid, no, "too_many_fields", None, line))
        else:
            bad = [f for t, f in zip(toks, FIELDS) if t is not None and KIND[f][0] != "text" and convert(t, KIND[f]) is None]
            if bad:
                out.append((fid, no, "bad_value", bad[0], line))
    return out


def reconciliation(tables_dir):
    q = Counter(r[0] for r in quarantine(tables_dir))
    acc = defaultdict(lambda: [0, 0, 0, 0])
    for fid, no, line, d, h in physical_lines(tables_dir):
        a = acc[fid]
        a[0] += 1
        if line == "":
            a[1] += 1
        elif h and no == 1:
            a[2] += 1
        else:
            a[3] += 1
    return [(fid, a[0], a[1], a[2], a[3], q.get(fid, 0)) for fid, a in acc.items()]


def header_mismatch(tables_dir):
    out = []
    for fid, no, line, d, h in physical_lines(tables_dir):
        if not (h and no == 1):
            continue
        toks = split_line(line, d)
        first = None
        for i, f in enumerate(FIELDS):
            t = toks[i] if i < len(toks) else None
            if t is None or t.lower() != f:
                first = i + 1
                break
        if first is None and len(toks) != 14:
            first = 15
        out.append((fid, line, first is None, first))
    return out


# --- JSON -----------------------------------------------------------------------

def _reject_constant(name):
    raise ValueError(name)


def loads_strict(text):
    return json.loads(text, parse_constant=_reject_constant)


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def json_doc_row(o):
    if not isinstance(o, dict):
        return (None,) * 9
    acct = o.get("acct_id")
    acct = acct if isinstance(acct, int) and not isinstance(acct, bool) and -(2**63) <= acct < 2**63 else None
    active = o.get("active") if isinstance(o.get("active"), bool) else None
    bal = float(o["balance"]) if _num(o.get("balance")) else None
    g = o.get("geo")
    geo = (float(g["lat"]) if _num(g.get("lat")) else None, float(g["lon"]) if _num(g.get("lon")) else None) if isinstance(g, dict) else None
    tags = o.get("tags")
    tags = [None if t is None else _as_text(t) for t in tags] if isinstance(tags, list) else None
    return (acct, active, bal, geo, _as_text(o.get("holder")), _as_text(o.get("region")), _as_text(o.get("status")), tags, _as_text(o.get("updated")))


def scan_json(tables_dir):
    out = []
    for r in rows(tables_dir, "json_lines"):
        line = r["line"]
        if line.strip(" \t\r\n") == "":
            continue
        try:
            doc = loads_strict(line)
        except ValueError:
            out.append((r["file_id"], r["line_no"]) + (None,) * 9)
            continue
        docs = doc if isinstance(doc, list) else [doc]
        for o in docs:
            out.append((r["file_id"], r["line_no"]) + json_doc_row(o))
    return out


def json_key_drift(tables_dir):
    sample = {"acct_id", "active", "balance", "geo", "holder", "region", "status", "tags", "updated"}
    c = Counter()
    for r in rows(tables_dir, "json_lines"):
        try:
            doc = loads_strict(r["line"])
        except ValueError:
            continue
        for o in (doc if isinstance(doc, list) else [doc]):
            if isinstance(o, dict):
                for k in o:
                    c[k] += 1
    return [(k, n, k in sample) for k, n in c.items()]


# --- merges ---------------------------------------------------------------------

def merge_coalesce(target, source):
    """target/source: lists of tuples in FIELDS order; key is position 0."""
    by_key = defaultdict(list)
    for s in source:
        if s[0] is not None:
            by_key[s[0]].append(s)
    out = []
    t_keys = set()
    for t in target:
        t_keys.add(t[0])
        matches = by_key.get(t[0], []) if t[0] is not None else []
        if not matches:
            out.append(t)
        for s in matches:
            out.append(tuple(sv if sv is not None else tv for sv, tv in zip(s, t)))
    for s in source:
        if s[0] is None or s[0] not in t_keys:
            out.append(s)
    return out


def merge_latest(target, source_with_order):
    """source_with_order: (order_tuple, row) pairs."""
    latest = {}
    for order, s in sorted(source_with_order, key=lambda x: x[0]):
        if s[0] is None:
            continue
        cur = latest.setdefault(s[0], [None] * len(s))
        cur[0] = s[0]
        for i, v in enumerate(s):
            if v is not None:
                cur[i] = v
    out = []
    t_keys = set()
    for t in target:
        t_keys.add(t[0])
        lv = latest.get(t[0]) if t[0] is not None else None
        out.append(t if lv is None else tuple(l if l is not None else tv for l, tv in zip(lv, t)))
    for k, lv in latest.items():
        if k not in t_keys:
            out.append(tuple(lv))
    for _, s in source_with_order:
        if s[0] is None:
            out.append(s)
    return out


# --- job descriptions -------------------------------------------------------------

def _class_match(body, ch):
    neg = body[:1] in ("!", "^")
    if neg:
        body = body[1:]
    hit = False
    i = 0
    while i < len(body):
        if i + 2 < len(body) and body[i + 1] == "-":
            hit = hit or body[i] <= ch <= body[i + 2]
            i += 3
        else:
            hit = hit or body[i] == ch
            i += 1
    return hit != neg


def _close_brace(p, i):
    depth = 0
    for j in range(i, len(p)):
        if p[j] == "{":
            depth += 1
        elif p[j] == "}":
            depth -= 1
            if depth == 0:
                return j
    return -1


def _alternatives(p, i, j):
    out, depth, a = [], 0, i
    for k in range(i, j):
        if p[k] == "{":
            depth += 1
        elif p[k] == "}":
            depth -= 1
        elif p[k] == "," and depth == 0:
            out.append(p[a:k])
            a = k + 1
    out.append(p[a:j])
    return out


def glob_match(pat, s):
    """Whole-path glob match by recursive descent (braces expanded on demand)."""

    def m(p, pi, si):
        while pi < len(p):
            c = p[pi]
            if c == "*":
                for k in range(si, len(s) + 1):
                    if m(p, pi + 1, k):
                        return True
                    if k < len(s) and s[k] == "/":
                        return False
                return False
            if c == "?":
                if si >= len(s) or s[si] == "/":
                    return False
            elif c == "[" and p.find("]", pi + 2) != -1:
                j = p.find("]", pi + 2)
                if si >= len(s) or not _class_match(p[pi + 1 : j], s[si]):
                    return False
                pi = j
            elif c == "{" and _close_brace(p, pi) != -1:
                j = _close_brace(p, pi)
                return any(m(p[:pi] + o + p[j + 1 :], pi, si) for o in _alternatives(p, pi + 1, j))
            elif si >= len(s) or s[si] != c:
                return False
            pi += 1
            si += 1
        return si == len(s)

    return m(pat, 0, 0)


def spec_of(text):
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def glob_matches(tables_dir):
    files = rows(tables_dir, "landed_files")
    out = set()
    for j in rows(tables_dir, "load_jobs"):
        spec = spec_of(j["spec"])
        src = spec.get("SOURCE") if spec else None
        pat = src.get("DIR_RAW_FILES") if isinstance(src, dict) else None
        if not isinstance(pat, str):
            continue
        for f in files:
            if glob_match(pat, f["path"]):
                out.add((j["job_id"], f["file_id"]))
    return out


def validate_runs(tables_dir):
    jobs = {j["job_id"]: j["spec"] for j in rows(tables_dir, "load_jobs")}
    has_files = {j for j, _ in glob_matches(tables_dir)}
    out = []
    for r in rows(tables_dir, "load_runs"):
        env = {e["name"]: e["value"] for e in r["env"]}
        out.append((r["run_id"], r["job_id"], _first_fault(jobs, has_files, r["job_id"], env)))
    return out


def _first_fault(jobs, has_files, job_id, env):
    if job_id not in jobs:
        return "unknown_job"
    spec = spec_of(jobs[job_id])
    if spec is None:
        return "bad_json"
    src = spec.get("SOURCE") if isinstance(spec.get("SOURCE"), dict) else {}
    tgt = spec.get("TARGET") if isinstance(spec.get("TARGET"), dict) else {}
    stype = src.get("TYPE")
    if stype not in ("delimitedfile", "json", "rdbms") or not isinstance(stype, str):
        return "unknown_source"
    if stype == "rdbms":
        return "not_implemented"
    if stype == "delimitedfile":
        fields = src.get("FIELDS")
        if not isinstance(fields, list) or any(
            not isinstance(f, dict) or "," in str(f.get("NAME") or "") or "," in str(f.get("TYPE") or "") for f in fields
        ):
            return "bad_fields"
        if not isinstance(src.get("HEADER"), bool):
            return "bad_header"
    if job_id not in has_files:
        return "no_files"
    action = tgt.get("ACTION")
    if isinstance(action, str) and action.lower() == "update" and tgt.get("UPDATEKEY") is None:
        return "no_update_key"
    if tgt.get("PARTITION") is None and isinstance(tgt.get("CUSTOMPARTITION"), list):
        for e in tgt["CUSTOMPARTITION"]:
            if not isinstance(e, list) or len(e) != 2:
                return "bad_stamp"
            v = e[1]
            m = re.fullmatch(r"E\{(.*)\}", v, re.S) if isinstance(v, str) else None
            if m and m.group(1) not in env:
                return "unset_variable"
    return None


def scan_header_core(tables_dir, prefix="/data/landing/acct/core/"):
    files = {fid for fid, f in listing(tables_dir).items() if f["path"].startswith(prefix)}
    lines = [(r["file_id"], r["line_no"], r["line"][:-1] if r["line"].endswith("\r") else r["line"])
             for r in rows(tables_dir, "text_lines") if r["file_id"] in files]
    first = {}
    for fid, no, line in lines:
        if line != "":
            first[fid] = min(first.get(fid, no), no)
    out = []
    for fid, no, line in lines:
        if line == "" or first.get(fid) == no:
            continue
        toks = (split_line(line, "|") + [None] * 14)[:14]
        out.append((fid, no, *toks))
    return out


NATIVE_KIND = dict(KIND, tier=("int", 16), risk=("int", 8), balance=("decimal",), opened=("date",), updated=("iso",))


def convert_native(tok, kind):
    import decimal

    if tok is None:
        return None
    if kind[0] == "decimal":
        if not NUM_RE.fullmatch(tok):
            return None
        with decimal.localcontext() as ctx:
            ctx.prec = 80
            v = decimal.Decimal(tok).quantize(decimal.Decimal(1).scaleb(-18), rounding=decimal.ROUND_HALF_UP)
            return v if abs(v) < decimal.Decimal(10) ** 20 else None
    if kind[0] == "date":
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", tok):
            try:
                return dt.date.fromisoformat(tok[:10])
            except ValueError:
                return None
        return None
    if kind[0] == "iso":
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}", tok):
            try:
                return dt.datetime.strptime(tok, "%Y-%m-%dT%H:%M:%S.%f")
            except ValueError:
                return None
        return None
    return convert(tok, kind)


def scan_typed_native(tables_dir):
    return [(r[0], r[1], *[convert_native(t, NATIVE_KIND[f]) for t, f in zip(r[2:], FIELDS)])
            for r in scan_delimited(tables_dir)]


def json_line_reason(line):
    """not_json / no_key / bad_value / None for one stored JSON line."""
    try:
        doc = loads_strict(line)
    except ValueError:
        return "not_json"
    docs = doc if isinstance(doc, list) else [doc]
    if not all(isinstance(o, dict) for o in docs):
        return "not_json"

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63

    if any(not is_int(o.get("acct_id")) for o in docs):
        return "no_key"
    for o in docs:
        if o.get("active") is not None and not isinstance(o["active"], bool):
            return "bad_value"
        if o.get("balance") is not None and not _num(o["balance"]):
            return "bad_value"
        g = o.get("geo")
        if g is not None:
            if not isinstance(g, dict):
                return "bad_value"
            if any(g.get(k) is not None and not _num(g[k]) for k in ("lat", "lon")):
                return "bad_value"
        if o.get("tags") is not None and not isinstance(o["tags"], list):
            return "bad_value"
    return None
