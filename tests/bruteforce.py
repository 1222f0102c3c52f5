"""Row-at-a-time Python versions of the jobs, written straight from their
specifications with the standard ``json`` module. Tests compare the Spark
jobs against them on small tables; they are deliberately naive."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq

VOTE_FIELDS = [
    "vote_id", "election_id", "event_time", "city_code", "city_name", "department_code",
    "region_code", "polling_station_id", "candidate_id", "candidate_name", "candidate_party",
    "candidate_block", "channel", "signature_ok", "voter_hash", "ingestion_ts",
]


def load(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def messages(records):
    """One record per (topic, partition, offset)."""
    out = {}
    for r in records:
        out[(r["topic"], r["partition"], r["offset"])] = r
    return out


def decode(value):
    """JSON object of a payload, or None when it is not one."""
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def known_ids(candidates):
    return {c["candidate_id"] for c in candidates if c["candidate_id"] is not None}


def classify(obj, ids):
    if obj is None:
        return "quarantined", None
    if obj.get("signature_ok") is not True:
        return "rejected", "INVALID_SIGNATURE"
    if not obj.get("vote_id"):
        return "rejected", "MISSING_VOTE_ID"
    cand = obj.get("candidate_id")
    if not (isinstance(cand, str) and cand in ids):
        return "rejected", "UNKNOWN_CANDIDATE"
    return "valid", None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def valid_votes(records, candidates):
    """(message key, payload object, record) of each valid message."""
    ids = known_ids(candidates)
    out = []
    for k, r in messages(records).items():
        obj = decode(r["value"])
        if classify(obj, ids)[0] == "valid":
            out.append((k, obj, r))
    return out


def validation_counts(records, candidates):
    ids = known_ids(candidates)
    c = Counter(classify(decode(r["value"]), ids)[0] for r in messages(records).values())
    return {"messages": sum(c.values()), **{k: c.get(k, 0) for k in ("valid", "rejected", "quarantined")}}


_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$")


def parse_instant(text):
    if not isinstance(text, str) or not _ISO.match(text):
        return None
    t = text.replace("Z", "+00:00")
    m = re.match(r"^(.*?)(\.\d+)?([+-]\d{2}:?\d{2})$", t)
    base, frac, off = m.group(1), m.group(2) or "", m.group(3)
    frac = frac[:7]
    if ":" not in off:
        off = off[:3] + ":" + off[3:]
    try:
        return datetime.fromisoformat(base + frac + off)
    except ValueError:
        return None


def epoch_ms(dt):
    return math.floor(dt.timestamp() * 1000) if dt.tzinfo else None


def minute_counts(records, candidates, use_event_time=True):
    out = Counter()
    for _, obj, r in valid_votes(records, candidates):
        city = as_text(obj.get("city_code"))
        if city is None:
            continue
        when = parse_instant(obj.get("event_time")) if use_event_time else None
        if when is None:
            when = r["timestamp"].replace(tzinfo=r["timestamp"].tzinfo or timezone.utc)
        us = int(when.timestamp()) * 1_000_000 + when.microsecond
        start = (us // 60_000_000) * 60_000
        out[(city, obj["candidate_id"], start, start + 60_000)] += 1
    return out


def _value_order(row, columns):
    """Sort key of a row by value, nulls first (the survivor rule of the jobs)."""
    return tuple((0, "") if row[c] is None else (1, row[c]) for c in columns)


def _smallest_per_key(rows, key, columns):
    out = {}
    for r in rows:
        k = r[key]
        if k not in out or _value_order(r, columns) < _value_order(out[k], columns):
            out[k] = r
    return out


def usable_communes(communes):
    rows = [c for c in communes if c["code"] and c["nom"]]
    return _smallest_per_key(rows, "code", ["nom", "codeDepartement", "codeRegion", "population"])


def unique_candidates(candidates):
    rows = [c for c in candidates if c["candidate_id"] is not None]
    return _smallest_per_key(rows, "candidate_id", ["candidate_name", "party", "political_block"])


def enrich(records, candidates, communes):
    com = usable_communes(communes)
    cand = unique_candidates(candidates)
    fills = {
        "city_name": ("nom", ""), "department_code": ("codeDepartement", ""),
        "region_code": ("codeRegion", ""),
    }
    cfills = {
        "candidate_name": ("candidate_name", ""), "candidate_party": ("party", ""),
        "candidate_block": ("political_block", "autre"),
    }
    out = {}
    for k, obj, _ in valid_votes(records, candidates):
        city = as_text(obj.get("city_code"))
        cid = obj["candidate_id"]
        row = {"city_code": city, "candidate_id": cid}
        for f, (src, default) in fills.items():
            if f in obj:
                row[f] = as_text(obj[f])
            else:
                d = com.get(city)
                row[f] = (d[src] if d and d[src] is not None else default)
        for f, (src, default) in cfills.items():
            if f in obj:
                row[f] = as_text(obj[f])
            else:
                d = cand.get(cid)
                row[f] = (d[src] if d and d[src] is not None else default)
        out[k] = row
    return out


def department_block_counts(records, candidates, communes):
    c = Counter()
    for row in enrich(records, candidates, communes).values():
        if row["department_code"] is not None and row["candidate_block"] is not None:
            c[(row["department_code"], row["candidate_block"])] += 1
    return c


def _first(obj, aliases):
    for a in aliases:
        v = obj.get(a)
        if v is not None and v != "":
            return v
    return None


def _count(v):
    if v is None or isinstance(v, bool):
        return 0
    if isinstance(v, (int, float)):
        return int(v)
    try:
        return int(float(str(v).strip()))
    except ValueError:
        return 0


def _key_code(key, pattern):
    try:
        text = key.decode("utf-8")
    except UnicodeDecodeError:
        return None
    m = re.search(pattern, text)
    return m.group(0) if m else None


def load_changelog(records):
    """(city table, department table) after loading every changelog record."""
    city, dept = {}, {}
    for r in records:
        obj = decode(r["value"])
        if obj is None:
            continue
        version = (r["timestamp"], r["partition"], r["offset"])
        if r["topic"] == "VOTE_COUNT_BY_DEPT_BLOCK":
            d = _first(obj, ["DEPARTMENT_CODE_V", "department_code_v", "DEPARTMENT_CODE", "department_code"])
            d = as_text(d) if d is not None else ""
            if d == "":
                continue
            b = _first(obj, ["BLOCK_V", "block_v", "CANDIDATE_BLOCK", "candidate_block"])
            b = as_text(b) if b is not None else "autre"
            n = _count(_first(obj, ["TOTAL_VOTES", "total_votes"]))
            key = (d, b)
            if key not in dept or dept[key][0] < version:
                dept[key] = (version, n)
        else:
            c = _first(obj, ["CITY_CODE_V", "city_code_v", "CITY_CODE", "city_code"])
            c = as_text(c) if c is not None else _key_code(r["key"], r"[0-9]{5}")
            k = _first(obj, ["CANDIDATE_ID_V", "candidate_id_v", "CANDIDATE_ID", "candidate_id"])
            k = as_text(k) if k is not None else _key_code(r["key"], r"C[0-9]+")
            if c is None or k is None:
                continue
            m = _first(obj, ["WINDOWSTART", "WINDOW_START", "window_start"])
            m = as_text(m) if m is not None else ""
            n = _count(_first(obj, ["VOTES_IN_MINUTE", "votes_in_minute"]))
            key = (c, m, k)
            if key not in city or city[key][0] < version:
                city[key] = (version, n)
    return ({k: v[1] for k, v in city.items()}, {k: v[1] for k, v in dept.items()})
