"""Brute-force Python versions of the record semantics, for comparison.

These read the Parquet tables with pyarrow and apply the rules record by
record with the standard library; the Spark jobs must agree with them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re

import pyarrow.parquet as pq

WIRE_TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")
FIELDS = ["time", "ipaddress", "origin_payload", "decode_payload", "score", "hash", "rbd_xss", "rbd_sqli", "rbd_unknown"]


def decode(b: bytes | None) -> str | None:
    if b is None:
        return None
    try:
        return b.decode("utf-8")
    except UnicodeDecodeError:
        return None


def parse_object(value: bytes | None) -> dict | None:
    """The JSON object held by the value (bare NaN allowed), else None."""
    text = decode(value)
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def typed(obj: dict | None) -> dict:
    out = {f: None for f in FIELDS}
    if obj is None:
        return out
    t = obj.get("time")
    if isinstance(t, str) and WIRE_TIME.fullmatch(t):
        try:
            out["time"] = dt.datetime.fromisoformat(t)
        except ValueError:
            pass
    for f in ("ipaddress", "origin_payload", "decode_payload", "hash"):
        if isinstance(obj.get(f), str):
            out[f] = obj[f]
    s = obj.get("score")
    if isinstance(s, (int, float)) and not isinstance(s, bool):
        out["score"] = float(s)
    for f in ("rbd_xss", "rbd_sqli", "rbd_unknown"):
        if isinstance(obj.get(f), bool):
            out[f] = obj[f]
    return out


def records(path: str, topic: str = "request-threats") -> list[dict]:
    """One dict per record identity of the topic (landed copies dropped)."""
    rows = pq.read_table(path).to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["topic"] != topic:
            continue
        ident = (r["topic"], r["partition"], r["offset"])
        if ident in seen:
            continue
        seen.add(ident)
        out.append(r)
    return out


def parsed_records(path: str, topic: str = "request-threats") -> list[dict]:
    out = []
    for r in records(path, topic):
        obj = parse_object(r["value"])
        ev = typed(obj)
        ev.update(
            topic=r["topic"], partition=r["partition"], offset=r["offset"], timestamp=r["timestamp"],
            key=decode(r["key"]), raw_key=r["key"], is_object=obj is not None,
        )
        out.append(ev)
    return out


def usable(score):
    return None if score is None or math.isnan(score) else score


def sha256(text: str | None) -> str | None:
    return None if text is None else hashlib.sha256(text.encode("utf-8")).hexdigest()


def same(a, b, tol: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b
