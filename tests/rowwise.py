"""Row-at-a-time Python statements of the log, text and event rules, used
to check the Spark jobs on small tables."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import duckdb

BLANKS = " \t\n\x0b\f\r"
# '.' of a JVM pattern: any character but a line terminator.
_DOT = "[^\n\r\u0085\u2028\u2029]"
LINE = re.compile(f"{_DOT}*?:({_DOT}*?),{_DOT}*?:({_DOT}*?),{_DOT}*?:({_DOT}*?),{_DOT}*?:({_DOT}*?),{_DOT}*?:({_DOT}*?)")
INT = re.compile(r"[+-]?[0-9]+")


def load(root: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rel = con.sql(
        f"SELECT * FROM read_parquet('{os.path.join(root, table)}.parquet')"
    )
    cols = rel.columns
    out = []
    for row in rel.fetchall():
        d = dict(zip(cols, row))
        for k, v in d.items():
            if hasattr(v, "tzinfo") and hasattr(v, "microsecond") and v is not None:
                d[k] = micros(v)
        out.append(d)
    return out


def micros(ts) -> int:
    import datetime as dt

    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def decode(b) -> str | None:
    return None if b is None else bytes(b).decode("utf-8", "replace")


def java_split(text: str | None, seps: str, runs: bool) -> list[str]:
    if text is None:
        return []
    end = len(text)
    while end > 0 and text[end - 1] in seps:
        end -= 1
    if text and end == 0:
        return []
    body = text[:end]
    if runs:
        return re.split("[" + re.escape(seps) + "]+", body)
    return body.split(seps)


def words(text):
    return java_split(text, BLANKS, True)


def fields(text):
    return java_split(text, ",", False)


def parse_log(value) -> tuple[str | None, tuple | None]:
    fs = fields(decode(value))
    if len(fs) != 5:
        return "arity", None
    vals = []
    for f in fs:
        if ":" not in f:
            return "format", None
        v = f.split(":", 2)[1]
        if v == "":
            return "format", None
        vals.append(v)
    if not INT.fullmatch(vals[2]) or not (-(2**63) <= int(vals[2]) < 2**63):
        return "number", None
    return None, (vals[0], vals[1], int(vals[2]), vals[3], vals[4])


def valid_logs(records, topic="term-log"):
    out = []
    for r in records:
        if topic is not None and r["topic"] != topic:
            continue
        reason, p = parse_log(r["value"])
        if reason is None:
            out.append(dict(r, serial_num=p[0], terminal_id=p[1], time_ms=p[2], online=p[3], server_ip=p[4]))
    return out


def sessions(logs, key=lambda r: ()):
    acc = defaultdict(lambda: {"on": 0, "off": 0, "times": [], "starts": [], "ends": [], "n": 0, "first": None})
    for r in logs:
        s = acc[(key(r), r["terminal_id"], r["serial_num"])]
        s["n"] += 1
        s["first"] = r["timestamp"] if s["first"] is None else min(s["first"], r["timestamp"])
        if r["online"] == "1":
            s["on"] = 1
            s["starts"].append(r["time_ms"])
        if r["online"] == "0":
            s["off"] = 1
            s["ends"].append(r["time_ms"])
        if r["online"] in ("1", "0"):
            s["times"].append(r["time_ms"])
    out = {}
    for k, s in acc.items():
        dur = max(s["times"]) - min(s["times"]) if s["on"] and s["off"] else None
        out[k] = dict(
            has_online=s["on"], has_offline=s["off"], duration_ms=dur,
            start_ms=min(s["starts"]) if s["starts"] else None,
            end_ms=max(s["ends"]) if s["ends"] else None,
            records=s["n"], first_arrival=s["first"],
        )
    return out


def batch_end(ts_us: int, seconds: int) -> int:
    step = seconds * 1_000_000
    return (ts_us // step + 1) * step


def terminal_stats(logs, seconds=5):
    ss = sessions(logs, key=lambda r: batch_end(r["timestamp"], seconds))
    agg = defaultdict(lambda: [0, 0, 0])
    for (b, t, _), s in ss.items():
        a = agg[(b, t)]
        a[0] += s["has_online"]
        a[1] += s["has_offline"]
        a[2] += s["duration_ms"] or 0
    return agg


def peak(intervals):
    events = defaultdict(int)
    for s, e in intervals:
        events[s] += 1
        events[e] -= 1
    best, at, cur = 0, None, 0
    for t in sorted(events):
        cur += events[t]
        if cur > best:
            best, at = cur, t
    return best, at


def chains(intervals, gap=60_000):
    out = []
    for s, e in sorted(intervals):
        if out and s <= out[-1][1] + gap:
            out[-1][1] = max(out[-1][1], e)
            out[-1][2] += 1
        else:
            out.append([s, e, 1])
    return out


def micros_hour(us: int) -> int:
    """The UTC hour of the day."""
    return us // 3_600_000_000 % 24
