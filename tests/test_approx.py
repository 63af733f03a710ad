"""Approximate jobs against exact answers computed row by row."""

from __future__ import annotations

import math
from collections import defaultdict

from rillflow.plans import orders, terminals, words
from tests import rowwise as R


def within_rank(values: list[int], got: int, q: float, slack: float = 0.01) -> bool:
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - target) <= slack * n for r in ranks)


def test_session_duration_quantiles(spark, sf001):
    recs = R.load(sf001, "terminal_records")
    per_hour = defaultdict(list)
    for (_, _t, _s), v in R.sessions(R.valid_logs(recs)).items():
        if v["has_online"] and v["has_offline"]:
            per_hour[v["start_ms"] // 3_600_000].append(v["duration_ms"])
    rows = terminals.session_duration_quantiles(spark, sf001).collect()
    assert len(rows) == len(per_hour)
    for r in rows:
        vals = per_hour[int(r.hour_start.timestamp()) // 3600]
        assert r.sessions == len(vals)
        for q, got in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert within_rank(vals, got, q), (r, q)


def test_order_amount_quantiles(spark, sf001):
    lines = R.load(sf001, "order_lines")
    amounts = defaultdict(list)
    for ln in lines:
        t = R.words(ln["value"])
        if len(t) == 4 and all(R.INT.fullmatch(x) and -(2**31) <= int(x) < 2**31 for x in t[2:]):
            amounts[t[1]].append(int(t[3]))
    big = {p: v for p, v in amounts.items() if len(v) >= 100}
    rows = orders.order_amount_quantiles(spark, sf001).collect()
    assert {r.product_id for r in rows} == set(big)
    for r in rows:
        assert r.lines == len(big[r.product_id])
        assert within_rank(big[r.product_id], r.p50_amount, 0.5)
        assert within_rank(big[r.product_id], r.p90_amount, 0.9)


def test_distinct_terminals_per_minute(spark, sf001):
    exact = defaultdict(set)
    for r in R.valid_logs(R.load(sf001, "terminal_records")):
        exact[r["timestamp"] // 60_000_000].add(r["terminal_id"])
    rows = terminals.distinct_terminals_per_minute(spark, sf001).collect()
    assert len(rows) == len(exact)
    for r in rows:
        want = len(exact[int(r.minute_start.timestamp()) // 60])
        assert abs(r.terminals - want) <= 0.05 * want


def _words(root):
    out = []
    for ln in R.load(root, "text_lines"):
        out += [(ln["arrival_ts"], w) for w in R.words(ln["value"]) if w]
    return out


def test_distinct_words_per_minute(spark, sf001):
    per_min = defaultdict(list)
    for t, w in _words(sf001):
        per_min[t // 60_000_000].append(w)
    rows = words.distinct_words_per_minute(spark, sf001).collect()
    assert len(rows) == len(per_min)
    for r in rows:
        ws = per_min[int(r.minute_start.timestamp()) // 60]
        assert r.words == len(ws)
        assert abs(r.distinct_words - len(set(ws))) <= 0.05 * len(set(ws))


def test_heavy_hitters(spark, sf001):
    counts = defaultdict(int)
    for _, w in _words(sf001):
        counts[w] += 1
    n = sum(counts.values())
    got = {r.word: r.est_count for r in words.heavy_hitter_words(spark, sf001).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * n} <= set(got)
    for w, est in got.items():
        assert counts[w] >= 0.0005 * n
        assert abs(est - counts[w]) <= 0.0001 * n
