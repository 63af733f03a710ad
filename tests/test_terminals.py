"""Terminal-log jobs against row-at-a-time Python statements of the rules."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from rillflow.operators.terminals import LOG_LINE_PATTERN, extract_terminal_logs
from rillflow.plans import events, terminals
from rillflow.plans.common import JobFolder
from rillflow.sources.landing import read_landed
from rillflow.sources.tables import TOPIC_RECORD, read_table
from tests import rowwise as R
from tests.compare import assert_same, spark_rows

FOLDERS = ["sf001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    root = request.getfixturevalue(request.param)
    return root, R.load(root, "terminal_records")


def ts(us):
    return ("ts", us)


def test_parse(spark, case):
    root, recs = case
    want = Counter()
    for r in recs:
        reason, p = R.parse_log(r["value"])
        p = p or (None,) * 5
        want[(r["topic"], r["partition"], r["offset"], ts(r["timestamp"]), *p, reason)] += 1
    assert_same(spark_rows(terminals.parsed_terminal_logs(spark, root)), want, "parse")


def test_extract(spark, case):
    root, recs = case
    want = Counter()
    for r in recs:
        text = R.decode(r["value"])
        m = R.LINE.fullmatch(text) if text is not None else None
        groups = m.groups()[:4] if m else (None,) * 4
        want[(r["topic"], r["partition"], r["offset"], *groups, None if m else "format")] += 1
    assert_same(spark_rows(terminals.extracted_terminal_logs(spark, root)), want, "extract")


def test_decode_and_fields(spark, case):
    root, recs = case
    want = Counter((r["topic"], r["partition"], r["offset"], R.decode(r["key"]), R.decode(r["value"])) for r in recs)
    assert_same(spark_rows(terminals.decoded_topic_records(spark, root)), want, "decode")
    want = Counter()
    for r in recs:
        if r["topic"] == "term-log":
            for i, f in enumerate(R.fields(R.decode(r["value"]))):
                want[(r["partition"], r["offset"], i + 1, f)] += 1
    assert_same(spark_rows(terminals.comma_fields(spark, root)), want, "fields")


def test_field_counts_per_batch(spark, case):
    root, recs = case
    want = Counter()
    for r in recs:
        if r["topic"] == "term-log":
            for f in R.fields(R.decode(r["value"])):
                want[(ts(R.batch_end(r["timestamp"], 5)), f)] += 1
    got = spark_rows(terminals.comma_field_counts(spark, root, console_rows=0))
    assert_same(got, Counter({(b, f, n): 1 for (b, f), n in want.items()}), "field counts")


def test_sessions_and_stats_per_batch(spark, case):
    root, recs = case
    logs = R.valid_logs(recs)
    ss = R.sessions(logs, key=lambda r: R.batch_end(r["timestamp"], 5))
    want = Counter((ts(b), t, s, v["has_online"], v["has_offline"], v["duration_ms"]) for (b, t, s), v in ss.items())
    assert_same(spark_rows(terminals.terminal_connection_sessions(spark, root)), want, "sessions")
    stats = Counter((ts(b), t, *v) for (b, t), v in R.terminal_stats(logs).items())
    assert_same(spark_rows(terminals.terminal_connection_stats(spark, root)), stats, "stats")
    assert_same(spark_rows(terminals.terminal_stats_restart(spark, root)), stats, "stats after restarts")


def test_whole_stream_sessions(spark, case):
    root, recs = case
    ss = R.sessions(R.valid_logs(recs))
    want = Counter(
        (t, s, v["has_online"], v["has_offline"], v["start_ms"], v["end_ms"], v["duration_ms"])
        for (_, t, s), v in ss.items()
    )
    assert_same(spark_rows(terminals.cross_batch_sessions(spark, root)), want, "cross batch")
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for (_, t, _s), v in ss.items():
        paired = v["has_online"] and v["has_offline"]
        a = totals[t]
        a[0] += 1
        a[1] += 1 if paired else 0
        a[2] += 0 if paired else 1
        a[3] += v["duration_ms"] or 0
    assert_same(spark_rows(terminals.terminal_session_totals(spark, root)),
                Counter((t, *a) for t, a in totals.items()), "totals")
    unpaired = Counter(
        (t, s, v["has_online"], v["has_offline"], v["records"], ts(v["first_arrival"]))
        for (_, t, s), v in ss.items() if not (v["has_online"] and v["has_offline"])
    )
    assert_same(spark_rows(terminals.unpaired_session_records(spark, root)), unpaired, "unpaired")


def _paired(recs):
    return [
        (t, s, v) for (_, t, s), v in R.sessions(R.valid_logs(recs)).items()
        if v["has_online"] and v["has_offline"]
    ]


def test_paired_session_analytics(spark, case):
    root, recs = case
    paired = _paired(recs)
    hist = Counter(v["duration_ms"] // 60000 for _, _, v in paired)
    assert_same(spark_rows(terminals.session_duration_histogram(spark, root)),
                Counter((m, n) for m, n in hist.items()), "histogram")
    usage = defaultdict(lambda: [0, 0])
    for t, _, v in paired:
        h = v["start_ms"] // 3_600_000 * 3_600_000 * 1000
        usage[(t, h)][0] += 1
        usage[(t, h)][1] += v["duration_ms"]
    assert_same(spark_rows(terminals.terminal_hourly_usage(spark, root)),
                Counter((t, ts(h), *a) for (t, h), a in usage.items()), "hourly usage")
    by_t = defaultdict(list)
    for t, _, v in paired:
        by_t[t].append((v["start_ms"], v["end_ms"]))
    peaks = Counter()
    for t, iv in by_t.items():
        iv = [(s, e) for s, e in iv if e > s]
        if iv:
            peaks[(t, *R.peak(iv))] += 1
    assert_same(spark_rows(terminals.concurrent_sessions_peak(spark, root)), peaks, "peak")
    want = Counter()
    for t, iv in by_t.items():
        for s, e, n in R.chains([(s, e) for s, e in iv if e >= s]):
            want[(t, s, e, n)] += 1
    assert_same(spark_rows(terminals.terminal_reconnect_chains(spark, root)), want, "chains")


def test_record_level_jobs(spark, case):
    root, recs = case
    logs = R.valid_logs(recs)
    late = Counter(
        (r["topic"], r["partition"], r["offset"], r["terminal_id"], r["serial_num"], r["online"], r["time_ms"],
         ts(r["timestamp"]), r["timestamp"] // 1000 - r["time_ms"])
        for r in logs if r["timestamp"] // 1000 - r["time_ms"] > 900_000
    )
    assert_same(spark_rows(terminals.late_terminal_records(spark, root)), late, "late")
    by_serial = defaultdict(list)
    for r in logs:
        by_serial[r["serial_num"]].append(r["terminal_id"])
    conflicts = Counter((s, len(set(ts_)), len(ts_)) for s, ts_ in by_serial.items() if len(set(ts_)) > 1)
    assert_same(spark_rows(terminals.serial_terminal_conflicts(spark, root)), conflicts, "conflicts")
    load = defaultdict(list)
    for r in logs:
        if r["online"] == "1":
            load[(r["timestamp"] // 60_000_000 * 60_000_000, r["server_ip"])].append(r["terminal_id"])
    assert_same(spark_rows(terminals.server_connection_load(spark, root)),
                Counter((ts(m), ip, len(v), len(set(v))) for (m, ip), v in load.items()), "server load")


def test_event_time_stats(spark, case):
    root, recs = case
    logs = R.valid_logs(recs)
    ss = R.sessions(logs, key=lambda r: (r["time_ms"] // 300_000 + 1) * 300_000)
    agg = defaultdict(lambda: [0, 0, 0])
    for (w, t, _), s in ss.items():
        a = agg[(w, t)]
        a[0] += s["has_online"]
        a[1] += s["has_offline"]
        a[2] += s["duration_ms"] or 0
    want = Counter((ts(w * 1000), t, *a) for (w, t), a in agg.items())
    assert_same(spark_rows(terminals.terminal_stats_event_time(spark, root)), want, "event time")


def test_dedup_messages(spark, case):
    root, recs = case
    first, copies = {}, Counter()
    for r in R.valid_logs(recs, topic=None):
        k = (r["serial_num"], r["terminal_id"], r["online"], r["time_ms"])
        copies[k] += 1
        order = (r["timestamp"], r["topic"], r["partition"], r["offset"])
        if k not in first or order < first[k][0]:
            first[k] = (order, r["server_ip"])
    want = Counter(
        (*k, ip, o[1], o[2], o[3], ts(o[0]), copies[k]) for k, (o, ip) in first.items()
    )
    assert_same(spark_rows(terminals.dedup_terminal_records(spark, root)), want, "dedup")


def test_log_line_pattern_matches_in_one_quick_pass():
    # Java's matcher is many times slower with classes of several characters.
    assert not [c for c in re.findall(r"\[\^?(.*?)\]", LOG_LINE_PATTERN) if len(c) > 1]


def test_line_terminators_reject_a_log_line_anywhere(spark):
    line = "a:1,b:2,c:3,d:4,e:5"
    broken = [line[:i] + end + line[i:] for end in "\n\r\u0085\u2028\u2029" for i in range(len(line) + 1)]
    rows = spark.createDataFrame([(v.encode(),) for v in [line, "\v" + line + "\f,more", *broken]], "value binary")
    got = extract_terminal_logs(rows).select("serial_num", "online", "reject_reason").collect()
    assert [tuple(r) for r in got] == [("1", "4", None)] * 2 + [(None, None, "format")] * len(broken)


def test_text_of_four_lines_is_no_log_line(spark):
    values = ["1\n2\n3\n4", "\n\n\n", ":,:,:,:,:", "a:$1,b:\\2,c:3:3,d:,e:5,f:6", "a:1,b:2,c:3,d:4", "", None]
    rows = spark.createDataFrame([(i, None if v is None else v.encode()) for i, v in enumerate(values)], "i int, value binary")
    got = extract_terminal_logs(rows).drop("value").orderBy("i").collect()
    no = (None, None, None, None, "format")
    assert [tuple(r)[1:] for r in got] == [no, no, ("", "", "", "", None), ("$1", "\\2", "3:3", "", None), no, no, no]


def test_first_records_match_each_log_line_once(spark, case):
    found = terminals.first_record_per_terminal(spark, case[0])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(LOG_LINE_PATTERN) == 1


def test_first_record_per_terminal(spark, case):
    root, recs = case
    best = {}
    for r in recs:
        if r["topic"] != "term-log":
            continue
        text = R.decode(r["value"])
        m = R.LINE.fullmatch(text) if text is not None else None
        if not m:
            continue
        k = (R.batch_end(r["timestamp"], 10), m.group(2))
        order = (r["timestamp"], r["partition"], r["offset"])
        if k not in best or order < best[k][0]:
            best[k] = (order, (m.group(1), m.group(3), m.group(4)))
    want = Counter((ts(k[0]), k[1], *v) for k, (_, v) in best.items())
    assert_same(spark_rows(terminals.first_record_per_terminal(spark, root)), want, "first record")


def _check_preview(rows, universe, per_batch_key):
    by_batch = defaultdict(list)
    for row in rows:
        by_batch[row[0]].append(row)
    assert set(by_batch) == {b for b, n in per_batch_key.items() if n}
    for b, got in by_batch.items():
        assert len(got) == min(10, per_batch_key[b]), b
        assert not (Counter(got) - universe), "preview rows must come from the batch"


def test_topic_preview(spark, case):
    root, recs = case
    universe = Counter()
    sizes = Counter()
    for r in recs:
        if r["topic"] == "term-log":
            b = ts(R.batch_end(r["timestamp"], 10))
            universe[(b, r["partition"], r["offset"], R.decode(r["key"]), R.decode(r["value"]))] += 1
            sizes[b] += 1
    rows = list(spark_rows(terminals.topic_preview(spark, root, console_rows=0)).elements())
    assert len(set(rows)) == len(rows)
    _check_preview(rows, universe, sizes)


@pytest.mark.parametrize("job,seconds", [("pushed_event_preview", 3), ("polled_event_preview", 5)])
def test_event_previews(spark, sf001, job, seconds):
    evs = R.load(sf001, "agent_events")
    universe, sizes = Counter(), Counter()
    for e in evs:
        b = ts(R.batch_end(e["arrival_ts"], seconds))
        universe[(b, ts(e["arrival_ts"]), e["agent"], R.decode(e["body"]))] += 1
        sizes[b] += 1
    rows = list(spark_rows(getattr(events, job)(spark, sf001, console_rows=0)).elements())
    _check_preview(rows, universe, sizes)


def test_event_decode_and_words(spark, odd):
    evs = R.load(odd, "agent_events")
    want = Counter((ts(e["arrival_ts"]), e["agent"], R.decode(e["body"])) for e in evs)
    assert_same(spark_rows(events.decoded_events(spark, odd)), want, "event decode")
    distinct = {(e["arrival_ts"], e["agent"], bytes(e["body"])) for e in evs}
    words = Counter(w for _, _, b in distinct for w in R.words(b.decode("utf-8", "replace")))
    assert_same(spark_rows(events.event_word_count(spark, odd)),
                Counter((w, n) for w, n in words.items()), "event words")


def test_session_export_reads_back(spark, odd):
    sessions = R.load(odd, "terminal_sessions")
    want = Counter()
    for s in sessions:
        if s["terminal_id"] is None:
            continue
        want[(s["serial_num"], 1, s["start_ms"], f"serialNum:{s['serial_num']},terminatedId:{s['terminal_id']},time:{s['start_ms']},online:1,serverIp:192.0.2.1")] += 1
        if s["duration_ms"] is not None:
            t = s["start_ms"] + s["duration_ms"]
            want[(s["serial_num"], 0, t, f"serialNum:{s['serial_num']},terminatedId:{s['terminal_id']},time:{t},online:0,serverIp:192.0.2.1")] += 1
    lines = terminals.session_log_lines(spark, odd)
    assert_same(spark_rows(lines), want, "export")
    # Law: every line whose texts hold no ',' or ':' parses back unchanged.
    for (serial, online, t, value) in want:
        reason, p = R.parse_log(value.encode())
        clean = all(c not in x for x in (serial,) for c in ",:") and "," not in value.split(",terminatedId:")[1].split(",time:")[0] and ":" not in value.split(",terminatedId:")[1].split(",time:")[0]
        if clean and serial and value.split(",terminatedId:")[1].split(",time:")[0]:
            assert reason is None and p[0] == serial and p[2] == t and p[3] == str(online)


def test_quality_and_lag_per_minute(spark, case):
    root, recs = case
    quality = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in recs:
        if r["topic"] != "term-log":
            continue
        reason, _ = R.parse_log(r["value"])
        q = quality[r["timestamp"] // 60_000_000 * 60_000_000]
        q[0] += 1
        q[{None: 1, "arity": 2, "format": 3, "number": 4}[reason]] += 1
    assert_same(spark_rows(terminals.terminal_log_quality_per_minute(spark, root)),
                Counter((ts(m), *q) for m, q in quality.items()), "log quality")
    lag = defaultdict(list)
    for r in R.valid_logs(recs):
        lag[(r["partition"], r["timestamp"] // 60_000_000 * 60_000_000)].append(r["timestamp"] // 1000 - r["time_ms"])
    assert_same(spark_rows(terminals.topic_lag_per_minute(spark, root)),
                Counter((p, ts(m), len(v), min(v), max(v)) for (p, m), v in lag.items()), "lag")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exported_sessions_read_back(spark, request, folder):
    root = request.getfixturevalue(folder)
    per = defaultdict(lambda: defaultdict(list))
    for s in R.load(root, "terminal_sessions"):
        serial, term = s["serial_num"], s["terminal_id"]
        if term is None or not serial or not term or any(c in x for x in (serial, term) for c in ",:"):
            continue
        per[term][serial].append(s["start_ms"])
        if s["duration_ms"] is not None:
            per[term][serial].append(("end", s["start_ms"] + s["duration_ms"]))
    want = Counter()
    for term, serials in per.items():
        paired = [v for v in serials.values() if any(isinstance(x, tuple) for x in v)]
        connected = 0
        for v in paired:
            times = [x[1] if isinstance(x, tuple) else x for x in v]
            connected += max(times) - min(times)
        want[(term, len(serials), len(paired), connected)] += 1
    assert_same(spark_rows(terminals.exported_session_totals(spark, root)), want, "exported totals")


def test_latest_offset_preview(spark, sf001):
    recs = [r for r in R.load(sf001, "terminal_records") if r["topic"] == "term-log"]
    start = min(r["timestamp"] for r in recs) + 3_600_000_000
    latest = {}
    for r in recs:
        if r["timestamp"] < start:
            latest[r["partition"]] = max(latest.get(r["partition"], -1), r["offset"])
    received = [r for r in recs if (r["offset"] > latest[r["partition"]] if r["partition"] in latest
                                    else r["timestamp"] >= start)]
    universe, sizes = Counter(), Counter()
    for r in received:
        b = ts(R.batch_end(r["timestamp"], 10))
        universe[(b, r["partition"], r["offset"], R.decode(r["key"]), R.decode(r["value"]))] += 1
        sizes[b] += 1
    rows = list(spark_rows(terminals.latest_offset_preview(spark, sf001)).elements())
    assert len(set(rows)) == len(rows)
    _check_preview(rows, universe, sizes)


def test_session_gap_distribution(spark, case):
    root, recs = case
    by_t = defaultdict(list)
    for t, s, v in _paired(recs):
        if v["end_ms"] >= v["start_ms"]:
            by_t[t].append((v["start_ms"], v["end_ms"], s))
    want = Counter()
    for t, rows in by_t.items():
        latest = None
        for start, end, _ in sorted(rows):
            if latest is not None and start > latest:
                want[(t, (start - latest) // 60000)] += 1
            latest = end if latest is None else max(latest, end)
    got = spark_rows(terminals.session_gap_distribution(spark, root))
    assert_same(got, Counter({(t, m, n): 1 for (t, m), n in want.items()}), "gaps")


def sessions_of(recs):
    """Start and end records of each session: lists of (time_ms, arrival, partition, offset, server)."""
    out = defaultdict(lambda: {"1": [], "0": [], "heard": []})
    for r in recs:
        reason, p = R.parse_log(r["value"])
        if r["topic"] == "term-log" and not reason:
            serial, terminal, time_ms, online, server = p
            session = out[terminal, serial]
            session["heard"].append(r["timestamp"])
            if online in "10":
                session[online].append((time_ms, r["timestamp"], r["partition"], r["offset"], server))
    return out


def test_server_open_connections(spark, case):
    root, recs = case
    minutes = sorted({r["timestamp"] // 60_000_000 for r in recs if r["topic"] == "term-log"})
    want = Counter()
    for s in sessions_of(recs).values():
        if s["1"] and s["0"]:
            start, end = min(s["1"]), max(s["0"])[0]
            want.update((ts(m * 60_000_000), start[4]) for m in minutes if start[0] <= m * 60_000 < end)
    want = Counter((*key, n) for key, n in want.items())
    assert_same(spark_rows(terminals.server_open_connections(spark, root)), want, "open connections")


def board_of(recs):
    now = max(r["timestamp"] for r in recs if r["topic"] == "term-log") // 1000
    terminal_rows = defaultdict(lambda: ([], []))
    for (terminal, _), s in sessions_of(recs).items():
        starts, heard = terminal_rows[terminal]
        heard += s["heard"]
        if s["1"] and min(s["1"])[0] <= now and not (s["0"] and max(s["0"])[0] <= now):
            starts.append(min(s["1"])[0])
    return Counter((t, len(starts), min(starts, default=None), ts(max(heard))) for t, (starts, heard) in terminal_rows.items())


def test_live_terminal_status(spark, case):
    root, recs = case
    assert_same(spark_rows(terminals.live_terminal_status(spark, root)), board_of(recs), "board")


def test_live_board_runs_until_stopped(spark, sf001, tmp_path):
    """Files that land while the job runs are on the next board."""
    records = read_table(spark, sf001, "terminal_records")
    landing, folder = str(tmp_path / "landing"), JobFolder(spark, "board", str(tmp_path / "job"))
    parts = [records.where("offset % 3 = 0"), records.where("offset % 3 != 0")]
    parts[0].write.parquet(landing)
    stream = read_landed(spark, landing, TOPIC_RECORD)
    board, query = terminals.run_live_status(stream, folder, every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive and terminals.read_board(board).count() > 0
        before = terminals.read_board(board)
        expected = spark_rows(before)
        parts[1].write.mode("append").parquet(landing)
        query.processAllAvailable()
        assert_same(spark_rows(terminals.read_board(board)), board_of(R.load(sf001, "terminal_records")), "board")
        assert_same(spark_rows(before), expected, "a reader's board while a newer one is written")
    finally:
        query.stop()
