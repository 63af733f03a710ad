"""Property tests: Spark expressions against row-at-a-time statements of the
same rules, on random texts made of the characters the rules care about.
The texts are generated for the tests."""

from __future__ import annotations

from unittest.mock import patch

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillflow.functions import split_fields, split_words
from rillflow.operators import orders as O
from rillflow.operators import terminals as T
from rillflow.sources.tables import TOPIC_RECORD
from tests import rowwise as R

ALPHABET = list("aB19+-:, \t\n\x0b\f\r") + ["\u00a0", "é", "字", "\u2028", "０"]
texts = st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=60)
FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")


@FAST
@given(values=texts)
def test_split_words_like_source(spark, values):
    got = dict(frame(spark, values).select("i", split_words("v")).collect())
    assert [got[i] for i in range(len(values))] == [R.words(v) for v in values]


@FAST
@given(values=texts)
def test_split_fields_like_source(spark, values):
    got = dict(frame(spark, values).select("i", split_fields("v")).collect())
    assert [got[i] for i in range(len(values))] == [R.fields(v) for v in values]


def order_reason(text):
    t = R.words(text)
    if len(t) != 4:
        return "arity"
    if not all(R.INT.fullmatch(x) and -(2**31) <= int(x) < 2**31 for x in t[2:]):
        return "number"
    return None


order_lines = st.lists(
    st.tuples(st.sampled_from(["", " ", "o1 ", "\t"]), st.text(alphabet=ALPHABET, max_size=6),
              st.sampled_from([" ", "  ", "\t"]), st.sampled_from(["5", "-3", "+7", "2147483648", "9.5", "１", ""]),
              st.sampled_from([" ", "\r"]), st.sampled_from(["30", "-2147483648", "n/a", "1 2"]),
              st.sampled_from(["", " ", "\r", "\n"])).map("".join),
    min_size=1, max_size=60,
)


@FAST
@given(values=order_lines)
def test_order_reasons_like_source(spark, values):
    df = frame(spark, values).withColumnRenamed("v", "value")
    got = {r.i: r.reject_reason for r in O.parse_orders(df).collect()}
    assert [got[i] for i in range(len(values))] == [order_reason(v) for v in values]


piece = st.text(alphabet=ALPHABET, max_size=5)
log_values = st.lists(
    st.one_of(
        st.builds(lambda a, b, c, d, e: f"serialNum:{a},terminatedId:{b},time:{c},online:{d},serverIp:{e}",
                  piece, piece, st.sampled_from(["12", "-1", "+5", "1e3", "", "99999999999999999999"]), piece, piece),
        st.text(alphabet=ALPHABET, max_size=40),
        st.binary(max_size=20),
    ),
    min_size=1, max_size=60,
)


@FAST
@given(values=log_values)
def test_log_parse_and_extract_like_source(spark, values):
    raw = [v if isinstance(v, bytes) else v.encode() for v in values]
    recs = spark.createDataFrame(
        [(None, b, "term-log", 0, i, None, 0) for i, b in enumerate(raw)], TOPIC_RECORD
    )
    parsed = {r.offset: (r.reject_reason, r.serial_num, r.terminal_id, r.time_ms, r.online, r.server_ip)
              for r in T.parse_terminal_logs(recs).collect()}
    for i, b in enumerate(raw):
        reason, p = R.parse_log(b)
        assert parsed[i] == (reason, *(p or (None,) * 5)), b
    extracted = {r.offset: (r.reject_reason, r.serial_num, r.terminal_id, r.time, r.online)
                 for r in T.extract_terminal_logs(recs).collect()}
    for i, b in enumerate(raw):
        m = R.LINE.fullmatch(R.decode(b))
        assert extracted[i] == ((None, *m.groups()[:4]) if m else ("format", None, None, None, None)), b


def test_results_ignore_partitioning(spark, sf001):
    from rillflow.sources.tables import read_table

    recs = read_table(spark, sf001, "terminal_records")
    one = T.batch_terminal_stats(T.valid_terminal_logs(recs.repartition(1)))
    many = T.batch_terminal_stats(T.valid_terminal_logs(recs.repartition(13, F.col("offset"))))
    assert sorted(one.collect()) == sorted(many.collect())


intervals = st.lists(
    st.tuples(st.sampled_from(["7", "8"]), st.integers(0, 40), st.integers(0, 30)),
    min_size=1, max_size=40,
)


@FAST
@given(rows=intervals)
def test_timeline_scans_ignore_bucket_size(spark, rows):
    sessions = spark.createDataFrame(
        [(t, f"s{i}", s, s + d) for i, (t, s, d) in enumerate(rows)],
        "terminal_id string, serial_num string, start_ms bigint, end_ms bigint",
    )
    by_t = {}
    for t, s, d in rows:
        by_t.setdefault(t, []).append((s, s + d))
    want_peak = {t: R.peak([iv for iv in v if iv[1] > iv[0]]) for t, v in by_t.items()}
    want_peak = {t: p for t, p in want_peak.items() if p[1] is not None}
    want_chains = sorted((t, s, e, n) for t, v in by_t.items() for s, e, n in R.chains(v, gap=5))
    # Short stretches in place of hours also put a few rows into several of them.
    for bucket, hour in ((1, 5), (7, 14), (1000, T.HOUR_MS)):
        with patch.object(T, "HOUR_MS", hour):
            got = {r.terminal_id: (r.peak, r.peak_from_ms) for r in T.concurrency_peak(sessions, bucket).collect()}
            assert got == want_peak, bucket
            chains = sorted(tuple(r) for r in T.reconnect_chains(sessions, gap_ms=5, bucket_ms=bucket).collect())
            assert chains == want_chains, bucket


keys = st.sampled_from(["a", "A", "a ", "it's", "010023", "10023", ""])
stored_rows = st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(-50, 50))), max_size=12)
delta_batches = st.lists(st.lists(st.tuples(keys, st.integers(-9, 9)), max_size=8), max_size=4)


@FAST
@given(stored=stored_rows, batches=delta_batches)
def test_store_merge_adds_each_batch_once(spark, tmp_path_factory, stored, batches):
    from rillflow.operators.stores import merge_totals
    from rillflow.streaming.sinks import BatchLog

    log = BatchLog(spark, str(tmp_path_factory.mktemp("store")))
    for batch_id, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "word string, count bigint")
        log.write(df, batch_id)
        log.write(df, batch_id)  # a redelivery, skipped by the ledger
    deltas = log.read(spark.createDataFrame([], "word string, count bigint"))
    base = spark.createDataFrame(stored, "word string, count int")
    got = {r.word: r["count"] for r in merge_totals(base, deltas, "word", ["count"]).collect()}
    want = {}
    for w, c in stored:
        want[w] = want.get(w, 0) + (c or 0)
    for rows in batches:
        for w, c in rows:
            want[w] = want.get(w, 0) + c
    assert got == want


def test_earlier_rows_over_stretches(spark):
    """Sums and maxima of earlier rows are the same however the rows are cut into stretches."""
    from rillflow.operators.batches import with_earlier

    values = [(k, at, (at * 7 + len(k)) % 11 - 5) for k in ("a", "bb") for at in range(-9, 40, 3)]
    rows = spark.createDataFrame(values, "k string, at bigint, v bigint")
    want = []
    for k, at, v in values:
        before = [w for j, b, w in values if j == k and b < at]
        want.append((k, at, v, sum(before) if before else None, max(before, default=None)))
    for span in (1, 7, 1000):
        got = with_earlier(rows, "k", "at", span, total=(F.sum, "v"), most=(F.max, "v"))
        assert sorted(tuple(r) for r in got.select("k", "at", "v", "total", "most").collect()) == sorted(want)
