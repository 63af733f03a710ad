"""Physical plans: expressions stay in the JVM and scans read only what is needed."""

from __future__ import annotations

import pytest

from rillflow.plans import events, orders, terminals, words

BATCH_JOBS = [
    terminals.parsed_terminal_logs, terminals.terminal_session_totals, terminals.concurrent_sessions_peak,
    terminals.terminal_reconnect_chains, terminals.first_record_per_terminal, terminals.extracted_terminal_logs,
    orders.batch_order_totals, orders.top_products_by_amount, orders.product_store_reconcile,
    words.top_words_per_window, words.heavy_hitter_words, events.event_word_count,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_log_scan_is_pruned_and_filtered(spark, sf001):
    text = plan_text(terminals.terminal_session_totals(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,term-log)]" in text
    assert "ReadSchema: struct<value:binary,topic:string>" in text


def test_top_words_limit_runs_before_the_shuffle(spark, sf001):
    text = plan_text(words.top_words_per_window(spark, sf001))
    assert "WindowGroupLimit" in text


def test_terminal_stats_stream_keeps_no_state(spark, sf001, tmp_path):
    from rillflow.plans.common import JobFolder
    from rillflow.sources.tables import stream_table
    from rillflow.streaming import jobs

    seen = []
    original = jobs.run_available

    def recording(*args, **kwargs):
        q = original(*args, **kwargs)
        seen.extend(q.recentProgress)
        return q

    jobs.run_available = recording
    try:
        terminals.run_terminal_stats(spark, stream_table(spark, sf001, "terminal_records"),
                                     JobFolder(spark, "stats", str(tmp_path)))
    finally:
        jobs.run_available = original
    assert seen and not any(p["stateOperators"] for p in seen)


@pytest.mark.parametrize(
    "job,exchanges",
    [
        (terminals.terminal_session_totals, 2),   # (terminal, serial), terminal
        (orders.batch_order_totals, 1),           # (batch, product)
        (terminals.concurrent_sessions_peak, 4),  # (terminal, serial), (terminal, bucket), (terminal, hour), terminal
        (words.top_words_per_window, 2),          # (window, word), window
    ],
    ids=lambda v: getattr(v, "__name__", str(v)),
)
def test_exchange_count(spark, sf001, job, exchanges):
    text = plan_text(job(spark, sf001))
    assert "isFinalPlan=false" in text
    assert text.count("Exchange ") - text.count("ReusedExchange") == exchanges, text
