"""Jobs whose results SQL can state exactly, compared with DuckDB over the
same tables, at sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import pytest

from rillflow.plans import events, orders, terminals, words
from tests.compare import assert_same, duckdb_rows, spark_rows

CASES = {
    "parsed_order_lines": (orders.parsed_order_lines, orders.PARSED_ORDER_LINES_SQL),
    "order_line_rejects": (orders.order_line_rejects, orders.ORDER_LINE_REJECTS_SQL),
    "batch_order_totals": (orders.batch_order_totals, orders.BATCH_ORDER_TOTALS_SQL),
    "running_totals_history": (orders.running_totals_history, orders.RUNNING_TOTALS_HISTORY_SQL),
    "running_order_totals": (orders.running_order_totals, orders.RUNNING_ORDER_TOTALS_SQL),
    "running_order_totals_restart": (orders.running_order_totals_restart, orders.RUNNING_ORDER_TOTALS_SQL),
    "order_quality_per_minute": (orders.order_quality_per_minute, orders.ORDER_QUALITY_PER_MINUTE_SQL),
    "resent_order_lines": (orders.resent_order_lines, orders.RESENT_ORDER_LINES_SQL),
    "hourly_product_totals": (orders.hourly_product_totals, orders.HOURLY_PRODUCT_TOTALS_SQL),
    "top_products_by_amount": (orders.top_products_by_amount, orders.TOP_PRODUCTS_BY_AMOUNT_SQL),
    "order_totals_upsert": (orders.order_totals_upsert, orders.PRODUCT_STORE_AFTER_STREAM_SQL),
    "order_totals_upsert_replay": (orders.order_totals_upsert_replay, orders.PRODUCT_STORE_AFTER_STREAM_SQL),
    "stored_product_totals": (orders.stored_product_totals, orders.STORED_PRODUCT_TOTALS_SQL),
    "product_cells": (orders.product_cells, orders.PRODUCT_CELLS_SQL),
    "product_cells_export": (orders.product_cells_export, orders.PRODUCT_CELLS_EXPORT_SQL),
    "product_store_reconcile": (orders.product_store_reconcile, orders.PRODUCT_STORE_RECONCILE_SQL),
    "order_latest_store": (orders.order_latest_store, orders.ORDER_LATEST_STORE_SQL),
    "order_accumulated_store": (orders.order_accumulated_store, orders.ORDER_ACCUMULATED_STORE_SQL),
    "word_tokens": (words.word_tokens, words.WORD_TOKENS_SQL),
    "socket_word_count": (words.socket_word_count, words.SOCKET_WORD_COUNT_SQL),
    "window_word_count": (words.window_word_count, words.WINDOW_WORD_COUNT_SQL),
    "sliding_word_count": (words.sliding_word_count, words.SLIDING_WORD_COUNT_SQL),
    "sliding_word_count_restart": (words.sliding_word_count_restart, words.SLIDING_WORD_COUNT_SQL),
    "word_totals_upsert": (words.word_totals_upsert, words.WORD_STORE_AFTER_STREAM_SQL),
    "word_totals_upsert_replay": (words.word_totals_upsert_replay, words.WORD_STORE_AFTER_STREAM_SQL),
    "stored_word_totals": (words.stored_word_totals, words.STORED_WORD_TOTALS_SQL),
    "top_words_per_window": (words.top_words_per_window, words.TOP_WORDS_PER_WINDOW_SQL),
    "trending_words": (words.trending_words, words.TRENDING_WORDS_SQL),
    "product_sales_classes": (orders.product_sales_classes, orders.PRODUCT_SALES_CLASSES_SQL),
    "agent_event_dedup": (events.agent_event_dedup, events.AGENT_EVENT_DEDUP_SQL),
    "topic_partition_progress": (terminals.topic_partition_progress, terminals.TOPIC_PARTITION_PROGRESS_SQL),
    "duplicate_terminal_messages": (terminals.duplicate_terminal_messages, terminals.DUPLICATE_TERMINAL_MESSAGES_SQL),
    "session_log_lines": (terminals.session_log_lines, terminals.SESSION_LOG_LINES_SQL),
    "exported_session_totals": (terminals.exported_session_totals, terminals.EXPORTED_SESSION_TOTALS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_statement(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    job, sql = CASES[name]
    df = job(spark, root)
    assert_same(spark_rows(df), duckdb_rows(root, sql, df.columns), f"{name} on {folder}")
