"""Order-line jobs (``order_lines``) and the product stores
(``product_totals`` SQL snapshot, ``product_cells`` wide-column export)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillflow.operators import orders as O
from rillflow.operators import stores as S
from rillflow.operators.batches import floor_time
from rillflow.plans.common import JobFolder, write_by_status
from rillflow.plans.recovery import delivered_twice, deliver_in_parts
from rillflow.sources.tables import SCHEMAS, read_table, stream_table
from rillflow.streaming.jobs import per_batch_to_log, stream_micro_batches, stream_updates
from rillflow.streaming.keyed import KeyedStore
from rillflow.streaming.sinks import BatchLog, added_up, newest_rows

LINES = "order_lines"
MEASURES = ["quantity", "amount"]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LINES)


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return O.valid_orders(_lines(spark, root))


def _totals(spark: SparkSession, root: str) -> DataFrame:
    return O.order_totals(_valid(spark, root), [])


# ------------------------------------------------------------- ingestion


def parsed_order_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every order line as a typed row or a reject reason, written as a
    valid table and a reject table."""
    folder = JobFolder(spark, "order_line_parse", out)
    parsed = O.parse_orders(_lines(spark, root)).select(
        "seq", "arrival_ts", "product_id", "quantity", "amount", "reject_reason"
    )
    return write_by_status(parsed, folder.sub("orders"))


def order_line_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unreadable order lines with their reason, written to a quarantine table."""
    folder = JobFolder(spark, "order_line_rejects", out)
    path = folder.sub("quarantine")
    O.rejected_orders(_lines(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def order_quality_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival minute: order lines received, valid ones and rejects per reason."""
    return O.quality_per_minute(O.parse_orders(_lines(spark, root)))


def resent_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order-line texts that arrived more than once, with copies and the first and last seq."""
    return O.resent_lines(_lines(spark, root))


# ------------------------------------------------------------------ totals


def batch_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per 3 s arrival batch and product: summed quantity and amount of valid lines."""
    return O.batch_order_totals(_valid(spark, root), "3 seconds")


def running_totals_history(spark: SparkSession, root: str) -> DataFrame:
    """After each 3 s batch, the running totals of the products that batch changed."""
    return O.running_totals_history(batch_order_totals(spark, root))


def hourly_product_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC arrival hour and product: valid lines, quantity and amount."""
    return _valid(spark, root).groupBy(
        floor_time("arrival_ts", 3600).alias("hour_start"), "product_id"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").cast("bigint").alias("amount"),
    )


def top_products_by_amount(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The `n` products with the largest total amount, ranked, ties by product id."""
    return O.top_products(_totals(spark, root), n)


def product_sales_classes(spark: SparkSession, root: str) -> DataFrame:
    """Products in classes A, B and C: those that carry 80 %, the next 15 % and the rest of the order amount."""
    return O.sales_classes(_totals(spark, root))


def order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile line amount per product with at least 100 valid lines."""
    return O.amount_quantiles(_valid(spark, root))


def _running(stream: DataFrame) -> DataFrame:
    return O.order_totals(O.valid_orders(stream), [])


def run_running_totals(spark: SparkSession, stream: DataFrame, folder: JobFolder) -> BatchLog:
    """Running totals per product kept in the state store (no expiry); each
    batch emits the products it changed with their new totals."""
    log = BatchLog(spark, folder.sub("totals"), newest_rows(["product_id"]))
    stream_updates(stream, _running, per_batch_to_log(log, lambda b: b), folder.sub("checkpoint"))
    return log


def _resolve_running(log: BatchLog, hint: DataFrame) -> DataFrame:
    return log.latest_per_key(["product_id"], hint).select("product_id", *MEASURES)


def running_order_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running quantity and amount per product since the stream started, kept as streaming state."""
    folder = JobFolder(spark, "running_order_totals", out)
    log = run_running_totals(spark, stream_table(spark, root, LINES), folder)
    return _resolve_running(log, _running(_lines(spark, root)))


def running_order_totals_restart(spark: SparkSession, root: str, out: str | None = None, deliveries: int = 3) -> DataFrame:
    """Running totals fed in several deliveries, the job stopped after each
    and restarted from its checkpoint."""
    folder = JobFolder(spark, "running_order_totals_restart", out)
    run = lambda stream: run_running_totals(spark, stream, folder)
    deliver_in_parts(spark, _lines(spark, root), "arrival_ts", folder.sub("landing"), SCHEMAS[LINES], run, deliveries)
    return _resolve_running(BatchLog(spark, folder.sub("totals")), _running(_lines(spark, root)))


# ------------------------------------------------------------- SQL store


def _order_deltas(batch: DataFrame) -> DataFrame:
    return O.order_totals(O.valid_orders(batch), []).select(
        "product_id", F.col("quantity").alias("account_num"), F.col("amount").alias("amount_num")
    )


def _product_store(spark: SparkSession, root: str, log: BatchLog) -> DataFrame:
    stored = read_table(spark, root, "product_totals")
    deltas = log.read(_order_deltas(_lines(spark, root)))
    return S.merge_totals(stored, deltas, "product_id", ["account_num", "amount_num"])


def order_totals_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each micro-batch's product totals added to the stored SQL totals: the store is
    the stored snapshot plus what the stream logged, each batch once."""
    folder = JobFolder(spark, "order_totals_upsert", out)
    log = BatchLog(spark, folder.sub("deltas"), added_up("account_num", "amount_num"))
    stream_micro_batches(
        stream_table(spark, root, LINES), per_batch_to_log(log, _order_deltas), folder.sub("checkpoint")
    )
    return _product_store(spark, root, log)


def order_totals_upsert_replay(spark: SparkSession, root: str, out: str | None = None, deliveries: int = 3) -> DataFrame:
    """The SQL-store merge with every batch delivered twice and the job
    restarted from its checkpoint between deliveries."""
    folder = JobFolder(spark, "order_totals_upsert_replay", out)
    log = BatchLog(spark, folder.sub("deltas"), added_up("account_num", "amount_num"))
    handler = delivered_twice(per_batch_to_log(log, _order_deltas))

    def run(stream: DataFrame) -> None:
        stream_micro_batches(stream, handler, folder.sub("checkpoint"))

    deliver_in_parts(spark, _lines(spark, root), "arrival_ts", folder.sub("landing"), SCHEMAS[LINES], run, deliveries)
    return _product_store(spark, root, log)


def stored_product_totals(spark: SparkSession, root: str) -> DataFrame:
    """The SQL product store folded to one row per exact product id, with its stored copies."""
    return S.fold_stored_totals(read_table(spark, root, "product_totals"), "product_id", ["account_num", "amount_num"])


# ---------------------------------------------------- wide-column store


def product_cells(spark: SparkSession, root: str) -> DataFrame:
    """The wide-column product store read back as one totals row per product."""
    return S.decode_product_cells(read_table(spark, root, "product_cells"))


def product_cells_export(spark: SparkSession, root: str) -> DataFrame:
    """Running product totals laid out as wide-column cells (4-byte big-endian integers)."""
    return S.encode_product_cells(_totals(spark, root))


def product_store_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Products on which the SQL store and the wide-column store disagree, and how."""
    sql_side = S.fold_stored_totals(read_table(spark, root, "product_totals"), "product_id", ["account_num", "amount_num"])
    return S.reconcile_products(sql_side, product_cells(spark, root))


def _batch_totals_5s(batch: DataFrame) -> DataFrame:
    return O.order_totals(O.valid_orders(batch), [F.window("arrival_ts", "5 seconds").end.alias("batch_end")])


def run_product_store(
    stream: DataFrame, store: KeyedStore, stored: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Bring a store of product totals, which begins with the `stored` ones, to a new
    version with each micro-batch; see `stream_micro_batches` for `every`."""
    begun = stored.select(F.lit(None).cast("timestamp").alias("batch_end"), "product_id", *(F.col(m).cast("bigint") for m in MEASURES))
    store.update(begun, -1)
    return stream_micro_batches(stream, lambda batch, n: store.update(_batch_totals_5s(batch), n), checkpoint, every)


def latest_store(spark: SparkSession, path: str) -> KeyedStore:
    """A store that holds each product's totals of its last 5 s batch; parts of one batch add up."""

    def merge(rows: DataFrame) -> DataFrame:
        batches = rows.groupBy("product_id", "batch_end").agg(*(F.sum(m).cast("bigint").alias(m) for m in MEASURES))
        # Stored cells have no batch and give way to any.
        last = batches.groupBy("product_id").agg(F.max(F.struct("batch_end", *MEASURES)).alias("last"))
        return last.select("last.batch_end", "product_id", *(f"last.{m}" for m in MEASURES))

    return KeyedStore(spark, path, ["product_id"], merge)


def accumulated_store(spark: SparkSession, path: str) -> KeyedStore:
    """A store that holds the sums of all totals of each product; nulls count as 0."""

    def merge(rows: DataFrame) -> DataFrame:
        sums = (F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES)
        return rows.groupBy("product_id").agg(F.max("batch_end").alias("batch_end"), *sums).select("batch_end", "product_id", *MEASURES)

    return KeyedStore(spark, path, ["product_id"], merge)


def order_latest_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The wide-column store as batches replace it: each product holds the
    totals of its last 5 s batch with lines; others keep stored cells."""
    folder = JobFolder(spark, "order_latest_store", out)
    store = latest_store(spark, folder.sub("store"))
    run_product_store(stream_table(spark, root, LINES), store, product_cells(spark, root), folder.sub("checkpoint"))
    return store.read().select("product_id", *MEASURES)


def order_accumulated_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The wide-column store with every batch's totals added to the stored ones. Each
    micro-batch makes a version of the store; earlier ones stay readable."""
    folder = JobFolder(spark, "order_accumulated_store", out)
    store = accumulated_store(spark, folder.sub("store"))
    run_product_store(stream_table(spark, root, LINES), store, product_cells(spark, root), folder.sub("checkpoint"))
    return store.read().select("product_id", *MEASURES)


# ---------------------------------------------------------------------------
# DuckDB SQL stating the results of the jobs above, over the tables registered
# as views under their names. Tests compare each job with its statement.

ORDER_LINES_PARSED_SQL = r"""
WITH _stripped AS (
  SELECT seq, arrival_ts, value, regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') AS s
  FROM order_lines
), _tokens AS (
  SELECT seq, arrival_ts, value,
         CASE WHEN length(value) > 0 AND s = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(s, '[ \t\n\x0B\f\r]+') END AS t
  FROM _stripped
), parsed AS (
  SELECT seq, arrival_ts, value,
         CASE WHEN len(t) <> 4 THEN 'arity'
              WHEN NOT regexp_full_match(t[3], '[+-]?[0-9]+') OR NOT regexp_full_match(t[4], '[+-]?[0-9]+')
                   OR TRY_CAST(t[3] AS INTEGER) IS NULL OR TRY_CAST(t[4] AS INTEGER) IS NULL THEN 'number'
         END AS reject_reason,
         t
  FROM _tokens
), orders AS (
  SELECT seq, arrival_ts, value, t[2] AS product_id,
         TRY_CAST(t[3] AS INTEGER) AS quantity, TRY_CAST(t[4] AS INTEGER) AS amount
  FROM parsed WHERE reject_reason IS NULL
)
"""

PRODUCT_CELLS_DECODED_SQL = r"""
, _latest AS (
  SELECT row_key, qualifier, arg_max(value, version_ms) AS v
  FROM product_cells WHERE family = 'i' GROUP BY row_key, qualifier
), _int AS (
  SELECT row_key, qualifier,
         CASE WHEN octet_length(v) = 4 THEN ('0x' || hex(v))::BIGINT END AS u
  FROM _latest
), cells AS (
  SELECT decode(row_key) AS product_id,
         CAST(max(CASE WHEN qualifier = 'accountNum' THEN CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END END) AS INTEGER) AS quantity,
         CAST(max(CASE WHEN qualifier = 'amountNum' THEN CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END END) AS INTEGER) AS amount
  FROM _int GROUP BY row_key
)
"""

PARSED_ORDER_LINES_SQL = ORDER_LINES_PARSED_SQL + """
SELECT seq, arrival_ts,
       CASE WHEN reject_reason IS NULL THEN t[2] END AS product_id,
       CASE WHEN reject_reason IS NULL THEN TRY_CAST(t[3] AS INTEGER) END AS quantity,
       CASE WHEN reject_reason IS NULL THEN TRY_CAST(t[4] AS INTEGER) END AS amount,
       reject_reason
FROM parsed
"""

ORDER_LINE_REJECTS_SQL = ORDER_LINES_PARSED_SQL + """
SELECT seq, arrival_ts, value, reject_reason FROM parsed WHERE reject_reason IS NOT NULL
"""

BATCH_ORDER_TOTALS_SQL = ORDER_LINES_PARSED_SQL + """
SELECT to_timestamp((epoch_us(arrival_ts) // 3000000 + 1) * 3) AS batch_end, product_id,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS BIGINT) AS amount
FROM orders GROUP BY ALL
"""

RUNNING_TOTALS_HISTORY_SQL = ORDER_LINES_PARSED_SQL + """
, b AS (
  SELECT to_timestamp((epoch_us(arrival_ts) // 3000000 + 1) * 3) AS batch_end, product_id,
         sum(quantity) AS q, sum(amount) AS a
  FROM orders GROUP BY ALL
)
SELECT batch_end, product_id,
       CAST(sum(q) OVER (PARTITION BY product_id ORDER BY batch_end) AS BIGINT) AS quantity,
       CAST(sum(a) OVER (PARTITION BY product_id ORDER BY batch_end) AS BIGINT) AS amount
FROM b
"""

RUNNING_ORDER_TOTALS_SQL = ORDER_LINES_PARSED_SQL + """
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS BIGINT) AS amount
FROM orders GROUP BY product_id
"""

ORDER_QUALITY_PER_MINUTE_SQL = ORDER_LINES_PARSED_SQL + """
SELECT to_timestamp(epoch_us(arrival_ts) // 60000000 * 60) AS minute_start, count(*) AS lines,
       count(*) FILTER (WHERE reject_reason IS NULL) AS valid,
       count(*) FILTER (WHERE reject_reason = 'arity') AS arity,
       count(*) FILTER (WHERE reject_reason = 'number') AS number
FROM parsed GROUP BY ALL
"""

RESENT_ORDER_LINES_SQL = r"""
SELECT value, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM order_lines WHERE regexp_matches(value, '[^ \t\n\x0B\f\r]')
GROUP BY value HAVING count(*) >= 2
"""

HOURLY_PRODUCT_TOTALS_SQL = ORDER_LINES_PARSED_SQL + """
SELECT to_timestamp(epoch_us(arrival_ts) // 3600000000 * 3600) AS hour_start, product_id, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS BIGINT) AS amount
FROM orders GROUP BY ALL
"""

TOP_PRODUCTS_BY_AMOUNT_SQL = ORDER_LINES_PARSED_SQL + """
, t AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS BIGINT) AS amount
  FROM orders GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, product_id) AS INTEGER) AS rank, product_id, quantity, amount
FROM t ORDER BY amount DESC, product_id LIMIT 10
"""

PRODUCT_STORE_AFTER_STREAM_SQL = ORDER_LINES_PARSED_SQL + """
SELECT product_id, CAST(sum(q) AS BIGINT) AS account_num, CAST(sum(a) AS BIGINT) AS amount_num FROM (
  SELECT product_id, coalesce(account_num, 0) AS q, coalesce(amount_num, 0) AS a FROM product_totals
  UNION ALL
  SELECT product_id, quantity, amount FROM orders
) GROUP BY product_id
"""

STORED_PRODUCT_TOTALS_SQL = """
SELECT product_id, CAST(sum(account_num) AS BIGINT) AS account_num,
       CAST(sum(amount_num) AS BIGINT) AS amount_num, count(*) AS copies
FROM product_totals GROUP BY product_id
"""

PRODUCT_CELLS_SQL = "WITH _none AS (SELECT 1)" + PRODUCT_CELLS_DECODED_SQL + """
SELECT product_id, quantity, amount FROM cells
"""

PRODUCT_CELLS_EXPORT_SQL = ORDER_LINES_PARSED_SQL + """
, t AS (
  SELECT product_id, sum(quantity) AS quantity, sum(amount) AS amount FROM orders GROUP BY product_id
), ok AS (
  SELECT * FROM t WHERE quantity BETWEEN -2147483648 AND 2147483647 AND amount BETWEEN -2147483648 AND 2147483647
)
SELECT encode(product_id) AS row_key, 'i' AS family, 'productId' AS qualifier, encode(product_id) AS value FROM ok
UNION ALL
SELECT encode(product_id), 'i', 'accountNum', unhex(lpad(hex(CAST(quantity AS BIGINT) & 4294967295), 8, '0')) FROM ok
UNION ALL
SELECT encode(product_id), 'i', 'amountNum', unhex(lpad(hex(CAST(amount AS BIGINT) & 4294967295), 8, '0')) FROM ok
"""

PRODUCT_STORE_RECONCILE_SQL = "WITH _none AS (SELECT 1)" + PRODUCT_CELLS_DECODED_SQL + """
, s AS (
  SELECT product_id, CAST(sum(account_num) AS BIGINT) AS q, CAST(sum(amount_num) AS BIGINT) AS a
  FROM product_totals GROUP BY product_id
), j AS (
  SELECT coalesce(s.product_id, c.product_id) AS product_id, s.q AS sql_quantity, s.a AS sql_amount,
         CAST(c.quantity AS BIGINT) AS cell_quantity, CAST(c.amount AS BIGINT) AS cell_amount,
         CASE WHEN c.product_id IS NULL THEN 'only_sql'
              WHEN s.product_id IS NULL THEN 'only_cells'
              WHEN s.q IS DISTINCT FROM c.quantity OR s.a IS DISTINCT FROM c.amount THEN 'differ' END AS status
  FROM s FULL OUTER JOIN cells c ON s.product_id = c.product_id
)
SELECT * FROM j WHERE status IS NOT NULL
"""

ORDER_LATEST_STORE_SQL = ORDER_LINES_PARSED_SQL.rstrip() + PRODUCT_CELLS_DECODED_SQL + """
, b AS (
  SELECT epoch_us(arrival_ts) // 5000000 AS batch, product_id, sum(quantity) AS q, sum(amount) AS a
  FROM orders GROUP BY ALL
), last AS (
  SELECT product_id, arg_max(q, batch) AS q, arg_max(a, batch) AS a FROM b GROUP BY product_id
)
SELECT product_id, CAST(q AS BIGINT) AS quantity, CAST(a AS BIGINT) AS amount FROM last
UNION ALL
SELECT product_id, quantity, amount FROM cells WHERE product_id NOT IN (SELECT product_id FROM last)
"""

ORDER_ACCUMULATED_STORE_SQL = ORDER_LINES_PARSED_SQL.rstrip() + PRODUCT_CELLS_DECODED_SQL + """
SELECT product_id, CAST(sum(q) AS BIGINT) AS quantity, CAST(sum(a) AS BIGINT) AS amount FROM (
  SELECT product_id, coalesce(quantity, 0) AS q, coalesce(amount, 0) AS a FROM cells
  UNION ALL
  SELECT product_id, quantity, amount FROM orders
) GROUP BY product_id
"""

PRODUCT_SALES_CLASSES_SQL = ORDER_LINES_PARSED_SQL + """
, t AS (
  SELECT product_id, CAST(sum(amount) AS BIGINT) AS amount FROM orders GROUP BY product_id HAVING sum(amount) > 0
), c AS (
  SELECT row_number() OVER w AS position, product_id, amount, sum(amount) OVER w AS upto, sum(amount) OVER () AS whole
  FROM t WINDOW w AS (ORDER BY amount DESC, product_id ROWS UNBOUNDED PRECEDING)
)
SELECT position, product_id, amount, CAST(upto AS BIGINT) AS cumulative_amount,
       CASE WHEN (upto - amount) * 100 < whole * 80 THEN 'A' WHEN (upto - amount) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS sales_class
FROM c
"""
