"""Order lines: parsing, rejects and per-product totals.

An order line is ``<orderId> <productId> <quantity> <amount>`` split at runs
of ASCII blanks. The first token is ignored; quantity and amount are summed
independently (never multiplied) into 64-bit totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.text import BLANK_CLASS, integer_or_null, split_words
from rillflow.operators.records import emit_once
from rillflow.operators.batches import floor_time, with_earlier
from rillflow.session import checkpoint_root


def parse_orders(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``order_id, product_id, quantity, amount, reject_reason``.

    ``arity``: not exactly four tokens; ``number``: quantity or amount is not
    ``[+-]?[0-9]+`` within the 32-bit signed range.
    """
    staged = lines.withColumn("_tokens", split_words(value_col))
    qty = integer_or_null(F.get(F.col("_tokens"), 2), "int")
    amt = integer_or_null(F.get(F.col("_tokens"), 3), "int")
    staged = staged.withColumn("_q", qty).withColumn("_a", amt)
    reason = (
        F.when(F.size("_tokens") != 4, F.lit("arity"))
        .when(F.col("_q").isNull() | F.col("_a").isNull(), F.lit("number"))
    )
    staged = staged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    parsed = F.struct(
        F.when(ok, F.get(F.col("_tokens"), 0)).alias("order_id"),
        F.when(ok, F.get(F.col("_tokens"), 1)).alias("product_id"),
        F.when(ok, F.col("_q")).alias("quantity"),
        F.when(ok, F.col("_a")).alias("amount"),
        F.col("reject_reason"),
    )
    return emit_once(staged, lines.columns, parsed)


def valid_orders(lines: DataFrame) -> DataFrame:
    """Parsed order lines that pass every rule."""
    return parse_orders(lines).where(F.col("reject_reason").isNull())


def rejected_orders(lines: DataFrame) -> DataFrame:
    """Raw lines that cannot be read, with the reason: the quarantine table."""
    return parse_orders(lines).where(F.col("reject_reason").isNotNull()).select(
        *lines.columns, "reject_reason"
    )


def order_totals(orders: DataFrame, by: list[str | Column]) -> DataFrame:
    """Sum quantity and amount per `by` + product_id as BIGINT."""
    return orders.groupBy(*by, "product_id").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").cast("bigint").alias("amount"),
    )


def batch_order_totals(orders: DataFrame, interval: str = "3 seconds") -> DataFrame:
    """Per arrival batch and product; groups by the window struct so a stream
    can close batches with a watermark."""
    t = order_totals(orders, [F.window("arrival_ts", interval).alias("batch")])
    return t.select(F.col("batch.end").alias("batch_end"), "product_id", "quantity", "amount")


def running_totals_history(batch_totals: DataFrame) -> DataFrame:
    """After each batch, the running totals of the products that batch changed.

    Input is one row per (batch_end, product). An hour of a product's batches
    is added up apart, so that its whole history passes through no single task.
    """
    rows = batch_totals.withColumn("_at", F.unix_seconds("batch_end"))
    rows = with_earlier(rows, "product_id", "_at", 3600, _quantity=(F.sum, "quantity"), _amount=(F.sum, "amount"))
    upto = lambda name: (F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name)
    return rows.select("batch_end", "product_id", upto("quantity"), upto("amount"))


def quality_per_minute(parsed: DataFrame) -> DataFrame:
    """Per arrival minute: lines, valid ones and rejects per reason."""
    reason = F.col("reject_reason")
    return parsed.groupBy(floor_time("arrival_ts", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("valid"),
        F.count_if(reason == "arity").alias("arity"),
        F.count_if(reason == "number").alias("number"),
    )


def resent_lines(lines: DataFrame) -> DataFrame:
    """Values occurring in two or more lines; blank-only values are ignored."""
    return (
        lines.where(F.col("value").rlike("[^" + BLANK_CLASS[1:-1] + "]"))
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("copies") >= 2)
    )


def top_products(totals: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the largest amount, ties by product_id; the limit
    is planned as a per-partition top-n before a single small merge."""
    top = totals.orderBy(F.col("amount").desc(), F.col("product_id").asc()).limit(n)
    w = Window.orderBy(F.col("amount").desc(), F.col("product_id").asc())
    return top.select(
        F.row_number().over(w).alias("rank"), "product_id", "quantity", "amount"
    )


def sales_classes(totals: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Products with a positive amount in descending order, with their position,
    the amount up to and including them, and their class: ``A`` if those before
    hold less than `a_percent` of the whole amount, ``B`` if less than
    `b_percent`, else ``C``.

    Products are sorted into ranges; only one row for each range, with its size
    and amount, passes through a single task.
    """
    checkpoint_root(totals.sparkSession)
    order = [F.col("amount").desc(), F.col("product_id").asc()]
    # The checkpoint keeps the ranges as they are while they are read twice.
    ranged = totals.where("amount > 0").select("product_id", "amount").repartitionByRange(*order)
    ranged = ranged.withColumn("range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("range").agg(F.count("*").alias("n"), F.sum("amount").alias("sum"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "range",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("sum_before"),
        F.sum("sum").over(Window.partitionBy()).cast("decimal(30,0)").alias("whole"),
    )
    inside = Window.partitionBy("range").orderBy(*order)
    placed = ranged.select(
        "*", F.row_number().over(inside).alias("place"), F.sum("amount").over(inside).alias("upto")
    ).join(F.broadcast(sizes), "range")
    cumulative = F.col("sum_before") + F.col("upto")
    before = (cumulative - F.col("amount")).cast("decimal(30,0)") * 100
    return placed.select(
        (F.col("n_before") + F.col("place")).alias("position"),
        "product_id",
        "amount",
        cumulative.alias("cumulative_amount"),
        F.when(before < F.col("whole") * a_percent, "A").when(before < F.col("whole") * b_percent, "B").otherwise("C").alias("sales_class"),
    )


def amount_quantiles(orders: DataFrame, min_lines: int = 100, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the line amount per product
    with at least `min_lines` valid lines (rank error about 1/accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        orders.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .where(F.col("lines") >= min_lines)
        .select(
            "product_id",
            "lines",
            F.col("_q")[0].cast("int").alias("p50_amount"),
            F.col("_q")[1].cast("int").alias("p90_amount"),
        )
    )


#: What makes two lines the same order.
ORDER_KEY = ["order_id", "product_id", "quantity", "amount"]


def intake_balance(parsed: DataFrame, interval: str = "3 seconds") -> DataFrame:
    """Per arrival batch of parsed lines: all lines, and how many of them are orders,
    re-sent copies of an order and rejects, with the orders' quantity and amount.

    Of equal lines the first by (arrival_ts, seq) is the order. Lines are counted by batch
    before they meet, so neither a line sent over and over nor a full batch is one task's load.
    """
    batch = lambda time: F.window(time, interval).end.alias("batch_end")
    lines = parsed.groupBy(batch("arrival_ts")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reject_reason").isNotNull()).alias("rejected")
    )
    first = parsed.where("reject_reason is null").groupBy(*ORDER_KEY).agg(F.min(F.struct("arrival_ts", "seq")).alias("first"))
    orders = first.select("quantity", "amount", F.col("first.arrival_ts").alias("arrival_ts")).groupBy(batch("arrival_ts")).agg(
        F.count(F.lit(1)).alias("orders"), *(F.sum(m).cast("bigint").alias(m) for m in ("quantity", "amount"))
    )
    found = lines.join(orders, "batch_end", "left").fillna(0, ["orders", "quantity", "amount"])
    resent = F.col("lines") - F.col("orders") - F.col("rejected")
    return found.select("batch_end", "lines", "orders", resent.alias("resent"), "rejected", "quantity", "amount")
