"""Live reports over the ingested order log.

Report totals are sums of the signed deltas, so a replaced order moves its
amounts and never counts twice, and a late message, however late, still
lands in its day.  The late-arrival and health reports are windowed
aggregations over publication time that run unchanged on a streaming or a
batch frame of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import utc_date, utc_day_start
from orderlens.functions.numeric import money, pct, ratio2
from orderlens.operators.reports import LEVEL_MEASURES
from orderlens.sources.order_messages import parse_order_messages

# Messages published more than this many days after the start of their order date are late.
LATE_AFTER_DAYS = 2


def _signed(c: str):
    return F.col("sign") * F.col(c)


def daily_revenue(deltas: DataFrame) -> DataFrame:
    """Orders, net revenue, profit and margin per order date of the current clean orders."""
    days = deltas.groupBy("order_date").agg(
        F.sum("sign").alias("total_orders"), F.sum(_signed("net_sales")).alias("_net"), F.sum(_signed("profit")).alias("_profit")
    )
    return days.filter(F.col("total_orders") > 0).select(
        "order_date",
        F.col("total_orders").cast("bigint"),
        money("_net").alias("net_revenue_after_discount"),
        money("_profit").alias("total_profit"),
        pct("_profit", "_net").alias("profit_margin_pct"),
    )


def discount_level_totals(deltas: DataFrame) -> DataFrame:
    """The discount-level report of the current clean orders, from the deltas.

    Deltas are first netted per (level, customer); a pair with orders left
    is one distinct customer of its level.
    """
    pairs = (
        deltas.groupBy("discount_pct", "customer_key")
        .agg(
            F.sum("sign").alias("_orders"),
            F.sum(_signed("quantity")).alias("_quantity"),
            F.sum(_signed("gross_sales")).alias("_gross"),
            F.sum(_signed("discount_amount")).alias("_discount_amount"),
            F.sum(_signed("net_sales")).alias("_net"),
            F.sum(_signed("profit")).alias("_profit"),
        )
        .filter(F.col("_orders") > 0)
    )
    levels = pairs.groupBy("discount_pct").agg(
        F.sum("_orders").cast("bigint").alias("total_orders"),
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("_quantity").cast("bigint").alias("total_quantity"),
        F.sum("_gross").alias("_gross"),
        F.sum("_discount_amount").alias("_discount_amount"),
        F.sum("_net").alias("_net"),
        F.sum("_profit").alias("_profit"),
    )
    finished = {
        "total_orders": F.col("total_orders"),
        "total_customers": F.col("total_customers"),
        "total_quantity": F.col("total_quantity"),
        "gross_revenue_before_discount": money("_gross"),
        "total_discount_amount": money("_discount_amount"),
        "net_revenue_after_discount": money("_net"),
        "total_profit": money("_profit"),
        "avg_order_value": ratio2("_net", "total_orders"),
        "avg_profit_per_order": ratio2("_profit", "total_orders"),
        "profit_margin_pct": pct("_profit", "_net"),
    }
    everything = Window.partitionBy()
    return levels.select(
        "discount_pct",
        *[finished[m].alias(m) for m in LEVEL_MEASURES],
        pct("_net", F.sum("_net").over(everything)).alias("revenue_share_pct"),
        pct("_profit", F.sum("_profit").over(everything)).alias("profit_share_pct"),
    ).orderBy("discount_pct")


def customer_running_totals(deltas: DataFrame) -> DataFrame:
    """Per customer: orders, spending, profit, first and last order date of the current orders.

    Deltas are netted per (customer, day) first, so first and last dates come
    from days that still hold an order.
    """
    days = (
        deltas.groupBy("customer_key", "order_date")
        .agg(F.sum("sign").alias("_n"), F.sum(_signed("net_sales")).alias("_net"), F.sum(_signed("profit")).alias("_profit"))
        .filter(F.col("_n") > 0)
    )
    return days.groupBy("customer_key").agg(
        F.sum("_n").cast("bigint").alias("total_orders"),
        money(F.sum("_net")).alias("total_spending"),
        money(F.sum("_profit")).alias("total_profit"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def late_messages(messages: DataFrame) -> DataFrame:
    """Per UTC day of publication: parsed messages with an order date, how many were late, the longest delay.

    Works on a streaming frame (a stateful windowed aggregation kept in the
    query's checkpoint) as well as on a batch frame.
    """
    parsed = parse_order_messages(messages).filter(F.col("reason").isNull() & F.col("order_date").isNotNull())
    late = F.col("published_at") > utc_day_start("order_date") + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")
    delay = F.datediff(utc_date("published_at"), F.col("order_date"))
    return (
        parsed.groupBy(F.window("published_at", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(late).alias("late_messages"), F.max(delay).alias("max_delay_days"))
        .select(F.col("w.start").alias("window_start"), "messages", "late_messages", F.col("max_delay_days").cast("int"))
    )


def ingest_monitor(messages: DataFrame) -> DataFrame:
    """Hourly health of the log: messages, parse failures, redelivered copies, keyless messages.

    ``messages`` carries a ``reason`` column (NULL when the message parsed).
    A copy is repeated when its payload was published earlier, in
    (published_at, partition, offset) order; each payload's first copy is
    found by an aggregation (combined on the map side, however many copies
    a payload has), and the repeats of an hour are its messages minus the
    first copies that fall in it.
    """
    hour = F.window("published_at", "1 hour").start
    per_hour = messages.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("message_key").isNull()).alias("keyless"),
    )
    firsts = (
        messages.groupBy(F.sha2("payload", 256).alias("_h"))
        .agg(F.min(F.struct("published_at", "stream_partition", "stream_offset")).alias("_first"))
        .groupBy(F.window("_first.published_at", "1 hour").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    return per_hour.join(firsts, "window_start", "left").select(
        "window_start",
        "messages",
        "rejected",
        (F.col("messages") - F.coalesce("_firsts", F.lit(0))).cast("bigint").alias("repeated"),
        "keyless",
    )
