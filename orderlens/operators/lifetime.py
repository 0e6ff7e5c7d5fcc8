"""Customer lifetime value: orders, revenue and profit expected over the next year.

Each estimate mixes what a customer did with what customers do on average.
The weight of the customer's own record is learned from all customers, so one
large first order does not promise a large year, and a long record counts
nearly in full.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR_DAYS = 365


def _records(clean: DataFrame, history_start: dt.date, as_of_dates: list[dt.date]) -> DataFrame:
    """One row per date and customer with an order by then: counts, sums and sums of squares.

    ``_before`` and ``_after`` count the orders on both sides of an inner date,
    a year (or half of a history shorter than two years) before ``as_of_date``.
    """
    dates = F.array(*[F.lit(d) for d in as_of_dates])
    dated = clean.select(
        "customer_key",
        "order_date",
        F.col("net_sales").cast("double").alias("_net"),
        F.col("profit").cast("double").alias("_profit"),
        F.explode(F.filter(dates, lambda d: d >= F.col("order_date"))).alias("as_of_date"),
    )
    age = F.datediff("as_of_date", "order_date")
    in_history = F.col("order_date") >= F.lit(history_start)
    return (
        dated.withColumn("_span", F.greatest(F.datediff("as_of_date", F.lit(history_start)) + 1, F.lit(1)))
        .withColumn("_inner", F.least(F.floor(F.col("_span") / 2), F.lit(YEAR_DAYS)))
        .groupBy("as_of_date", "_span", "_inner", "customer_key")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(in_history & (age >= F.col("_inner"))).alias("_before"),
            F.count_if(in_history & (age < F.col("_inner"))).alias("_after"),
            F.sum("_net").alias("_net"),
            F.sum(F.col("_net") * F.col("_net")).alias("_net_sq"),
            F.sum("_profit").alias("_profit"),
            F.sum(F.col("_profit") * F.col("_profit")).alias("_profit_sq"),
        )
    )


def _own_weight(total: str, squares: str) -> list[Column]:
    """Mean per order over all customers, and the number of orders at which a customer's own mean counts half.

    That number is the variance within customers over the variance between
    them, both estimated from sums over customers; NULL if customers do not differ.
    """
    n, s = F.col("_n"), F.col(total)
    explained = F.sum(s * s / n)
    within = F.greatest(F.try_divide(F.sum(squares) - explained, F.sum(n - 1)), F.lit(0.0))
    spread = explained - F.sum(s) * F.sum(s) / F.sum(n) - (F.count(F.lit(1)) - 1) * within
    between = F.try_divide(spread, F.sum(n) - F.sum(n * n) / F.sum(n))
    return [(F.sum(s) / F.sum(n)).alias(f"{total}_mean"), F.when(between > 0, within / between).alias(f"{total}_half")]


def _per_order(total: str) -> Column:
    """A customer's expected value per order: own mean and overall mean, weighted by the number of orders."""
    half = F.col(f"{total}_half")
    mixed = (F.col(total) + half * F.col(f"{total}_mean")) / (F.col("_n") + half)
    return F.coalesce(mixed, F.col(f"{total}_mean"))


def customer_lifetime_value(clean: DataFrame, history_start: dt.date, as_of_dates: list[dt.date]) -> DataFrame:
    """Expected orders, net revenue and profit of each customer in the year after each date.

    Only orders up to a date count for it.  The purchase rate is
    ``(r + orders) / (a + days)``, the mean of a customer's rate when rates
    differ between customers by a gamma distribution.  ``r`` and ``a`` come from
    the history itself: a line through orders before and after an inner date,
    weighted by one over the orders before, so that the expected orders of all
    customers add up to those that came.  Where no line can be drawn, a
    customer's own rate goes on.  Orders before ``history_start`` (stray dates)
    count for value, not for the rate.
    """
    records = _records(clean, history_start, as_of_dates).checkpoint(eager=True)

    x, y = F.col("_before").cast("double"), F.col("_after").cast("double")
    known = F.col("_before") > 0
    sums = records.groupBy("as_of_date").agg(
        F.count_if(known).cast("double").alias("_c"),
        F.sum(F.when(known, x)).alias("_x"),
        F.sum(F.when(known, y)).alias("_y"),
        F.sum(F.when(known, 1 / x)).alias("_w"),
        F.sum(F.when(known, y / x)).alias("_wy"),
        *_own_weight("_net", "_net_sq"),
        *_own_weight("_profit", "_profit_sq"),
    )
    together = records.join(F.broadcast(sums), "as_of_date")

    days_before = F.col("_span") - F.col("_inner")
    steepest = F.col("_inner") / days_before
    slope = F.try_divide(F.col("_w") * F.col("_y") - F.col("_c") * F.col("_wy"), F.col("_w") * F.col("_x") - F.col("_c") * F.col("_c"))
    slope = F.least(F.greatest(F.coalesce(slope, F.lit(0.0)), F.lit(0.0)), steepest)
    base = F.greatest((F.col("_y") - F.col("_slope") * F.col("_x")) / F.col("_c"), F.lit(0.0))
    seen = F.col("_before") + F.col("_after")
    learned = (F.col("_base") + F.col("_slope") * seen) / (F.col("_inner") + F.col("_slope") * F.col("_inner"))
    own = seen / F.col("_span")
    orders = YEAR_DAYS * F.when(F.col("_y") > 0, learned).otherwise(own)
    return (
        together.withColumn("_slope", slope)
        .withColumn("_base", base)
        .withColumn("expected_orders", orders)
        .select(
            "as_of_date",
            "customer_key",
            "expected_orders",
            (F.col("expected_orders") * F.greatest(_per_order("_net"), F.lit(0.0))).alias("expected_net_revenue"),
            (F.col("expected_orders") * _per_order("_profit")).alias("expected_profit"),
        )
    )
