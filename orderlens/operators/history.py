"""Where the order history begins and ends.

Order tables hold stray dates far in the past or future.  The history is the
longest run of consecutive calendar months with orders, so a single wrong date
never moves the day that forecasts and models count from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.trends import month_index


def history_span(clean: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and latest order date in the longest run of consecutive months with orders.

    The later run wins a tie.  None when there are no orders.  The window runs
    over one row per calendar month, and one row reaches the driver.
    """
    months = clean.groupBy(month_index(F.col("order_month_year")).alias("_m")).agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last")
    )
    numbered = months.withColumn("_run", F.col("_m") - F.row_number().over(Window.orderBy("_m")))
    runs = numbered.groupBy("_run").agg(
        F.count(F.lit(1)).alias("_months"), F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )
    span = runs.agg(F.max_by(F.struct("_first", "_last"), F.struct("_months", "_last")).alias("_span")).first()._span
    return (span._first, span._last) if span else None
