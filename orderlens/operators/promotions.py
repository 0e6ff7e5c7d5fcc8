"""Planning promotions: what a discount buys in volume, and whether aiming discounts at segments pays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import ratio2
from orderlens.functions.sqltext import r2, with_clean
from orderlens.operators.discounts import PRODUCT_KEY, PROMOTION_LEVELS, segment_discount_policy
from orderlens.operators.trends import month_index


def discount_elasticity_by_category(clean: DataFrame) -> DataFrame:
    """Orders a product gains per month for each point that its discount level rises, per category.

    A panel regression on the steps of each product between neighbouring
    months.  What all products of a category share in a pair of months (season,
    campaigns) is removed by centring within that pair.  Sums over a pair are
    kept in whole hundredths of a point and whole orders, so centring is exact
    and needs no second pass over the steps; a category whose levels all moved
    alike has no slope (NULL).
    """
    monthly = clean.groupBy(*PRODUCT_KEY, month_index(F.col("order_month_year")).alias("_m")).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("discount_pct").alias("_discount")
    )
    levels = monthly.select(
        *PRODUCT_KEY, "_m", "_orders", (ratio2("_discount", "_orders") * 100).cast("bigint").alias("_level")
    )
    product = Window.partitionBy(*PRODUCT_KEY).orderBy("_m")
    before = F.lag(F.struct("_m", "_orders", "_level")).over(product)
    steps = levels.withColumn("_before", before).filter(F.col("_m") == F.col("_before._m") + 1).select(
        *PRODUCT_KEY,
        "_m",
        F.col("_before._orders").alias("_earlier"),
        (F.col("_level") - F.col("_before._level")).cast("decimal(18,0)").alias("_dx"),
        (F.col("_orders") - F.col("_before._orders")).cast("decimal(18,0)").alias("_dy"),
    )
    pairs = steps.groupBy("category", "_m").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_earlier").alias("_earlier"),
        F.sum("_dx").alias("_x"),
        F.sum("_dy").alias("_y"),
        F.sum(F.col("_dx") * F.col("_dx")).alias("_xx"),
        F.sum(F.col("_dx") * F.col("_dy")).alias("_xy"),
    )
    centred_xy = (F.col("_n") * F.col("_xy") - F.col("_x") * F.col("_y")).cast("double") / F.col("_n")
    centred_xx = (F.col("_n") * F.col("_xx") - F.col("_x") * F.col("_x")).cast("double") / F.col("_n")
    slopes = pairs.groupBy("category").agg(
        F.sum("_n").alias("changes"),
        (F.sum("_earlier") / F.sum("_n")).alias("mean_orders"),
        (100 * F.try_divide(F.sum(centred_xy), F.sum(centred_xx))).alias("orders_per_point"),
    )
    products = steps.select(*PRODUCT_KEY).distinct().groupBy(F.col("category").alias("_category")).agg(F.count(F.lit(1)).alias("products"))
    return slopes.join(products, F.col("category").eqNullSafe(F.col("_category"))).select(
        "category",
        "changes",
        "products",
        "mean_orders",
        "orders_per_point",
        (100 * F.col("orders_per_point") / F.col("mean_orders")).alias("volume_pct_per_point"),
    )


def targeted_discount_backtest(clean: DataFrame, segments: DataFrame, cutoff: dt.date, end: dt.date) -> DataFrame:
    """What orders after ``cutoff`` earned at the discount that each policy would have given.

    ``segments`` are the customers' segments as of ``cutoff``.  The targeted
    policy gives each segment the level that earned most per order up to then;
    the flat ones give all customers the same.  A policy is judged by the
    orders in (cutoff, end] that happened to have its level.  Segments are
    weighted by all their orders in that time, so policies are compared over
    the same mix of customers.  Segments without orders at every usual level
    are left out; there are no rows when none remains.
    """
    targets = segment_discount_policy(clean.filter(F.col("order_date") <= F.lit(cutoff)), segments).select(
        "customer_segment", F.col("best_discount_pct").alias("_target")
    )
    later = clean.filter((F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.lit(end)))
    per_customer = later.filter(F.col("discount_pct").isin(PROMOTION_LEVELS)).groupBy("customer_key", "discount_pct").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("net_sales").alias("_net"), F.sum("profit").alias("_profit")
    )
    cells = per_customer.join(segments.select("customer_key", "customer_segment"), "customer_key").groupBy(
        "customer_segment", "discount_pct"
    ).agg(F.sum("_n").alias("_n"), F.sum("_net").alias("_net"), F.sum("_profit").alias("_profit"))

    by_segment = Window.partitionBy("customer_segment")
    compared = (
        cells.join(targets, "customer_segment")
        .withColumn("_weight", F.sum("_n").over(by_segment))
        .withColumn("_levels", F.count(F.lit(1)).over(by_segment))
        .filter(F.col("_levels") == len(PROMOTION_LEVELS))
    )
    flat = F.concat(F.lit("flat "), F.col("discount_pct").cast("int").cast("string"))
    policies = F.array_compact(F.array(F.lit("actual"), flat, F.when(F.col("discount_pct") == F.col("_target"), F.lit("targeted"))))
    matched = compared.withColumn("policy", F.explode(policies)).groupBy("policy", "customer_segment", "_weight").agg(
        F.sum("_n").alias("_n"), F.sum("_net").cast("double").alias("_net"), F.sum("_profit").cast("double").alias("_profit")
    )
    return matched.groupBy("policy").agg(
        F.sum("_n").alias("matching_orders"),
        (F.sum(F.col("_weight") * F.col("_net") / F.col("_n")) / F.sum("_weight")).alias("avg_order_value"),
        (F.sum(F.col("_weight") * F.col("_profit") / F.col("_n")) / F.sum("_weight")).alias("avg_profit_per_order"),
    )


# Expected-result SQL (DuckDB): the same regression, with the steps centred one by one.
DISCOUNT_ELASTICITY_BY_CATEGORY_SQL = with_clean(f"""
, monthly AS (
    SELECT category, sub_category, product_name, order_year * 12 + order_month AS m, count(*) AS orders,
           CAST({r2('sum(discount_pct)', 'count(*)')} AS DOUBLE) AS level
    FROM clean GROUP BY ALL
), steps AS (
    SELECT b.category, b.sub_category, b.product_name, b.m, a.orders AS earlier,
           b.level - a.level AS dx, b.orders - a.orders AS dy
    FROM monthly a JOIN monthly b
      ON b.m = a.m + 1 AND a.category IS NOT DISTINCT FROM b.category
     AND a.sub_category IS NOT DISTINCT FROM b.sub_category AND a.product_name IS NOT DISTINCT FROM b.product_name
), centred AS (
    SELECT *, dx - avg(dx) OVER pair AS cx, dy - avg(dy) OVER pair AS cy
    FROM steps WINDOW pair AS (PARTITION BY category, m)
), slopes AS (
    SELECT category, count(*) AS changes, count(DISTINCT (sub_category, product_name)) AS products, avg(earlier) AS mean_orders,
           CASE WHEN max(abs(cx)) > 1e-9 THEN sum(cx * cy) / sum(cx * cx) END AS orders_per_point
    FROM centred GROUP BY category
)
SELECT *, 100 * orders_per_point / mean_orders AS volume_pct_per_point FROM slopes
""")
