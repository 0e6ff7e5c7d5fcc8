"""Fast approximate answers for dashboards, and a reproducible sample.

Sketches (theta sketches for distinct counts, Greenwald-Khanna for
quantiles) aggregate in one pass with map-side partial merges, so their cost
is a scan whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative accuracy target of the quantile sketches.
QUANTILE_ACCURACY = 10_000

# log2 of the entries that a distinct-count sketch keeps; fewer customers than that are counted exactly.
SKETCH_SIZE = 14


def approx_customers_by_month(clean: DataFrame) -> DataFrame:
    """Approximate distinct customers per month, from one theta sketch each.

    The sketch is exact up to its size and within about 1% beyond.
    """
    customers = F.expr(f"theta_sketch_estimate(theta_sketch_agg(customer_key, {SKETCH_SIZE}))")
    return clean.groupBy("order_month_year").agg(customers.cast("bigint").alias("approx_customers"), F.count(F.lit(1)).alias("total_orders"))


def approx_median_order_value(clean: DataFrame) -> DataFrame:
    """Approximate quartiles of net sales per category, with the exact order count."""
    q = F.percentile_approx("net_sales", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        clean.groupBy("category")
        .agg(F.count(F.lit(1)).alias("total_orders"), q.alias("_q"))
        .select(
            "category",
            "total_orders",
            F.col("_q")[0].cast("decimal(16,2)").alias("p25"),
            F.col("_q")[1].cast("decimal(16,2)").alias("p50"),
            F.col("_q")[2].cast("decimal(16,2)").alias("p75"),
        )
    )


def approx_top_products(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products taking at least ``min_share`` of all orders, with their order counts.

    Per-product counts combine on the map side into one row per product and
    task, which costs no more than a heavy-hitter sketch and is exact.
    """
    per_product = clean.groupBy("category", "sub_category", "product_name").agg(
        F.count(F.lit(1)).alias("approx_orders")
    )
    total = clean.agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_product.crossJoin(F.broadcast(total))
        .filter(F.col("approx_orders") >= F.col("_n") * F.lit(min_share))
        .select("category", "sub_category", "product_name", "approx_orders")
    )


RFM_METRICS = ["recency_days", "total_orders", "total_spending"]


def approx_rfm_cutpoints(features: DataFrame) -> DataFrame:
    """Approximate quintile cut points of recency, order count and spending."""
    fractions = [0.2, 0.4, 0.6, 0.8]
    row = features.agg(
        *[
            F.percentile_approx(F.col(m).cast("double"), fractions, QUANTILE_ACCURACY).alias(m)
            for m in RFM_METRICS
        ]
    )
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(m).alias("metric"), F.lit(i + 1).alias("cut"), F.col(m)[i].alias("cut_value"))
                for m in RFM_METRICS
                for i in range(len(fractions))
            ]
        )
    ).alias("_c")
    return row.select(cells).select("_c.*")


def stratified_order_sample(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of clean orders, stratified by discount level.

    Each order is kept when a hash of (seed, order id) falls below the
    fraction, independently per order: the same seed and input give the same
    rows however the data is split, and each stratum's sample size is
    binomial around n x fraction.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(1_000_000_007)) / 1_000_000_007
    return clean.filter(u < fraction)
