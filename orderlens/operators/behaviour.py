"""Customer behaviour: top spenders, concentration, identity review, purchase
rhythm, retention by first discount, segment mixes, segments over time,
category affinity and the headline findings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import money, pct, ratio2
from orderlens.functions.sqltext import money as sql_money
from orderlens.functions.sqltext import pct as sql_pct
from orderlens.functions.sqltext import r2, with_clean
from orderlens.operators.customers import FEATURES_CTE
from orderlens.operators.ranking import global_rank
from orderlens.operators.reports import discount_by_level, payment_mode_analysis
from orderlens.operators.segments import SEGMENTS_CTE, customer_segment_summary, customer_segments

# Shares of customers reported by the concentration (Pareto) table, in percent.
PARETO_SHARES = [1, 5, 10, 20, 50]


def top_customers_by_spending(features: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the highest spending, ties by customer key.

    ``orderBy().limit(k)`` plans as a per-task top-k merged once, so only k
    rows per task move.
    """
    top = features.orderBy(F.desc("total_spending"), F.asc("customer_key")).limit(k)
    w = Window.orderBy(F.desc("total_spending"), F.asc("customer_key"))
    return top.select(
        F.row_number().over(w).cast("int").alias("spending_rank"),
        "customer_key",
        "customer_name",
        "total_spending",
        "total_profit",
        "total_orders",
    )


def customer_revenue_pareto(features: DataFrame, ranges: int | None = None) -> DataFrame:
    """Share of net revenue from the top 1, 5, 10, 20 and 50 percent of customers."""
    ranked = global_rank(
        features.select("customer_key", "total_spending"),
        [F.desc("total_spending"), F.asc("customer_key")],
        ranges,
    )
    aggs = [F.sum("total_spending").alias("_all")]
    for p in PARETO_SHARES:
        top_n = F.ceil(F.col("_n") * p / 100)
        aggs += [
            F.max(top_n).alias(f"_k{p}"),
            F.sum(F.when(F.col("_rank") <= top_n, F.col("total_spending"))).alias(f"_s{p}"),
        ]
    totals = ranked.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(p).alias("top_pct"),
                    F.col(f"_k{p}").cast("bigint").alias("customers"),
                    money(F.col(f"_s{p}")).alias("their_spending"),
                    pct(F.col(f"_s{p}"), "_all").alias("revenue_share_pct"),
                )
                for p in PARETO_SHARES
            ]
        )
    ).alias("_r")
    return totals.select(rows).select("_r.*")


def customer_name_variants(clean: DataFrame) -> DataFrame:
    """Customer keys spelled more than one way (they can differ only in case)."""
    return (
        clean.groupBy("customer_key")
        .agg(F.array_sort(F.collect_set("customer_name")).alias("spellings"), F.count(F.lit(1)).alias("total_orders"))
        .filter(F.size("spellings") >= 2)
        .select(
            "customer_key",
            F.element_at("spellings", 1).alias("customer_name"),
            F.size("spellings").cast("bigint").alias("spelling_count"),
            "spellings",
            "total_orders",
        )
    )


def interpurchase_gap_stats(clean: DataFrame) -> DataFrame:
    """Per repeat customer, mean, shortest and longest days between purchase dates.

    Purchase dates are made distinct per customer before the window, so a
    customer's window holds at most one row per calendar day.
    """
    days = clean.select("customer_key", "order_date").distinct()
    w = Window.partitionBy("customer_key").orderBy("order_date")
    gaps = days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return (
        gaps.groupBy("customer_key")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.sum("_gap").alias("_gap_sum"),
            F.count("_gap").alias("_gaps"),
            F.min("_gap").cast("int").alias("min_gap_days"),
            F.max("_gap").cast("int").alias("max_gap_days"),
        )
        .filter(F.col("purchase_days") >= 2)
        .select(
            "customer_key",
            "purchase_days",
            ratio2("_gap_sum", "_gaps").alias("mean_gap_days"),
            "min_gap_days",
            "max_gap_days",
        )
    )


def first_order_discount_retention(clean: DataFrame) -> DataFrame:
    """Repeat rate and later revenue by the discount level of each customer's first order."""
    w = Window.partitionBy("customer_key").orderBy("order_date", "order_id")
    first = (
        clean.select("customer_key", "order_date", "order_id", "discount_pct", "net_sales")
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select("customer_key", F.col("discount_pct").alias("first_discount_pct"), F.col("net_sales").alias("_first_net"))
    )
    totals = clean.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_orders"), F.sum("net_sales").alias("_net"))
    return (
        first.join(totals, "customer_key")
        .groupBy("first_discount_pct")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("_orders") > 1).alias("repeat_customers"),
            F.sum(F.col("_net") - F.col("_first_net")).alias("_later"),
        )
        .select(
            "first_discount_pct",
            "customers",
            "repeat_customers",
            pct("repeat_customers", "customers").alias("repeat_rate_pct"),
            money("_later").alias("later_net_revenue"),
        )
    )


def _labelled_groups(clean: DataFrame, segments: DataFrame, dimension: str) -> DataFrame:
    """Orders combined per (customer, dimension value), then given the customer's segment.

    Combining first makes even a very large account a few rows before the
    join to its segment.
    """
    per_customer = clean.groupBy("customer_key", dimension).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("net_sales").alias("_net"), F.sum("profit").alias("_profit")
    )
    return per_customer.join(segments.select("customer_key", "customer_segment"), "customer_key")


def payment_mode_by_segment(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Payment method mix inside each customer segment."""
    cells = (
        _labelled_groups(clean, segments, "payment_mode")
        .groupBy("customer_segment", "payment_mode")
        .agg(F.sum("_orders").alias("total_orders"), F.sum("_net").alias("_net"))
    )
    segment = Window.partitionBy("customer_segment")
    return cells.select(
        "customer_segment",
        "payment_mode",
        "total_orders",
        money("_net").alias("net_revenue_after_discount"),
        pct("total_orders", F.sum("total_orders").over(segment)).alias("order_share_pct"),
    )


def region_segment_mix(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Customers and revenue per region and customer segment."""
    return (
        _labelled_groups(clean, segments, "region")
        .groupBy("region", "customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("_orders").alias("total_orders"),
            F.sum("_net").alias("_net"),
            F.sum("_profit").alias("_profit"),
        )
        .select(
            "region",
            "customer_segment",
            "customers",
            "total_orders",
            money("_net").alias("net_revenue_after_discount"),
            money("_profit").alias("total_profit"),
            pct("_profit", "_net").alias("profit_margin_pct"),
        )
    )


AS_OF_COLUMNS = [
    "as_of_date",
    "customer_key",
    "customer_name",
    "total_orders",
    "total_spending",
    "profit_margin_pct",
    "recency_days",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "rfm_segment",
    "discount_behavior_segment",
    "profitability_segment",
    "customer_segment",
]


def customer_segments_as_of(clean: DataFrame, as_of_date: dt.date, ranges: int | None = None) -> DataFrame:
    """Segments as they stood on ``as_of_date``, from orders placed up to that day.

    Recency counts to the day after ``as_of_date``.  The date filter on the
    clean table happens after deduplication, so a later copy of an order can
    never change which copy counts.
    """
    upto = clean.filter(F.col("order_date") <= F.lit(as_of_date))
    segs = customer_segments(upto, as_of_date + dt.timedelta(days=1), ranges)
    return segs.withColumn("as_of_date", F.lit(as_of_date).cast("date")).select(*AS_OF_COLUMNS)


def segment_migration(clean: DataFrame, from_date: dt.date, to_date: dt.date, ranges: int | None = None) -> DataFrame:
    """How customers moved between final segments from one date to another."""
    before = customer_segments_as_of(clean, from_date, ranges).select(
        "customer_key", F.col("customer_segment").alias("from_segment"), F.col("total_spending").alias("_from_spend")
    )
    after = customer_segments_as_of(clean, to_date, ranges).select(
        "customer_key", F.col("customer_segment").alias("to_segment"), F.col("total_spending").alias("_to_spend")
    )
    return (
        after.join(before, "customer_key", "left")
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            money(F.sum(F.col("_to_spend") - F.coalesce(F.col("_from_spend"), F.lit(0)))).alias("spending_change"),
        )
    )


def category_pair_affinity(clean: DataFrame) -> DataFrame:
    """Customers buying both of two categories, and the lift of the pair.

    Customers are grouped by their exact set of categories first; pairs are
    expanded once per distinct set and weighted by its customer count, so the
    work grows with the number of distinct baskets, not with customers, and no
    customer is paired with another.
    """
    bought = clean.filter(F.col("category").isNotNull()).select("customer_key", "category").distinct()
    baskets = bought.groupBy("customer_key").agg(F.array_sort(F.collect_list("category")).alias("cats"))
    kinds = baskets.groupBy("cats").agg(F.count(F.lit(1)).alias("_w"))
    pairs = kinds.select(
        "_w",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("cats")),
                    lambda i: F.transform(
                        F.slice("cats", i + 1, F.size("cats")), lambda b: F.struct(F.element_at("cats", i).alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("_pair"),
    )
    both = pairs.groupBy(F.col("_pair.a").alias("category_a"), F.col("_pair.b").alias("category_b")).agg(
        F.sum("_w").alias("customers_both")
    )
    per_category = bought.groupBy("category").agg(F.count(F.lit(1)).alias("_c"))
    everyone = bought.agg(F.count_distinct("customer_key").alias("_n"))
    a = per_category.select(F.col("category").alias("category_a"), F.col("_c").alias("customers_a"))
    b = per_category.select(F.col("category").alias("category_b"), F.col("_c").alias("customers_b"))
    return (
        both.join(a, "category_a")
        .join(b, "category_b")
        .crossJoin(F.broadcast(everyone))
        .select(
            "category_a",
            "category_b",
            F.col("customers_both").cast("bigint"),
            "customers_a",
            "customers_b",
            ratio2(F.col("customers_both") * F.col("_n"), F.col("customers_a") * F.col("customers_b")).alias("lift"),
        )
    )


def headline_findings(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Best-margin discount level, top segment by spending, top payment method by revenue."""

    def top(df: DataFrame, finding: str, label, value: str) -> DataFrame:
        picked = df.filter(F.col(value).isNotNull()).select(label.alias("label"), F.col(value).alias("value"))
        return (
            picked.orderBy(F.desc("value"), F.asc_nulls_last("label"))
            .limit(1)
            .select(F.lit(finding).alias("finding"), "label", money("value").alias("value"))
        )

    return (
        top(discount_by_level(clean), "best_margin_discount", F.col("discount_pct").cast("string"), "profit_margin_pct")
        .unionByName(
            top(customer_segment_summary(segments), "top_segment_by_spending", F.col("customer_segment"), "total_spending")
        )
        .unionByName(
            top(payment_mode_analysis(clean), "top_payment_by_revenue", F.col("payment_mode"), "net_revenue_after_discount")
        )
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over ``order_records``.

TOP_CUSTOMERS_BY_SPENDING_SQL = with_clean(
    f"""
SELECT CAST(row_number() OVER (ORDER BY total_spending DESC, customer_key) AS INTEGER) AS spending_rank,
  customer_key, customer_name, total_spending, total_profit, total_orders
FROM ({FEATURES_CTE}) f ORDER BY total_spending DESC, customer_key LIMIT 100"""
)

CUSTOMER_REVENUE_PARETO_SQL = with_clean(
    f"""
, f AS (SELECT total_spending, row_number() OVER (ORDER BY total_spending DESC, customer_key) AS rk,
               count(*) OVER () AS n FROM ({FEATURES_CTE}) x),
p AS (SELECT unnest([{', '.join(str(p) for p in PARETO_SHARES)}]) AS top_pct)
SELECT CAST(p.top_pct AS INTEGER) AS top_pct, CAST(ceil(max(f.n) * p.top_pct / 100) AS BIGINT) AS customers,
  CAST(sum(f.total_spending) FILTER (WHERE f.rk <= ceil(f.n * p.top_pct / 100)) AS DECIMAL(38,2)) AS their_spending,
  {sql_pct('sum(f.total_spending) FILTER (WHERE f.rk <= ceil(f.n * p.top_pct / 100))', 'sum(f.total_spending)')} AS revenue_share_pct
FROM p, f GROUP BY p.top_pct"""
)

CUSTOMER_NAME_VARIANTS_SQL = with_clean(
    """
SELECT customer_key, min(customer_name) AS customer_name, count(DISTINCT customer_name) AS spelling_count,
  list_sort(list(DISTINCT customer_name)) AS spellings, count(*) AS total_orders
FROM clean GROUP BY customer_key HAVING count(DISTINCT customer_name) >= 2"""
)

INTERPURCHASE_GAP_STATS_SQL = with_clean(
    f"""
SELECT customer_key, count(*) AS purchase_days, {r2('sum(gap)', 'count(gap)')} AS mean_gap_days,
  CAST(min(gap) AS INTEGER) AS min_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT customer_key, order_date,
        date_diff('day', lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date), order_date) AS gap
      FROM (SELECT DISTINCT customer_key, order_date FROM clean) d) g
GROUP BY customer_key HAVING count(*) >= 2"""
)

FIRST_ORDER_DISCOUNT_RETENTION_SQL = with_clean(
    f"""
, firsts AS (SELECT customer_key, discount_pct, net_sales FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY order_date, order_id) AS rn FROM clean) x WHERE rn = 1),
totals AS (SELECT customer_key, count(*) AS orders, sum(net_sales) AS net FROM clean GROUP BY 1)
SELECT f.discount_pct AS first_discount_pct, count(*) AS customers, count(*) FILTER (WHERE t.orders > 1) AS repeat_customers,
  {sql_pct('count(*) FILTER (WHERE t.orders > 1)', 'count(*)')} AS repeat_rate_pct,
  CAST(sum(t.net - f.net_sales) AS DECIMAL(38,2)) AS later_net_revenue
FROM firsts f JOIN totals t USING (customer_key) GROUP BY f.discount_pct"""
)

PAYMENT_MODE_BY_SEGMENT_SQL = with_clean(
    f"""
SELECT s.customer_segment, c.payment_mode, count(*) AS total_orders,
  {sql_money('sum(c.net_sales)')} AS net_revenue_after_discount,
  {sql_pct('count(*)', 'sum(count(*)) OVER (PARTITION BY s.customer_segment)')} AS order_share_pct
FROM clean c JOIN ({SEGMENTS_CTE}) s USING (customer_key) GROUP BY s.customer_segment, c.payment_mode"""
)

REGION_SEGMENT_MIX_SQL = with_clean(
    f"""
SELECT c.region, s.customer_segment, count(DISTINCT c.customer_key) AS customers, count(*) AS total_orders,
  {sql_money('sum(c.net_sales)')} AS net_revenue_after_discount, {sql_money('sum(c.profit)')} AS total_profit,
  {sql_pct('sum(c.profit)', 'sum(c.net_sales)')} AS profit_margin_pct
FROM clean c JOIN ({SEGMENTS_CTE}) s USING (customer_key) GROUP BY c.region, s.customer_segment"""
)

CATEGORY_PAIR_AFFINITY_SQL = with_clean(
    f"""
, b AS (SELECT DISTINCT customer_key, category FROM clean WHERE category IS NOT NULL),
c AS (SELECT category, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT count(DISTINCT customer_key) AS n FROM b)
SELECT x.category AS category_a, y.category AS category_b, count(*) AS customers_both,
  max(ca.n) AS customers_a, max(cb.n) AS customers_b,
  {r2('count(*) * max(t.n)', 'max(ca.n) * max(cb.n)')} AS lift
FROM b x JOIN b y ON x.customer_key = y.customer_key AND x.category < y.category
JOIN c ca ON ca.category = x.category JOIN c cb ON cb.category = y.category CROSS JOIN t
GROUP BY x.category, y.category"""
)
