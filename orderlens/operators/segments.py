"""RFM scores, behaviour labels and final customer segments.

Scores are exact quintiles (tiles 1 to 5) of recency (more recent is higher),
order count and spending.  Equal values can fall into different tiles; the
order is completed by ``customer_key`` so the result is repeatable.  With
many one-time buyers, the frequency tiles of tied customers depend on that
tie order, exactly as any ``NTILE`` over the same ordering does.

Labels follow ordered rule lists: the first matching rule wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import money, pct, ratio2
from orderlens.functions.sqltext import money as _sql_money
from orderlens.functions.sqltext import pct as _sql_pct
from orderlens.functions.sqltext import r2 as _sql_r2
from orderlens.functions.sqltext import with_clean as _with_clean
from orderlens.operators.customers import FEATURE_COLUMNS, customer_features
from orderlens.operators.customers import FEATURES_CTE as _FEATURES_CTE
from orderlens.operators.ranking import exact_ntiles


SEGMENT_COLUMNS = FEATURE_COLUMNS + [
    "recency_score",
    "frequency_score",
    "monetary_score",
    "rfm_score",
    "rfm_segment",
    "discount_behavior_segment",
    "profitability_segment",
    "customer_segment",
]


def _first_match(rules: list[tuple[Column, str]], otherwise: str) -> Column:
    expr = None
    for cond, label in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def rfm_segment() -> Column:
    """RFM label from the three scores."""
    R, FQ, M = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    return _first_match(
        [
            ((R >= 4) & (FQ >= 4) & (M >= 4), "Champion"),
            ((FQ >= 4) & (M >= 4), "Big Spender"),
            ((R <= 2) & (FQ >= 3), "At Risk Customer"),
            ((R >= 4) & (FQ <= 2), "New / Recent Customer"),
        ],
        "Regular Customer",
    )


def discount_behavior_segment() -> Column:
    """Discount habit label from the rounded per-customer features."""
    always = F.col("discount_order_pct") == 100
    return _first_match(
        [
            (F.col("discounted_order_count") == 0, "Non Discount Buyer"),
            (always & (F.col("avg_discount_pct") >= 15), "High Discount Dependent"),
            (always & (F.col("avg_discount_pct") >= 10), "Moderate Discount Sensitive"),
        ],
        "Mixed Buyer",
    )


def profitability_segment() -> Column:
    """Margin label; a NULL margin (no net sales) is low."""
    margin = F.col("profit_margin_pct")
    return _first_match(
        [(margin >= 20, "High Margin Customer"), (margin >= 10, "Healthy Margin Customer")],
        "Low Margin Customer",
    )


def customer_segment() -> Column:
    """The final segment, merging the three labels."""
    seeker = F.col("discount_behavior_segment") == "High Discount Dependent"
    low = F.col("profitability_segment") == "Low Margin Customer"
    rfm = F.col("rfm_segment")
    return _first_match(
        [
            (seeker & low, "Discount Seeker - Low Margin"),
            (seeker, "Discount Seeker"),
            (low & rfm.isin("Champion", "Big Spender", "Regular Customer"), "Low Margin Customer"),
            (rfm == "Champion", "High Value / Champion"),
            (rfm == "Big Spender", "Profitable Big Spender"),
            (rfm == "New / Recent Customer", "New / Recent Customer"),
            (rfm == "At Risk Customer", "At Risk Customer"),
        ],
        "Regular Customer",
    )


def rfm_scores(features: DataFrame, ranges: int | None = None) -> DataFrame:
    """Recency, frequency and monetary quintiles per customer, and their mean.

    Recency ranks descending (most recent scores 5); frequency and spending
    rank ascending; every ordering ends in the customer key.
    """
    key = F.col("customer_key").asc()
    scores = exact_ntiles(
        features.select("customer_key", "recency_days", "total_orders", "total_spending"),
        "customer_key",
        {
            "recency_score": [F.col("recency_days").desc(), key],
            "frequency_score": [F.col("total_orders").asc(), key],
            "monetary_score": [F.col("total_spending").asc(), key],
        },
        5,
        ranges,
    )
    return scores.withColumn(
        "rfm_score", ratio2(F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score"), F.lit(3))
    ).select(
        "customer_key",
        F.col("recency_score").cast("int"),
        F.col("frequency_score").cast("int"),
        F.col("monetary_score").cast("int"),
        "rfm_score",
    )


def label_customers(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Features joined to their scores, with the four labels."""
    return (
        features.join(scores, "customer_key")
        .withColumn("rfm_segment", rfm_segment())
        .withColumn("discount_behavior_segment", discount_behavior_segment())
        .withColumn("profitability_segment", profitability_segment())
        .withColumn("customer_segment", customer_segment())
        .select(*SEGMENT_COLUMNS)
    )


def customer_segments(clean: DataFrame, analysis_date: dt.date | None = None, ranges: int | None = None) -> DataFrame:
    """Every customer with features, RFM scores and the four segment labels.

    The three rankings and the final join all read the stored features, so a
    lost executor never leads to recomputing the whole order history.
    """
    features = customer_features(clean, analysis_date)
    return label_customers(features, rfm_scores(features, ranges))


def repeat_customer_summary(segments: DataFrame) -> DataFrame:
    """Repeat against one-time customers: count, spending, profit, margin, orders, discount."""
    return (
        segments.groupBy("repeat_status")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.sum("total_spending").alias("_spend"),
            F.sum("total_profit").alias("_profit"),
            F.sum("total_orders").alias("_orders"),
            F.sum("avg_discount_pct").alias("_disc"),
            F.count("avg_discount_pct").alias("_disc_n"),
        )
        .select(
            "repeat_status",
            "total_customers",
            money("_spend").alias("total_spending"),
            money("_profit").alias("total_profit"),
            pct("_profit", "_spend").alias("profit_margin_pct"),
            ratio2("_orders", "total_customers").alias("avg_orders_per_customer"),
            ratio2("_disc", "_disc_n").alias("avg_discount_pct"),
        )
    )


def customer_segment_summary(segments: DataFrame) -> DataFrame:
    """Size, value, margin and discount habits per final segment, largest spending first."""
    return (
        segments.groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.sum("total_spending").alias("_spend"),
            F.sum("total_profit").alias("_profit"),
            F.sum("total_orders").alias("_orders"),
            F.sum("avg_order_value").alias("_aov"),
            F.count("avg_order_value").alias("_aov_n"),
            F.sum("avg_discount_pct").alias("_disc"),
            F.count("avg_discount_pct").alias("_disc_n"),
            F.sum("discount_order_pct").alias("_dop"),
            F.count("discount_order_pct").alias("_dop_n"),
            F.count_if(F.col("repeat_status") == "Repeat Customer").alias("repeat_customers"),
            F.count_if(F.col("repeat_status") == "One-Time Customer").alias("one_time_customers"),
        )
        .select(
            "customer_segment",
            "total_customers",
            money("_spend").alias("total_spending"),
            money("_profit").alias("total_profit"),
            pct("_profit", "_spend").alias("profit_margin_pct"),
            ratio2("_orders", "total_customers").alias("avg_orders_per_customer"),
            ratio2("_aov", "_aov_n").alias("avg_order_value"),
            ratio2("_disc", "_disc_n").alias("avg_discount_pct"),
            ratio2("_dop", "_dop_n").alias("avg_discount_order_pct"),
            "repeat_customers",
            "one_time_customers",
        )
        .orderBy(F.desc("total_spending"), F.asc_nulls_last("customer_segment"))
    )


LABELS = ["rfm_segment", "discount_behavior_segment", "profitability_segment", "customer_segment"]


def discount_by_customer_segment(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Order measures per label combination and discount level.

    Orders are first combined per (customer, discount level) on the map side,
    so a very large account becomes a handful of rows before it is joined to
    its labels; each such row is one distinct customer of its group.
    """
    per_customer_level = clean.groupBy("customer_key", "discount_pct").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("quantity").alias("_quantity"),
        F.sum("gross_sales").alias("_gross"),
        F.sum("discount_amount").alias("_discount_amount"),
        F.sum("net_sales").alias("_net"),
        F.sum("profit").alias("_profit"),
    )
    labelled = per_customer_level.join(segments.select("customer_key", *LABELS), "customer_key")
    return (
        labelled.groupBy(*LABELS, "discount_pct")
        .agg(
            F.sum("_orders").alias("total_orders"),
            F.count(F.lit(1)).alias("total_customers"),
            F.sum("_quantity").cast("bigint").alias("total_quantity"),
            F.sum("_gross").alias("_gross"),
            F.sum("_discount_amount").alias("_discount_amount"),
            F.sum("_net").alias("_net"),
            F.sum("_profit").alias("_profit"),
            F.sum(F.col("discount_pct") * F.col("_orders")).alias("_disc"),
        )
        .select(
            *LABELS,
            "discount_pct",
            "total_orders",
            "total_customers",
            "total_quantity",
            money("_gross").alias("gross_revenue_before_discount"),
            money("_discount_amount").alias("total_discount_amount"),
            money("_net").alias("net_revenue_after_discount"),
            money("_profit").alias("total_profit"),
            pct("_profit", "_net").alias("profit_margin_pct"),
            ratio2("_disc", "total_orders").alias("avg_discount_pct"),
        )
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over ``order_records``.


RFM_CTE = f"""
SELECT customer_key,
  CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_key ASC) AS INTEGER) AS recency_score,
  CAST(ntile(5) OVER (ORDER BY total_orders ASC, customer_key ASC) AS INTEGER) AS frequency_score,
  CAST(ntile(5) OVER (ORDER BY total_spending ASC, customer_key ASC) AS INTEGER) AS monetary_score
FROM ({_FEATURES_CTE}) f"""

SEGMENTS_CTE = f"""
SELECT *,
  CASE
    WHEN discount_behavior_segment = 'High Discount Dependent' AND profitability_segment = 'Low Margin Customer' THEN 'Discount Seeker - Low Margin'
    WHEN discount_behavior_segment = 'High Discount Dependent' THEN 'Discount Seeker'
    WHEN profitability_segment = 'Low Margin Customer' AND rfm_segment IN ('Champion', 'Big Spender', 'Regular Customer') THEN 'Low Margin Customer'
    WHEN rfm_segment = 'Champion' THEN 'High Value / Champion'
    WHEN rfm_segment = 'Big Spender' THEN 'Profitable Big Spender'
    WHEN rfm_segment = 'New / Recent Customer' THEN 'New / Recent Customer'
    WHEN rfm_segment = 'At Risk Customer' THEN 'At Risk Customer'
    ELSE 'Regular Customer' END AS customer_segment
FROM (
  SELECT f.*, s.recency_score, s.frequency_score, s.monetary_score,
    {_sql_r2('s.recency_score + s.frequency_score + s.monetary_score', '3')} AS rfm_score,
    CASE
      WHEN s.recency_score >= 4 AND s.frequency_score >= 4 AND s.monetary_score >= 4 THEN 'Champion'
      WHEN s.frequency_score >= 4 AND s.monetary_score >= 4 THEN 'Big Spender'
      WHEN s.recency_score <= 2 AND s.frequency_score >= 3 THEN 'At Risk Customer'
      WHEN s.recency_score >= 4 AND s.frequency_score <= 2 THEN 'New / Recent Customer'
      ELSE 'Regular Customer' END AS rfm_segment,
    CASE
      WHEN f.discounted_order_count = 0 THEN 'Non Discount Buyer'
      WHEN f.discount_order_pct = 100 AND f.avg_discount_pct >= 15 THEN 'High Discount Dependent'
      WHEN f.discount_order_pct = 100 AND f.avg_discount_pct >= 10 THEN 'Moderate Discount Sensitive'
      ELSE 'Mixed Buyer' END AS discount_behavior_segment,
    CASE
      WHEN f.profit_margin_pct >= 20 THEN 'High Margin Customer'
      WHEN f.profit_margin_pct >= 10 THEN 'Healthy Margin Customer'
      ELSE 'Low Margin Customer' END AS profitability_segment
  FROM ({_FEATURES_CTE}) f JOIN ({RFM_CTE}) s ON s.customer_key = f.customer_key) l"""

RFM_SCORES_SQL = _with_clean(
    f"SELECT customer_key, recency_score, frequency_score, monetary_score, "
    f"{_sql_r2('recency_score + frequency_score + monetary_score', '3')} AS rfm_score FROM ({RFM_CTE}) s"
)

CUSTOMER_SEGMENTS_SQL = _with_clean(f"SELECT * FROM ({SEGMENTS_CTE}) seg")

REPEAT_CUSTOMER_SUMMARY_SQL = _with_clean(
    f"""
SELECT repeat_status, count(*) AS total_customers,
  {_sql_money('sum(total_spending)')} AS total_spending, {_sql_money('sum(total_profit)')} AS total_profit,
  {_sql_pct('sum(total_profit)', 'sum(total_spending)')} AS profit_margin_pct,
  {_sql_r2('sum(total_orders)', 'count(*)')} AS avg_orders_per_customer,
  {_sql_r2('sum(avg_discount_pct)', 'count(avg_discount_pct)')} AS avg_discount_pct
FROM ({SEGMENTS_CTE}) seg GROUP BY repeat_status"""
)

CUSTOMER_SEGMENT_SUMMARY_SQL = _with_clean(
    f"""
SELECT customer_segment, count(*) AS total_customers,
  {_sql_money('sum(total_spending)')} AS total_spending, {_sql_money('sum(total_profit)')} AS total_profit,
  {_sql_pct('sum(total_profit)', 'sum(total_spending)')} AS profit_margin_pct,
  {_sql_r2('sum(total_orders)', 'count(*)')} AS avg_orders_per_customer,
  {_sql_r2('sum(avg_order_value)', 'count(avg_order_value)')} AS avg_order_value,
  {_sql_r2('sum(avg_discount_pct)', 'count(avg_discount_pct)')} AS avg_discount_pct,
  {_sql_r2('sum(discount_order_pct)', 'count(discount_order_pct)')} AS avg_discount_order_pct,
  count(*) FILTER (WHERE repeat_status = 'Repeat Customer') AS repeat_customers,
  count(*) FILTER (WHERE repeat_status = 'One-Time Customer') AS one_time_customers
FROM ({SEGMENTS_CTE}) seg GROUP BY customer_segment ORDER BY total_spending DESC"""
)

DISCOUNT_BY_CUSTOMER_SEGMENT_SQL = _with_clean(
    f"""
SELECT s.rfm_segment, s.discount_behavior_segment, s.profitability_segment, s.customer_segment, c.discount_pct,
  count(*) AS total_orders, count(DISTINCT c.customer_key) AS total_customers,
  CAST(sum(c.quantity) AS BIGINT) AS total_quantity,
  {_sql_money('sum(c.gross_sales)')} AS gross_revenue_before_discount,
  {_sql_money('sum(c.discount_amount)')} AS total_discount_amount,
  {_sql_money('sum(c.net_sales)')} AS net_revenue_after_discount,
  {_sql_money('sum(c.profit)')} AS total_profit,
  {_sql_pct('sum(c.profit)', 'sum(c.net_sales)')} AS profit_margin_pct,
  {_sql_r2('sum(c.discount_pct)', 'count(*)')} AS avg_discount_pct
FROM clean c JOIN ({SEGMENTS_CTE}) s ON s.customer_key = c.customer_key
GROUP BY s.rfm_segment, s.discount_behavior_segment, s.profitability_segment, s.customer_segment, c.discount_pct"""
)
