"""Discount, sales and profitability reports over clean orders.

Every report groups clean orders by its dimension keys and computes the
standard measures.  NULL is a group of its own, and keys keep their case, so
``Books`` and ``books`` are two categories.  Orders, revenue and profit over
all groups of any report add up to ``dataset_summary``.

Pass ``stored=True`` when the clean orders are a stored table (see
``measure_report``); the result is the same.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import money, pct, ratio2
from orderlens.functions.sqltext import money as sql_money
from orderlens.functions.sqltext import pct as sql_pct
from orderlens.functions.sqltext import r2, with_clean
from orderlens.operators.measures import measure_report


def sales_formula_check(clean: DataFrame) -> DataFrame:
    """Count orders whose net sales differ from quantity x price less discount.

    The expected sale is ``gross x (100 - discount) / 100`` rounded half away
    from zero; a gap above one cent is a mismatch.  Mismatching orders stay
    in every other report.  One row, also for empty input.
    """
    gap = F.abs(F.col("net_sales") - expected_sales())
    return clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(gap > Decimal("0.01")).alias("mismatch_rows"),
        F.sum(gap).alias("_gap_sum"),
    ).select("total_rows", "mismatch_rows", ratio2("_gap_sum", "total_rows").alias("avg_difference"))


def expected_sales():
    """Net sale implied by quantity, price and the stated discount, to the cent."""
    exact = F.col("gross_sales") * (F.lit(100) - F.col("discount_pct")) * F.lit(Decimal("0.01"))
    return money(F.round(exact, 2))


def category_performance(clean: DataFrame, stored: bool = False) -> DataFrame:
    """Revenue, profit, margin and discount per category and sub-category."""
    return measure_report(
        clean,
        ["category", "sub_category"],
        [
            "total_orders",
            "total_customers",
            "total_quantity",
            "net_revenue_after_discount",
            "total_profit",
            "profit_margin_pct",
            "avg_discount_pct",
            "total_discount_amount",
        ],
        stored=stored,
    )


LEVEL_MEASURES = [
    "total_orders",
    "total_customers",
    "total_quantity",
    "gross_revenue_before_discount",
    "total_discount_amount",
    "net_revenue_after_discount",
    "total_profit",
    "avg_order_value",
    "avg_profit_per_order",
    "profit_margin_pct",
]


def discount_by_level(clean: DataFrame, stored: bool = False) -> DataFrame:
    """Do deeper discounts earn more?  Measures and shares per discount level.

    Shares divide by the total over all levels.  Levels are at most the
    10,001 values of a 0-100 percentage with two places, so the window that
    spreads the grand totals runs over a small, bounded frame.
    """
    per_level = measure_report(clean, ["discount_pct"], LEVEL_MEASURES, keep=["_net", "_profit"], stored=stored)
    everything = Window.partitionBy()
    return (
        per_level.withColumn("_all_net", F.sum("_net").over(everything))
        .withColumn("_all_profit", F.sum("_profit").over(everything))
        .select(
            "discount_pct",
            *LEVEL_MEASURES,
            pct("_net", "_all_net").alias("revenue_share_pct"),
            pct("_profit", "_all_profit").alias("profit_share_pct"),
        )
        .orderBy("discount_pct")
    )


def discount_by_category(clean: DataFrame, stored: bool = False) -> DataFrame:
    """Discount performance per category and discount level."""
    return measure_report(
        clean,
        ["category", "discount_pct"],
        [
            "total_orders",
            "total_customers",
            "total_quantity",
            "gross_revenue_before_discount",
            "total_discount_amount",
            "net_revenue_after_discount",
            "total_profit",
            "profit_margin_pct",
            "avg_discount_pct",
            "avg_order_value",
        ],
        stored=stored,
    )


def discount_by_product(clean: DataFrame, stored: bool = False) -> DataFrame:
    """Discount depth and profitability per product; discount is averaged."""
    return measure_report(
        clean,
        ["category", "sub_category", "product_name"],
        [
            "total_orders",
            "total_customers",
            "total_quantity",
            "avg_discount_pct",
            "gross_revenue_before_discount",
            "total_discount_amount",
            "net_revenue_after_discount",
            "total_profit",
            "profit_margin_pct",
        ],
        stored=stored,
    )


def monthly_sales_trend(clean: DataFrame, stored: bool = False) -> DataFrame:
    """Measures per calendar month; month_start_date is the month's first order date."""
    return measure_report(
        clean,
        ["order_month_year"],
        [
            "total_orders",
            "total_customers",
            "total_quantity",
            "gross_revenue_before_discount",
            "total_discount_amount",
            "net_revenue_after_discount",
            "total_profit",
            "profit_margin_pct",
            "avg_discount_pct",
        ],
        extra={"month_start_date": F.min("order_date")},
        stored=stored,
    )


def payment_mode_analysis(clean: DataFrame, stored: bool = False) -> DataFrame:
    """Orders, revenue, profit, margin and discount per payment method."""
    return measure_report(
        clean,
        ["payment_mode"],
        [
            "total_orders",
            "total_customers",
            "total_quantity",
            "net_revenue_after_discount",
            "total_profit",
            "profit_margin_pct",
            "avg_discount_pct",
        ],
        stored=stored,
    )


def region_performance(clean: DataFrame, stored: bool = False) -> DataFrame:
    """Orders, revenue, profit, margin and discount per region and city."""
    return measure_report(
        clean,
        ["region", "city"],
        [
            "total_orders",
            "total_customers",
            "total_quantity",
            "net_revenue_after_discount",
            "total_profit",
            "profit_margin_pct",
            "avg_discount_pct",
            "total_discount_amount",
        ],
        stored=stored,
    )


def dataset_summary(clean: DataFrame) -> DataFrame:
    """One-row overview: orders, customers, net sales, profit, margin, date range."""
    return clean.agg(
        F.count(F.lit(1)).alias("cleaned_orders"),
        F.count_distinct("customer_key").alias("unique_customers"),
        F.sum("net_sales").alias("_net"),
        F.sum("profit").alias("_profit"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ).select(
        "cleaned_orders",
        "unique_customers",
        money("_net").alias("total_net_sales"),
        money("_profit").alias("total_profit"),
        pct("_profit", "_net").alias("overall_profit_margin_pct"),
        "first_order_date",
        "last_order_date",
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the reports above, over ``order_records``.

_M = {
    "total_orders": "count(*)",
    "total_customers": "count(DISTINCT customer_key)",
    "total_quantity": "CAST(sum(quantity) AS BIGINT)",
    "gross_revenue_before_discount": sql_money("sum(gross_sales)"),
    "total_discount_amount": sql_money("sum(discount_amount)"),
    "net_revenue_after_discount": sql_money("sum(net_sales)"),
    "total_profit": sql_money("sum(profit)"),
    "profit_margin_pct": sql_pct("sum(profit)", "sum(net_sales)"),
    "avg_discount_pct": r2("sum(discount_pct)", "count(*)"),
    "avg_order_value": r2("sum(net_sales)", "count(*)"),
    "avg_profit_per_order": r2("sum(profit)", "count(*)"),
}


def _measures_sql(names: list[str]) -> str:
    return ",\n  ".join(f"{_M[n]} AS {n}" for n in names)


SALES_FORMULA_CHECK_SQL = with_clean(
    f"""
SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE abs(net_sales - round(gross_sales * (100 - discount_pct) * 0.01, 2)) > 0.01) AS mismatch_rows,
  {r2('sum(abs(net_sales - round(gross_sales * (100 - discount_pct) * 0.01, 2)))', 'count(*)')} AS avg_difference
FROM clean"""
)

CATEGORY_PERFORMANCE_SQL = with_clean(
    f"""
SELECT category, sub_category,
  {_measures_sql(['total_orders', 'total_customers', 'total_quantity', 'net_revenue_after_discount', 'total_profit', 'profit_margin_pct', 'avg_discount_pct', 'total_discount_amount'])}
FROM clean GROUP BY category, sub_category"""
)

DISCOUNT_BY_LEVEL_SQL = with_clean(
    f"""
SELECT discount_pct,
  {_measures_sql(LEVEL_MEASURES)},
  {sql_pct('sum(net_sales)', 'sum(sum(net_sales)) OVER ()')} AS revenue_share_pct,
  {sql_pct('sum(profit)', 'sum(sum(profit)) OVER ()')} AS profit_share_pct
FROM clean GROUP BY discount_pct ORDER BY discount_pct"""
)

DISCOUNT_BY_CATEGORY_SQL = with_clean(
    f"""
SELECT category, discount_pct,
  {_measures_sql(['total_orders', 'total_customers', 'total_quantity', 'gross_revenue_before_discount', 'total_discount_amount', 'net_revenue_after_discount', 'total_profit', 'profit_margin_pct', 'avg_discount_pct', 'avg_order_value'])}
FROM clean GROUP BY category, discount_pct"""
)

DISCOUNT_BY_PRODUCT_SQL = with_clean(
    f"""
SELECT category, sub_category, product_name,
  {_measures_sql(['total_orders', 'total_customers', 'total_quantity', 'avg_discount_pct', 'gross_revenue_before_discount', 'total_discount_amount', 'net_revenue_after_discount', 'total_profit', 'profit_margin_pct'])}
FROM clean GROUP BY category, sub_category, product_name"""
)

MONTHLY_SALES_TREND_SQL = with_clean(
    f"""
SELECT order_month_year, min(order_date) AS month_start_date,
  {_measures_sql(['total_orders', 'total_customers', 'total_quantity', 'gross_revenue_before_discount', 'total_discount_amount', 'net_revenue_after_discount', 'total_profit', 'profit_margin_pct', 'avg_discount_pct'])}
FROM clean GROUP BY order_month_year"""
)

PAYMENT_MODE_ANALYSIS_SQL = with_clean(
    f"""
SELECT payment_mode,
  {_measures_sql(['total_orders', 'total_customers', 'total_quantity', 'net_revenue_after_discount', 'total_profit', 'profit_margin_pct', 'avg_discount_pct'])}
FROM clean GROUP BY payment_mode"""
)

REGION_PERFORMANCE_SQL = with_clean(
    f"""
SELECT region, city,
  {_measures_sql(['total_orders', 'total_customers', 'total_quantity', 'net_revenue_after_discount', 'total_profit', 'profit_margin_pct', 'avg_discount_pct', 'total_discount_amount'])}
FROM clean GROUP BY region, city"""
)

DATASET_SUMMARY_SQL = with_clean(
    f"""
SELECT count(*) AS cleaned_orders, count(DISTINCT customer_key) AS unique_customers,
  {sql_money('sum(net_sales)')} AS total_net_sales, {sql_money('sum(profit)')} AS total_profit,
  {sql_pct('sum(profit)', 'sum(net_sales)')} AS overall_profit_margin_pct,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM clean"""
)

CLEAN_ORDERS_REFERENCE_SQL = with_clean("SELECT * FROM clean")
