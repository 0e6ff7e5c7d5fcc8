"""Time trends: daily and monthly series, running totals, growth and cohorts.

Month keys are ``yyyy-MM`` labels.  Series are aggregated first; windows and
self-joins then run over one row per month (or per category and month),
which is bounded by the calendar rather than by the order count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import money, pct, ratio2
from orderlens.functions.sqltext import money as sql_money
from orderlens.functions.sqltext import pct as sql_pct
from orderlens.functions.sqltext import r2, with_clean
from orderlens.operators.measures import measure_report
from orderlens.operators.reports import monthly_sales_trend


def month_index(label: Column) -> Column:
    """Months since year 0 for a ``yyyy-MM`` label, for calendar arithmetic."""
    return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int") - 1


def previous_month(label: Column) -> Column:
    """The ``yyyy-MM`` label of the calendar month before."""
    return F.date_format(F.add_months(F.to_date(F.concat(label, F.lit("-01"))), -1), "yyyy-MM")


def daily_sales_trend(clean: DataFrame) -> DataFrame:
    """Orders, customers, net revenue, profit, margin and discount per order date."""
    return measure_report(
        clean,
        ["order_date"],
        [
            "total_orders",
            "total_customers",
            "net_revenue_after_discount",
            "total_profit",
            "profit_margin_pct",
            "avg_discount_pct",
        ],
    )


def monthly_active_customers(clean: DataFrame) -> DataFrame:
    """Distinct buying customers per month, with orders per active customer."""
    return (
        clean.groupBy("order_month_year")
        .agg(F.count_distinct("customer_key").alias("active_customers"), F.count(F.lit(1)).alias("total_orders"))
        .withColumn("orders_per_customer", ratio2("total_orders", "active_customers"))
    )


def cumulative_monthly_revenue(clean: DataFrame) -> DataFrame:
    """Month sums with year-to-date and since-start running totals."""
    months = clean.groupBy("order_month_year", "order_year").agg(
        F.sum("net_sales").alias("_net"), F.sum("profit").alias("_profit")
    )
    ytd = Window.partitionBy("order_year").orderBy("order_month_year").rowsBetween(Window.unboundedPreceding, 0)
    since_start = Window.orderBy("order_month_year").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "order_month_year",
        "order_year",
        money("_net").alias("net_revenue"),
        money("_profit").alias("profit"),
        money(F.sum("_net").over(ytd)).alias("ytd_net_revenue"),
        money(F.sum("_profit").over(ytd)).alias("ytd_profit"),
        money(F.sum("_net").over(since_start)).alias("cumulative_net_revenue"),
    )


def month_over_month_growth(clean: DataFrame) -> DataFrame:
    """Change in orders, net revenue and margin against the calendar month before."""
    months = monthly_sales_trend(clean).select(
        "order_month_year", "total_orders", "net_revenue_after_discount", "profit_margin_pct"
    ).checkpoint(eager=True)
    prev = months.select(
        F.col("order_month_year").alias("_prev_month"),
        F.col("total_orders").alias("_prev_orders"),
        F.col("net_revenue_after_discount").alias("prev_net_revenue"),
        F.col("profit_margin_pct").alias("_prev_margin"),
    )
    joined = months.withColumn("_prev_month", previous_month(F.col("order_month_year"))).join(
        prev, "_prev_month", "left"
    )
    return joined.select(
        "order_month_year",
        "net_revenue_after_discount",
        "prev_net_revenue",
        pct(F.col("net_revenue_after_discount") - F.col("prev_net_revenue"), "prev_net_revenue").alias(
            "revenue_growth_pct"
        ),
        (F.col("total_orders") - F.col("_prev_orders")).alias("order_growth"),
        money(F.col("profit_margin_pct") - F.col("_prev_margin")).alias("margin_change_pct"),
    )


def year_over_year_by_category(clean: DataFrame) -> DataFrame:
    """Net revenue and margin per category and month against the same month a year earlier."""
    cells = clean.groupBy("category", "order_year", "order_month").agg(
        F.sum("net_sales").alias("_net"), F.sum("profit").alias("_profit")
    ).checkpoint(eager=True)
    prior = cells.select(
        F.col("category").alias("_p_category"),
        (F.col("order_year") + 1).alias("_p_year"),
        F.col("order_month").alias("_p_month"),
        F.col("_net").alias("_prior_net"),
    )
    joined = cells.join(
        prior,
        F.col("category").eqNullSafe(F.col("_p_category"))
        & (F.col("order_year") == F.col("_p_year"))
        & (F.col("order_month") == F.col("_p_month")),
        "left",
    )
    return joined.select(
        "category",
        "order_year",
        "order_month",
        money("_net").alias("net_revenue"),
        pct("_profit", "_net").alias("profit_margin_pct"),
        money("_prior_net").alias("prior_year_net_revenue"),
        pct(F.col("_net") - F.col("_prior_net"), "_prior_net").alias("yoy_growth_pct"),
    )


def first_orders(clean: DataFrame) -> DataFrame:
    """Each customer's first order date and month."""
    return clean.groupBy("customer_key").agg(F.min("order_date").alias("first_order_date")).withColumn(
        "first_month", F.date_format("first_order_date", "yyyy-MM")
    )


def customer_months(clean: DataFrame) -> DataFrame:
    """One row per customer and month with orders, and the month's net sales.

    Combined on the map side, so an account with very many orders becomes
    one row per month before it is shuffled.
    """
    return clean.groupBy("customer_key", "order_month_year").agg(F.sum("net_sales").alias("_net"))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """How many of each first-order-month cohort order again in each later month."""
    firsts = first_orders(clean).select("customer_key", F.col("first_month").alias("cohort_month"))
    activity = customer_months(clean).join(firsts, "customer_key")
    cells = (
        activity.withColumn(
            "months_since", (month_index(F.col("order_month_year")) - month_index(F.col("cohort_month"))).cast("int")
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("_net").alias("_net"))
    )
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        pct("active_customers", "cohort_size").alias("retention_pct"),
        money("_net").alias("net_revenue"),
    )


def new_vs_returning_by_month(clean: DataFrame) -> DataFrame:
    """Each month's customers and revenue split into first-time and returning buyers."""
    firsts = first_orders(clean).select("customer_key", "first_month")
    activity = customer_months(clean).join(firsts, "customer_key")
    is_new = F.col("order_month_year") == F.col("first_month")
    return activity.groupBy("order_month_year").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        money(F.sum(F.when(is_new, F.col("_net")))).alias("new_net_revenue"),
        money(F.sum(F.when(~is_new, F.col("_net")))).alias("returning_net_revenue"),
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over ``order_records``.

DAILY_SALES_TREND_SQL = with_clean(
    f"""
SELECT order_date, count(*) AS total_orders, count(DISTINCT customer_key) AS total_customers,
  {sql_money('sum(net_sales)')} AS net_revenue_after_discount, {sql_money('sum(profit)')} AS total_profit,
  {sql_pct('sum(profit)', 'sum(net_sales)')} AS profit_margin_pct,
  {r2('sum(discount_pct)', 'count(*)')} AS avg_discount_pct
FROM clean GROUP BY order_date"""
)

MONTHLY_ACTIVE_CUSTOMERS_SQL = with_clean(
    f"""
SELECT order_month_year, count(DISTINCT customer_key) AS active_customers, count(*) AS total_orders,
  {r2('count(*)', 'count(DISTINCT customer_key)')} AS orders_per_customer
FROM clean GROUP BY order_month_year"""
)

CUMULATIVE_MONTHLY_REVENUE_SQL = with_clean(
    """
SELECT order_month_year, order_year, CAST(net AS DECIMAL(38,2)) AS net_revenue, CAST(profit AS DECIMAL(38,2)) AS profit,
  CAST(sum(net) OVER (PARTITION BY order_year ORDER BY order_month_year ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS ytd_net_revenue,
  CAST(sum(profit) OVER (PARTITION BY order_year ORDER BY order_month_year ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS ytd_profit,
  CAST(sum(net) OVER (ORDER BY order_month_year ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS cumulative_net_revenue
FROM (SELECT order_month_year, order_year, sum(net_sales) AS net, sum(profit) AS profit FROM clean GROUP BY 1, 2) m"""
)

MONTH_OVER_MONTH_GROWTH_SQL = with_clean(
    f"""
, m AS (
  SELECT order_month_year, count(*) AS orders, CAST(sum(net_sales) AS DECIMAL(38,2)) AS net,
    {sql_pct('sum(profit)', 'sum(net_sales)')} AS margin
  FROM clean GROUP BY order_month_year)
SELECT m.order_month_year, m.net AS net_revenue_after_discount, p.net AS prev_net_revenue,
  {sql_pct('m.net - p.net', 'p.net')} AS revenue_growth_pct,
  m.orders - p.orders AS order_growth,
  CAST(m.margin - p.margin AS DECIMAL(38,2)) AS margin_change_pct
FROM m LEFT JOIN m p ON p.order_month_year = strftime(CAST(m.order_month_year || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""
)

YEAR_OVER_YEAR_BY_CATEGORY_SQL = with_clean(
    f"""
, c AS (SELECT category, order_year, order_month, sum(net_sales) AS net, sum(profit) AS profit FROM clean GROUP BY 1, 2, 3)
SELECT c.category, c.order_year, c.order_month, CAST(c.net AS DECIMAL(38,2)) AS net_revenue,
  {sql_pct('c.profit', 'c.net')} AS profit_margin_pct,
  CAST(p.net AS DECIMAL(38,2)) AS prior_year_net_revenue,
  {sql_pct('c.net - p.net', 'p.net')} AS yoy_growth_pct
FROM c LEFT JOIN c p ON p.category IS NOT DISTINCT FROM c.category AND p.order_year = c.order_year - 1 AND p.order_month = c.order_month"""
)

_FIRSTS = "(SELECT customer_key, strftime(min(order_date), '%Y-%m') AS first_month FROM clean GROUP BY customer_key)"
_CUSTOMER_MONTHS = "(SELECT customer_key, order_month_year, sum(net_sales) AS net FROM clean GROUP BY 1, 2)"
_MONTH_INDEX = "(CAST(substr({0}, 1, 4) AS INTEGER) * 12 + CAST(substr({0}, 6, 2) AS INTEGER) - 1)"

COHORT_RETENTION_SQL = with_clean(
    f"""
, f AS {_FIRSTS},
cells AS (
  SELECT f.first_month AS cohort_month,
    CAST({_MONTH_INDEX.format('a.order_month_year')} - {_MONTH_INDEX.format('f.first_month')} AS INTEGER) AS months_since,
    count(*) AS active_customers, sum(a.net) AS net
  FROM {_CUSTOMER_MONTHS} a JOIN f USING (customer_key) GROUP BY 1, 2),
sizes AS (SELECT first_month AS cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cells.cohort_month, months_since, cohort_size, active_customers,
  {sql_pct('active_customers', 'cohort_size')} AS retention_pct, CAST(net AS DECIMAL(38,2)) AS net_revenue
FROM cells JOIN sizes USING (cohort_month)"""
)

NEW_VS_RETURNING_BY_MONTH_SQL = with_clean(
    f"""
SELECT a.order_month_year,
  count(*) FILTER (WHERE a.order_month_year = f.first_month) AS new_customers,
  count(*) FILTER (WHERE a.order_month_year <> f.first_month) AS returning_customers,
  CAST(sum(a.net) FILTER (WHERE a.order_month_year = f.first_month) AS DECIMAL(38,2)) AS new_net_revenue,
  CAST(sum(a.net) FILTER (WHERE a.order_month_year <> f.first_month) AS DECIMAL(38,2)) AS returning_net_revenue
FROM {_CUSTOMER_MONTHS} a JOIN {_FIRSTS} f USING (customer_key) GROUP BY a.order_month_year"""
)
