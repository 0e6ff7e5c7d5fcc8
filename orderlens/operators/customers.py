"""Per-customer features: totals, ratios, dates, variety and favourites.

A customer is a ``customer_key`` (the hash of the lower-cased trimmed name).
The orders are read once: they are first added up per customer, category,
sub-category and payment method, on the map side where possible.  An account
with a third of all orders is then no more rows than the catalogue has such
combinations, and all features, favourites included, follow from those rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import money, pct, ratio2
from orderlens.functions.sqltext import money as _sql_money
from orderlens.functions.sqltext import pct as _sql_pct
from orderlens.functions.sqltext import r2 as _sql_r2
from orderlens.functions.sqltext import with_clean as _with_clean
from orderlens.session import keep

FEATURE_COLUMNS = [
    "customer_key",
    "customer_name",
    "total_orders",
    "total_quantity",
    "gross_revenue_before_discount",
    "total_discount_amount",
    "total_spending",
    "avg_order_value",
    "total_profit",
    "profit_margin_pct",
    "avg_discount_pct",
    "discounted_order_count",
    "non_discounted_order_count",
    "discount_order_pct",
    "first_order_date",
    "last_order_date",
    "recency_days",
    "category_count",
    "sub_category_count",
    "payment_mode_count",
    "favorite_category",
    "favorite_payment_mode",
    "repeat_status",
]


def favorite_category(clean: DataFrame) -> DataFrame:
    """Each customer's category with most orders, then most net sales, then lowest name.

    NULL counts as a category and sorts last among ties; case matters.
    """
    per_category = clean.groupBy("customer_key", "category").agg(
        F.count(F.lit(1)).alias("category_orders"), money(F.sum("net_sales")).alias("category_net_sales")
    )
    w = Window.partitionBy("customer_key").orderBy(
        F.desc("category_orders"), F.desc("category_net_sales"), F.asc_nulls_last("category")
    )
    return (
        per_category.withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select("customer_key", F.col("category").alias("favorite_category"), "category_orders", "category_net_sales")
    )


def favorite_payment_mode(clean: DataFrame) -> DataFrame:
    """Each customer's most used payment method; ties go to the lowest, NULL last."""
    per_mode = clean.groupBy("customer_key", "payment_mode").agg(F.count(F.lit(1)).alias("mode_orders"))
    w = Window.partitionBy("customer_key").orderBy(F.desc("mode_orders"), F.asc_nulls_last("payment_mode"))
    return (
        per_mode.withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select("customer_key", F.col("payment_mode").alias("favorite_payment_mode"), "mode_orders")
    )


def customer_names(clean: DataFrame) -> DataFrame:
    """Each customer's lowest name variant."""
    return clean.groupBy("customer_key").agg(F.array_min(F.collect_set("customer_name")).alias("customer_name"))


def purchase_cells(clean: DataFrame) -> DataFrame:
    """Orders added up per customer, name variant, category, sub-category and payment method."""
    return clean.groupBy("customer_key", "customer_name", "category", "sub_category", "payment_mode").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("quantity").alias("_quantity"),
        F.sum("gross_sales").alias("_gross"),
        F.sum("discount_amount").alias("_discount_amount"),
        F.sum("net_sales").alias("_net"),
        F.sum("profit").alias("_profit"),
        F.sum("discount_pct").alias("_discount_sum"),
        F.count_if(F.col("discount_pct") > 0).alias("_discounted"),
        F.count_if(F.col("discount_pct") == 0).alias("_not_discounted"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )


def _favorite(column: str, *measures: str) -> Column:
    """The value of ``column`` with the largest sums over ``_cells``, compared in turn; ties go to the lowest, NULL last."""

    def placed(value: Column) -> Column:
        own = F.filter("_cells", lambda cell: cell[column].eqNullSafe(value))
        zero = F.lit(0).cast("decimal(38,2)")
        sums = [F.aggregate(own, zero, lambda total, cell: money(total + cell[m])) for m in measures]
        return F.struct(*[(-total).alias(m) for total, m in zip(sums, measures)], value.isNull().alias("unknown"), value.alias("value"))

    values = F.array_distinct(F.transform("_cells", lambda cell: cell[column]))
    return F.array_min(F.transform(values, placed))["value"]


def customer_totals(clean: DataFrame) -> DataFrame:
    """Totals, ratios, first and last order date, variety counts and favourites per customer, in one pass.

    The added-up rows are brought together by customer as they are: half-built
    sets and lists of them would be larger.
    """
    agg = (
        purchase_cells(clean)
        .repartition("customer_key")
        .groupBy("customer_key")
        .agg(
            F.array_min(F.collect_set("customer_name")).alias("customer_name"),
            F.sum("_orders").alias("total_orders"),
            F.sum("_quantity").cast("bigint").alias("total_quantity"),
            *[F.sum(c).alias(c) for c in ("_gross", "_discount_amount", "_net", "_profit", "_discount_sum")],
            F.sum("_discounted").alias("discounted_order_count"),
            F.sum("_not_discounted").alias("non_discounted_order_count"),
            F.min("_first").alias("first_order_date"),
            F.max("_last").alias("last_order_date"),
            F.size(F.collect_set("category")).cast("bigint").alias("category_count"),
            F.size(F.collect_set("sub_category")).cast("bigint").alias("sub_category_count"),
            F.size(F.collect_set("payment_mode")).cast("bigint").alias("payment_mode_count"),
            F.collect_list(F.struct("category", "payment_mode", "_orders", "_net")).alias("_cells"),
        )
    )
    return agg.select(
        "customer_key",
        "customer_name",
        "total_orders",
        "total_quantity",
        money("_gross").alias("gross_revenue_before_discount"),
        money("_discount_amount").alias("total_discount_amount"),
        money("_net").alias("total_spending"),
        ratio2("_net", "total_orders").alias("avg_order_value"),
        money("_profit").alias("total_profit"),
        pct("_profit", "_net").alias("profit_margin_pct"),
        ratio2("_discount_sum", "total_orders").alias("avg_discount_pct"),
        "discounted_order_count",
        "non_discounted_order_count",
        pct("discounted_order_count", "total_orders").alias("discount_order_pct"),
        "first_order_date",
        "last_order_date",
        "category_count",
        "sub_category_count",
        "payment_mode_count",
        _favorite("category", "_orders", "_net").alias("favorite_category"),
        _favorite("payment_mode", "_orders").alias("favorite_payment_mode"),
    )


def customer_features(clean: DataFrame, analysis_date: dt.date | None = None) -> DataFrame:
    """One row of purchase, discount, margin, recency and variety features per customer.

    Recency counts days from the customer's last order to ``analysis_date``;
    by default the day after the latest clean order, so it never reads the
    clock.  The totals are stored once, one row per customer: that date and
    every later ranking or join read the stored table, not the orders.
    """
    totals = keep(customer_totals(clean), "customer-totals")
    if analysis_date is None:
        analysis = totals.agg(F.date_add(F.max("last_order_date"), 1).alias("_analysis_date"))
    else:
        analysis = clean.sparkSession.range(1).select(F.lit(analysis_date).cast("date").alias("_analysis_date"))
    return (
        totals.crossJoin(F.broadcast(analysis))
        .withColumn("recency_days", F.datediff("_analysis_date", "last_order_date").cast("int"))
        .withColumn(
            "repeat_status",
            F.when(F.col("total_orders") > 1, "Repeat Customer").otherwise("One-Time Customer"),
        )
        .select(*FEATURE_COLUMNS)
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over ``order_records``.


FAVORITE_CATEGORY_CTE = """
SELECT customer_key, category AS favorite_category, category_orders, category_net_sales FROM (
  SELECT customer_key, category, count(*) AS category_orders,
         CAST(sum(net_sales) AS DECIMAL(38,2)) AS category_net_sales,
         row_number() OVER (PARTITION BY customer_key
                            ORDER BY count(*) DESC, sum(net_sales) DESC, category ASC NULLS LAST) AS rn
  FROM clean GROUP BY customer_key, category) t
WHERE rn = 1"""

FAVORITE_PAYMENT_CTE = """
SELECT customer_key, payment_mode AS favorite_payment_mode, mode_orders FROM (
  SELECT customer_key, payment_mode, count(*) AS mode_orders,
         row_number() OVER (PARTITION BY customer_key ORDER BY count(*) DESC, payment_mode ASC NULLS LAST) AS rn
  FROM clean GROUP BY customer_key, payment_mode) t
WHERE rn = 1"""

FEATURES_CTE = f"""
SELECT b.customer_key, b.customer_name, b.total_orders, b.total_quantity,
  {_sql_money('b.gross')} AS gross_revenue_before_discount,
  {_sql_money('b.discount_amount')} AS total_discount_amount,
  {_sql_money('b.net')} AS total_spending,
  {_sql_r2('b.net', 'b.total_orders')} AS avg_order_value,
  {_sql_money('b.profit')} AS total_profit,
  {_sql_pct('b.profit', 'b.net')} AS profit_margin_pct,
  {_sql_r2('b.disc', 'b.total_orders')} AS avg_discount_pct,
  b.discounted_order_count, b.non_discounted_order_count,
  {_sql_pct('b.discounted_order_count', 'b.total_orders')} AS discount_order_pct,
  b.first_order_date, b.last_order_date,
  CAST(date_diff('day', b.last_order_date, r.analysis_date) AS INTEGER) AS recency_days,
  b.category_count, b.sub_category_count, b.payment_mode_count,
  fc.favorite_category, fp.favorite_payment_mode,
  CASE WHEN b.total_orders > 1 THEN 'Repeat Customer' ELSE 'One-Time Customer' END AS repeat_status
FROM (
  SELECT customer_key, min(customer_name) AS customer_name, count(*) AS total_orders,
    CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(gross_sales) AS gross,
    sum(discount_amount) AS discount_amount, sum(net_sales) AS net, sum(profit) AS profit,
    sum(discount_pct) AS disc,
    count(*) FILTER (WHERE discount_pct > 0) AS discounted_order_count,
    count(*) FILTER (WHERE discount_pct = 0) AS non_discounted_order_count,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    count(DISTINCT category) AS category_count, count(DISTINCT sub_category) AS sub_category_count,
    count(DISTINCT payment_mode) AS payment_mode_count
  FROM clean GROUP BY customer_key) b
CROSS JOIN (SELECT max(order_date) + 1 AS analysis_date FROM clean) r
LEFT JOIN ({FAVORITE_CATEGORY_CTE}) fc ON fc.customer_key = b.customer_key
LEFT JOIN ({FAVORITE_PAYMENT_CTE}) fp ON fp.customer_key = b.customer_key"""

CUSTOMER_FEATURES_SQL = _with_clean(f"SELECT * FROM ({FEATURES_CTE}) f")
FAVORITE_CATEGORY_SQL = _with_clean(FAVORITE_CATEGORY_CTE)
FAVORITE_PAYMENT_MODE_SQL = _with_clean(FAVORITE_PAYMENT_CTE)
