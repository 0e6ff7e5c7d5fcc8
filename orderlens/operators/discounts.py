"""Discount analyses: mixes, bands, rollups, pivots, loss orders and top products.

Each analysis aggregates clean orders once on its finest grouping; shares,
subtotals and ranks are then computed over that small aggregate.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import money, pct, ratio2
from orderlens.functions.sqltext import money as sql_money
from orderlens.functions.sqltext import pct as sql_pct
from orderlens.functions.sqltext import r2, with_clean

# Lower bounds of the order-value bands (net sales), each band up to the next bound.
VALUE_BANDS = [0, 25, 50, 100, 250, 500, 1000, 2500]

# Discount levels that get their own column in the regional pivot.
PIVOT_LEVELS = [0, 5, 10, 15, 20]


def discount_mix_by_month(clean: DataFrame) -> DataFrame:
    """Orders, revenue and margin per month and discount level, with the level's share of the month."""
    cells = clean.groupBy("order_month_year", "discount_pct").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("net_sales").alias("_net"), F.sum("profit").alias("_profit")
    )
    month = Window.partitionBy("order_month_year")
    return cells.select(
        "order_month_year",
        "discount_pct",
        "total_orders",
        money("_net").alias("net_revenue_after_discount"),
        money("_profit").alias("total_profit"),
        pct("_profit", "_net").alias("profit_margin_pct"),
        pct("total_orders", F.sum("total_orders").over(month)).alias("order_share_pct"),
    )


def value_band(net):
    """Lower bound of the order-value band holding ``net``."""
    expr = None
    for low in reversed(VALUE_BANDS):
        cond = net >= low
        expr = F.when(cond, F.lit(low)) if expr is None else expr.when(cond, F.lit(low))
    return money(expr)


def order_value_distribution(clean: DataFrame) -> DataFrame:
    """Orders and revenue per discount level and order-value band, with the band's share."""
    cells = (
        clean.withColumn("band_low", value_band(F.col("net_sales")))
        .groupBy("discount_pct", "band_low")
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("net_sales").alias("_net"))
    )
    level = Window.partitionBy("discount_pct")
    return cells.select(
        "discount_pct",
        "band_low",
        "total_orders",
        money("_net").alias("net_revenue_after_discount"),
        pct("total_orders", F.sum("total_orders").over(level)).alias("order_share_pct"),
    )


def category_discount_rollup(clean: DataFrame) -> DataFrame:
    """Subtotals over category, sub-category and discount level, every rollup level and a grand total.

    Orders are summed at the finest level first; the rollup then expands
    only that small aggregate.  ``level`` counts the grouped columns, so a
    real NULL key is told apart from a rolled-up one.
    """
    finest = clean.groupBy("category", "sub_category", "discount_pct").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("net_sales").alias("_net"), F.sum("profit").alias("_profit")
    )
    rolled = finest.rollup("category", "sub_category", "discount_pct").agg(
        F.grouping_id().alias("_gid"),
        F.sum("_orders").alias("total_orders"),
        F.sum("_net").alias("_net"),
        F.sum("_profit").alias("_profit"),
    )
    return rolled.select(
        (F.lit(3) - F.bit_count("_gid")).cast("int").alias("level"),
        "category",
        "sub_category",
        "discount_pct",
        "total_orders",
        money("_net").alias("net_revenue_after_discount"),
        money("_profit").alias("total_profit"),
        pct("_profit", "_net").alias("profit_margin_pct"),
    )


def region_category_pivot(clean: DataFrame) -> DataFrame:
    """Net revenue per region, one column per usual discount level, plus other levels and total.

    A conditional sum per column pivots in the same single aggregation,
    without a separate pass to find the pivot values.
    """
    d = F.col("discount_pct")
    cols = [money(F.sum(F.when(d == level, F.col("net_sales")))).alias(f"net_{level}") for level in PIVOT_LEVELS]
    other = ~d.isin(*[Decimal(level) for level in PIVOT_LEVELS])
    return clean.groupBy("region").agg(
        *cols,
        money(F.sum(F.when(other, F.col("net_sales")))).alias("net_other"),
        money(F.sum("net_sales")).alias("net_total"),
    )


def top_products_by_revenue(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling products of each category by net revenue.

    The rank filter plans as a window group limit before the shuffle, so a
    category with very many products sends at most k rows per task.
    """
    products = clean.groupBy("category", "sub_category", "product_name").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("net_sales").alias("_net"), F.sum("profit").alias("_profit")
    )
    w = Window.partitionBy("category").orderBy(
        F.desc("_net"), F.desc("total_orders"), F.asc_nulls_last("sub_category"), F.asc_nulls_last("product_name")
    )
    return (
        products.withColumn("product_rank", F.row_number().over(w))
        .filter(F.col("product_rank") <= k)
        .select(
            "category",
            F.col("product_rank").cast("int").alias("product_rank"),
            "sub_category",
            "product_name",
            "total_orders",
            money("_net").alias("net_revenue_after_discount"),
            money("_profit").alias("total_profit"),
            pct("_profit", "_net").alias("profit_margin_pct"),
        )
    )


def negative_profit_orders(clean: DataFrame) -> DataFrame:
    """Loss-making orders per category and discount level, with their share of the group's orders."""
    loss = F.col("profit") < 0
    return (
        clean.groupBy("category", "discount_pct")
        .agg(
            F.count_if(loss).alias("loss_orders"),
            F.count(F.lit(1)).alias("_orders"),
            F.sum(F.when(loss, F.col("net_sales"))).alias("_loss_net"),
            F.sum(F.when(loss, F.col("profit"))).alias("_loss"),
        )
        .filter(F.col("loss_orders") > 0)
        .select(
            "category",
            "discount_pct",
            "loss_orders",
            money("_loss_net").alias("loss_revenue"),
            money("_loss").alias("total_loss"),
            pct("loss_orders", "_orders").alias("share_of_orders_pct"),
        )
    )


def stated_vs_effective_discount(clean: DataFrame) -> DataFrame:
    """Stated discount against the discount actually given, from gross and net sales."""
    per_level = clean.groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("gross_sales").alias("_gross"), F.sum("net_sales").alias("_net")
    )
    effective = pct(F.col("_gross") - F.col("_net"), "_gross")
    return per_level.select(
        "discount_pct",
        "total_orders",
        money("_gross").alias("gross_revenue_before_discount"),
        money("_net").alias("net_revenue_after_discount"),
        effective.alias("effective_discount_pct"),
        money(effective - F.col("discount_pct")).alias("discount_gap_pct"),
    )


def discount_effect_by_subcategory(clean: DataFrame) -> DataFrame:
    """Per sub-category, undiscounted against discounted orders on order value and margin."""
    plain = F.col("discount_pct") == 0
    disc = F.col("discount_pct") > 0
    cells = clean.groupBy("category", "sub_category").agg(
        F.count_if(plain).alias("plain_orders"),
        F.count_if(disc).alias("discounted_orders"),
        F.sum(F.when(plain, F.col("net_sales"))).alias("_p_net"),
        F.sum(F.when(plain, F.col("profit"))).alias("_p_profit"),
        F.sum(F.when(disc, F.col("net_sales"))).alias("_d_net"),
        F.sum(F.when(disc, F.col("profit"))).alias("_d_profit"),
    )
    plain_margin = pct("_p_profit", "_p_net")
    disc_margin = pct("_d_profit", "_d_net")
    return cells.select(
        "category",
        "sub_category",
        "plain_orders",
        "discounted_orders",
        ratio2("_p_net", "plain_orders").alias("plain_avg_order_value"),
        ratio2("_d_net", "discounted_orders").alias("discounted_avg_order_value"),
        plain_margin.alias("plain_margin_pct"),
        disc_margin.alias("discounted_margin_pct"),
        money(plain_margin - disc_margin).alias("margin_drop_pct"),
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over ``order_records``.

DISCOUNT_MIX_BY_MONTH_SQL = with_clean(
    f"""
SELECT order_month_year, discount_pct, count(*) AS total_orders,
  {sql_money('sum(net_sales)')} AS net_revenue_after_discount, {sql_money('sum(profit)')} AS total_profit,
  {sql_pct('sum(profit)', 'sum(net_sales)')} AS profit_margin_pct,
  {sql_pct('count(*)', 'sum(count(*)) OVER (PARTITION BY order_month_year)')} AS order_share_pct
FROM clean GROUP BY order_month_year, discount_pct"""
)

_BAND_SQL = "CAST(CASE " + " ".join(f"WHEN net_sales >= {b} THEN {b}" for b in reversed(VALUE_BANDS)) + " END AS DECIMAL(38,2))"

ORDER_VALUE_DISTRIBUTION_SQL = with_clean(
    f"""
SELECT discount_pct, {_BAND_SQL} AS band_low, count(*) AS total_orders,
  {sql_money('sum(net_sales)')} AS net_revenue_after_discount,
  {sql_pct('count(*)', 'sum(count(*)) OVER (PARTITION BY discount_pct)')} AS order_share_pct
FROM clean GROUP BY discount_pct, {_BAND_SQL}"""
)

CATEGORY_DISCOUNT_ROLLUP_SQL = with_clean(
    f"""
SELECT CAST(3 - (grouping(category) + grouping(sub_category) + grouping(discount_pct)) AS INTEGER) AS level,
  category, sub_category, discount_pct, count(*) AS total_orders,
  {sql_money('sum(net_sales)')} AS net_revenue_after_discount, {sql_money('sum(profit)')} AS total_profit,
  {sql_pct('sum(profit)', 'sum(net_sales)')} AS profit_margin_pct
FROM clean GROUP BY ROLLUP (category, sub_category, discount_pct)"""
)

REGION_CATEGORY_PIVOT_SQL = with_clean(
    "SELECT region, "
    + ", ".join(f"CAST(sum(net_sales) FILTER (WHERE discount_pct = {v}) AS DECIMAL(38,2)) AS net_{v}" for v in PIVOT_LEVELS)
    + ", CAST(sum(net_sales) FILTER (WHERE discount_pct NOT IN ("
    + ", ".join(str(v) for v in PIVOT_LEVELS)
    + ")) AS DECIMAL(38,2)) AS net_other, CAST(sum(net_sales) AS DECIMAL(38,2)) AS net_total FROM clean GROUP BY region"
)

TOP_PRODUCTS_BY_REVENUE_SQL = with_clean(
    f"""
SELECT category, CAST(product_rank AS INTEGER) AS product_rank, sub_category, product_name, total_orders,
  CAST(net AS DECIMAL(38,2)) AS net_revenue_after_discount, CAST(profit AS DECIMAL(38,2)) AS total_profit,
  {sql_pct('profit', 'net')} AS profit_margin_pct
FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY net DESC, total_orders DESC,
                               sub_category ASC NULLS LAST, product_name ASC NULLS LAST) AS product_rank
  FROM (SELECT category, sub_category, product_name, count(*) AS total_orders, sum(net_sales) AS net, sum(profit) AS profit
        FROM clean GROUP BY 1, 2, 3) p) r
WHERE product_rank <= 10"""
)

NEGATIVE_PROFIT_ORDERS_SQL = with_clean(
    f"""
SELECT category, discount_pct, count(*) FILTER (WHERE profit < 0) AS loss_orders,
  CAST(sum(net_sales) FILTER (WHERE profit < 0) AS DECIMAL(38,2)) AS loss_revenue,
  CAST(sum(profit) FILTER (WHERE profit < 0) AS DECIMAL(38,2)) AS total_loss,
  {sql_pct('count(*) FILTER (WHERE profit < 0)', 'count(*)')} AS share_of_orders_pct
FROM clean GROUP BY category, discount_pct HAVING count(*) FILTER (WHERE profit < 0) > 0"""
)

STATED_VS_EFFECTIVE_DISCOUNT_SQL = with_clean(
    f"""
SELECT discount_pct, count(*) AS total_orders, {sql_money('sum(gross_sales)')} AS gross_revenue_before_discount,
  {sql_money('sum(net_sales)')} AS net_revenue_after_discount,
  {sql_pct('sum(gross_sales) - sum(net_sales)', 'sum(gross_sales)')} AS effective_discount_pct,
  CAST({sql_pct('sum(gross_sales) - sum(net_sales)', 'sum(gross_sales)')} - discount_pct AS DECIMAL(38,2)) AS discount_gap_pct
FROM clean GROUP BY discount_pct"""
)

DISCOUNT_EFFECT_BY_SUBCATEGORY_SQL = with_clean(
    f"""
SELECT category, sub_category, plain_orders, discounted_orders,
  {r2('p_net', 'plain_orders')} AS plain_avg_order_value,
  {r2('d_net', 'discounted_orders')} AS discounted_avg_order_value,
  {sql_pct('p_profit', 'p_net')} AS plain_margin_pct,
  {sql_pct('d_profit', 'd_net')} AS discounted_margin_pct,
  CAST({sql_pct('p_profit', 'p_net')} - {sql_pct('d_profit', 'd_net')} AS DECIMAL(38,2)) AS margin_drop_pct
FROM (
  SELECT category, sub_category,
    count(*) FILTER (WHERE discount_pct = 0) AS plain_orders, count(*) FILTER (WHERE discount_pct > 0) AS discounted_orders,
    sum(net_sales) FILTER (WHERE discount_pct = 0) AS p_net, sum(profit) FILTER (WHERE discount_pct = 0) AS p_profit,
    sum(net_sales) FILTER (WHERE discount_pct > 0) AS d_net, sum(profit) FILTER (WHERE discount_pct > 0) AS d_profit
  FROM clean GROUP BY category, sub_category) c"""
)


def lower_median(values: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Per group, the value at rank ceil(n/2) in ascending order (the lower median).

    Values are first counted per (group, value), so a group with very many
    rows is reduced to its distinct values before the running count that
    finds the middle rank; no group's rows are collected in one place.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    running = counts.withColumn("_upto", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*keys))
    )
    return (
        running.filter(F.col("_upto") >= F.ceil(F.col("_n") / 2))
        .groupBy(*keys)
        .agg(F.min(value).alias(out))
    )


def _join_on_groups(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join on group keys where NULL matches NULL (NULL is a group of its own)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def margin_outlier_orders(clean: DataFrame, threshold: int = 5) -> DataFrame:
    """Orders whose margin is far from typical for their category and discount level.

    Typical is the group's lower median; far is more than ``threshold``
    median absolute deviations (MAD) away.  NULL category is a group.
    """
    keys = ["category", "discount_pct"]
    orders = clean.filter(F.col("profit_margin_pct").isNotNull())
    med = lower_median(orders, keys, "profit_margin_pct", "group_median")
    dev = _join_on_groups(orders, med, keys).withColumn(
        "_abs_dev", F.abs(F.col("profit_margin_pct") - F.col("group_median"))
    )
    mad = lower_median(dev, keys, "_abs_dev", "group_mad")
    return (
        _join_on_groups(dev, mad, keys)
        .filter((F.col("group_mad") > 0) & (F.col("_abs_dev") > F.col("group_mad") * threshold))
        .select(
            "order_id",
            "category",
            "discount_pct",
            "profit_margin_pct",
            money("group_median").alias("group_median"),
            money("group_mad").alias("group_mad"),
            ratio2(F.col("profit_margin_pct") - F.col("group_median"), "group_mad").alias("deviation"),
        )
    )


PRODUCT_KEY = ["category", "sub_category", "product_name"]


def discount_uplift_estimate(clean: DataFrame) -> DataFrame:
    """Per category and discount level, the change in net revenue and profit per order against no discount.

    Only products sold both at that level and undiscounted count.  Each
    product's difference of means is weighted by its orders at the level,
    so the estimate is (sum of level sales - sum over products of level
    orders x undiscounted mean) / level orders, computed in high-precision
    decimals and rounded once.
    """
    cells = clean.groupBy(*PRODUCT_KEY, "discount_pct").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("net_sales").alias("_net"), F.sum("profit").alias("_profit")
    )
    base = cells.filter(F.col("discount_pct") == 0).select(
        *[F.col(c).alias(f"_b_{c}") for c in PRODUCT_KEY],
        F.col("_orders").alias("_b_orders"),
        F.col("_net").alias("_b_net"),
        F.col("_profit").alias("_b_profit"),
    )
    same_product = [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in PRODUCT_KEY]
    paired = cells.filter(F.col("discount_pct") > 0).join(base, same_product[0] & same_product[1] & same_product[2])
    hi = "decimal(38,18)"
    base_net = (F.col("_b_net").cast(hi) / F.col("_b_orders")).cast(hi)
    base_profit = (F.col("_b_profit").cast(hi) / F.col("_b_orders")).cast(hi)
    per_category = paired.groupBy("category", "discount_pct").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("_orders").alias("orders"),
        F.sum(F.col("_net").cast(hi) - (F.col("_orders") * base_net).cast(hi)).alias("_rev"),
        F.sum(F.col("_profit").cast(hi) - (F.col("_orders") * base_profit).cast(hi)).alias("_prof"),
    )
    return per_category.select(
        "category",
        "discount_pct",
        "products",
        F.col("orders").cast("bigint"),
        money(F.round((F.col("_rev") / F.col("orders")).cast(hi), 2)).alias("revenue_uplift"),
        money(F.round((F.col("_prof") / F.col("orders")).cast(hi), 2)).alias("profit_uplift"),
    )


MARGIN_OUTLIER_ORDERS_SQL = with_clean(
    f"""
, o AS (SELECT * FROM clean WHERE profit_margin_pct IS NOT NULL),
m AS (SELECT category, discount_pct, quantile_disc(profit_margin_pct, 0.5) AS med FROM o GROUP BY ALL),
d AS (SELECT o.*, m.med, abs(o.profit_margin_pct - m.med) AS ad FROM o JOIN m
      ON o.category IS NOT DISTINCT FROM m.category AND o.discount_pct = m.discount_pct),
a AS (SELECT category, discount_pct, quantile_disc(ad, 0.5) AS mad FROM d GROUP BY ALL)
SELECT d.order_id, d.category, d.discount_pct, d.profit_margin_pct, CAST(d.med AS DECIMAL(38,2)) AS group_median,
  CAST(a.mad AS DECIMAL(38,2)) AS group_mad, {r2('d.profit_margin_pct - d.med', 'a.mad')} AS deviation
FROM d JOIN a ON d.category IS NOT DISTINCT FROM a.category AND d.discount_pct = a.discount_pct
WHERE a.mad > 0 AND d.ad > 5 * a.mad"""
)


PROMOTION_LEVELS = [0, 5, 10, 15, 20]


def segment_discount_policy(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Per customer segment, the usual discount level with the best profit per order, and its gain over no discount."""
    per_customer = clean.where(F.col("discount_pct").isin(PROMOTION_LEVELS)).groupBy("customer_key", "discount_pct").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("net_sales").alias("_net"), F.sum("profit").alias("_profit")
    )
    levels = per_customer.join(segments.select("customer_key", "customer_segment"), "customer_key").groupBy("customer_segment", "discount_pct").agg(
        F.sum("_n").alias("total_orders"), F.sum("_net").alias("_net"), F.sum("_profit").alias("_profit")
    )
    measured = levels.select(
        "customer_segment",
        "discount_pct",
        "total_orders",
        ratio2("_net", "total_orders").alias("avg_order_value"),
        ratio2("_profit", "total_orders").alias("avg_profit_per_order"),
        pct("_profit", "_net").alias("profit_margin_pct"),
    )
    best = F.max_by(F.struct("*"), F.struct("avg_profit_per_order", -F.col("discount_pct")))
    undiscounted = F.max(F.when(F.col("discount_pct") == 0, F.col("avg_profit_per_order")))
    return (
        measured.groupBy("customer_segment")
        .agg(best.alias("_best"), undiscounted.alias("undiscounted_profit_per_order"))
        .select(
            "customer_segment",
            F.col("_best.discount_pct").alias("best_discount_pct"),
            *[f"_best.{c}" for c in ("total_orders", "avg_order_value", "avg_profit_per_order", "profit_margin_pct")],
            "undiscounted_profit_per_order",
            money(F.col("_best.avg_profit_per_order") - F.col("undiscounted_profit_per_order")).alias("profit_gain_per_order"),
        )
    )


FEWEST_CUSTOMERS = 30


def discount_margin_confidence(clean: DataFrame) -> DataFrame:
    """Each discount level's profit margin and its change from no discount, with 95% ranges over customers.

    A customer's orders stand or fall together, so the ranges come from each
    customer's share in the error of the margin.
    """
    cells = clean.groupBy("discount_pct", "customer_key").agg(
        F.sum("profit").cast("double").alias("_p"), F.sum("net_sales").cast("double").alias("_n"), F.count(F.lit(1)).alias("_orders")
    ).checkpoint(eager=True)
    levels = cells.groupBy("discount_pct").agg(
        F.sum("_orders").alias("total_orders"),
        F.count(F.lit(1)).alias("total_customers"),
        F.try_divide(100 * F.sum("_p"), F.sum("_n")).alias("profit_margin_pct"),
        F.sum("_n").alias("_net"),
    )
    errors = cells.join(levels.select("discount_pct", "profit_margin_pct", "_net"), "discount_pct").select(
        "discount_pct", "customer_key", F.try_divide(100 * F.col("_p") - F.col("profit_margin_pct") * F.col("_n"), F.col("_net")).alias("_e")
    )
    none = errors.where("discount_pct = 0").select("customer_key", F.col("_e").alias("_e0"))
    spread = errors.join(none, "customer_key", "left").groupBy("discount_pct").agg(
        F.sum(F.col("_e") ** 2).alias("_ee"), F.sum(F.col("_e") * F.coalesce("_e0", F.lit(0.0))).alias("_both")
    )
    base = levels.where("discount_pct = 0").agg(F.max("profit_margin_pct").alias("_m0")).crossJoin(none.agg(F.sum(F.col("_e0") ** 2).alias("_ee0")))
    change = F.when(F.col("discount_pct") != 0, F.col("profit_margin_pct") - F.col("_m0"))
    reach = 1.96 * F.sqrt(F.greatest(F.col("_ee") + F.col("_ee0") - 2 * F.col("_both"), F.lit(0.0)))
    finding = F.when(F.col("change_low").isNull(), None).when(F.col("total_customers") < FEWEST_CUSTOMERS, "too few").when(F.col("change_low") > 0, "higher")
    return levels.join(spread, "discount_pct").crossJoin(F.broadcast(base)).select(
        "discount_pct",
        "total_orders",
        "total_customers",
        "profit_margin_pct",
        (F.col("profit_margin_pct") - 1.96 * F.sqrt("_ee")).alias("margin_low"),
        (F.col("profit_margin_pct") + 1.96 * F.sqrt("_ee")).alias("margin_high"),
        change.alias("margin_change"),
        (change - reach).alias("change_low"),
        (change + reach).alias("change_high"),
    ).withColumn("finding", finding.when(F.col("change_high") < 0, "lower").otherwise("unclear"))
