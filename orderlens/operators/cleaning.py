"""Validation, deduplication, trimming and enrichment of raw orders.

``clean_orders`` turns the raw order table into one clean row per order id,
the base of every report.  Validation runs before deduplication, so an invalid
row never hides a valid copy of the same order.  Among valid copies the kept
row is the first under a total order: earliest date, then lowest untrimmed
name in binary order, then the remaining raw columns ascending with NULLs
last, so the result never depends on how the input is split or ordered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import money, pct
from orderlens.functions.sqltext import pct as sql_pct
from orderlens.functions.text import customer_key, trim_spaces
from orderlens.schema import CLEAN_COLUMNS, RAW_COLUMNS, TEXT_COLUMNS

# Validation rules in the order they are checked: (reason, test that fails the row).
REQUIRED_COLUMNS = [
    "order_id",
    "order_date",
    "customer_name",
    "quantity",
    "unit_price",
    "discount",
    "sales",
    "profit",
]


def validation_rules() -> list[tuple[str, Column]]:
    """Each rule as (reason, condition that breaks it), first rule first."""
    rules = [(f"null {c}", F.col(c).isNull()) for c in REQUIRED_COLUMNS]
    rules += [
        ("quantity not positive", F.col("quantity") <= 0),
        ("negative unit_price", F.col("unit_price") < 0),
        ("discount out of range", ~F.col("discount").between(0, 100)),
        ("negative sales", F.col("sales") < 0),
    ]
    return rules


def is_valid() -> Column:
    """True for a raw row that passes every rule (NULL-safe)."""
    checks = [F.col(c).isNotNull() for c in REQUIRED_COLUMNS] + [
        F.col("quantity") > 0,
        F.col("unit_price") >= 0,
        F.col("discount").between(0, 100),
        F.col("sales") >= 0,
    ]
    return reduce(lambda a, b: a & b, checks)


def first_failed_rule() -> Column:
    """The reason of the first rule a raw row breaks, NULL for a valid row."""
    expr = None
    for reason, broken in validation_rules():
        expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
    return expr


def valid_orders(raw: DataFrame) -> DataFrame:
    """Raw rows passing the null and range checks; the filter reaches the scan."""
    return raw.filter(is_valid())


def rejected_orders(raw: DataFrame) -> DataFrame:
    """Raw rows failing validation, with the first rule each breaks."""
    return raw.select(*RAW_COLUMNS, first_failed_rule().alias("reason")).filter(F.col("reason").isNotNull())


def duplicate_rank_order() -> list[Column]:
    """Total order among copies of one order id: the first row is kept."""
    rest = [c for c in RAW_COLUMNS if c not in ("order_id", "order_date", "customer_name")]
    return [F.col("order_date").asc(), F.col("customer_name").asc()] + [F.col(c).asc_nulls_last() for c in rest]


def deduplicate_orders(valid: DataFrame) -> DataFrame:
    """One row per order id, the first under ``duplicate_rank_order``.

    A ``row_number() == 1`` filter plans as a window group limit on both sides
    of the shuffle on order_id, so copies are dropped before they move.
    """
    w = Window.partitionBy("order_id").orderBy(*duplicate_rank_order())
    return valid.withColumn("_copy_rank", F.row_number().over(w)).filter(F.col("_copy_rank") == 1).drop("_copy_rank")


def normalize_orders(df: DataFrame) -> DataFrame:
    """Trim the text columns (case is kept) and derive the customer key."""
    trimmed = {c: trim_spaces(c) for c in TEXT_COLUMNS}
    return df.withColumns(trimmed).withColumn("customer_key", customer_key("customer_name"))


def enrich_orders(df: DataFrame) -> DataFrame:
    """Gross sales, discount amount, margin and calendar parts."""
    gross = money(F.col("quantity") * F.col("unit_price"))
    return df.select(
        "order_id",
        "order_date",
        "customer_key",
        "customer_name",
        "region",
        "city",
        "category",
        "sub_category",
        "product_name",
        "payment_mode",
        "quantity",
        F.col("unit_price").cast("decimal(14,2)").alias("unit_price"),
        F.col("discount").cast("decimal(5,2)").alias("discount_pct"),
        gross.alias("gross_sales"),
        money(gross - F.col("sales")).alias("discount_amount"),
        F.col("sales").cast("decimal(16,2)").alias("net_sales"),
        F.col("profit").cast("decimal(16,2)").alias("profit"),
        pct("profit", "sales").alias("profit_margin_pct"),
        F.year("order_date").cast("int").alias("order_year"),
        F.month("order_date").cast("int").alias("order_month"),
        F.date_format("order_date", "yyyy-MM").alias("order_month_year"),
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Validate, deduplicate, trim and enrich raw orders: one row per order id."""
    out = enrich_orders(normalize_orders(deduplicate_orders(valid_orders(raw))))
    return out.select(*CLEAN_COLUMNS)


REST_ORDER_SQL = ", ".join(
    f"{c} ASC NULLS LAST" for c in RAW_COLUMNS if c not in ("order_id", "order_date", "customer_name")
)
_TRIMMED = ",\n    ".join(f"trim({c}, ' ') AS {c}" for c in TEXT_COLUMNS)

# Expected-result SQL (DuckDB) for the clean order table over ``order_records``.
CLEAN_ORDERS_SQL = f"""
SELECT
    order_id,
    order_date,
    md5(lower(customer_name)) AS customer_key,
    customer_name, region, city, category, sub_category, product_name, payment_mode,
    quantity,
    CAST(unit_price AS DECIMAL(14,2)) AS unit_price,
    CAST(discount AS DECIMAL(5,2)) AS discount_pct,
    CAST(quantity * unit_price AS DECIMAL(38,2)) AS gross_sales,
    CAST(quantity * unit_price - sales AS DECIMAL(38,2)) AS discount_amount,
    CAST(sales AS DECIMAL(16,2)) AS net_sales,
    CAST(profit AS DECIMAL(16,2)) AS profit,
    {sql_pct('profit', 'sales')} AS profit_margin_pct,
    CAST(year(order_date) AS INTEGER) AS order_year,
    CAST(month(order_date) AS INTEGER) AS order_month,
    strftime(order_date, '%Y-%m') AS order_month_year
FROM (
    SELECT
    order_id, order_date, quantity, unit_price, discount, sales, profit,
    {_TRIMMED}
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY order_date ASC, customer_name ASC, {REST_ORDER_SQL}
        ) AS rn
        FROM order_records
        WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND customer_name IS NOT NULL
          AND quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL
          AND sales IS NOT NULL AND profit IS NOT NULL
          AND quantity > 0 AND unit_price >= 0 AND discount BETWEEN 0 AND 100 AND sales >= 0
    ) ranked
    WHERE rn = 1
) kept
"""
