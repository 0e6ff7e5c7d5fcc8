"""Data-quality reports over the raw and clean order tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.numeric import money
from orderlens.functions.sqltext import with_clean
from orderlens.operators.cleaning import (
    REST_ORDER_SQL,
    duplicate_rank_order,
    rejected_orders,
    valid_orders,
)
from orderlens.operators.reports import expected_sales
from orderlens.schema import RAW_COLUMNS, RAW_SCHEMA


def rejected_order_rows(raw: DataFrame) -> DataFrame:
    """Every raw row failing validation, repeats kept, with the first rule it breaks."""
    return rejected_orders(raw)


def duplicate_order_report(raw: DataFrame) -> DataFrame:
    """Order ids with two or more valid rows: copies, distinct versions, and the kept row.

    Exact copies are combined on the map side first; the per-order window then
    sees one row per distinct version, so even a much-repeated order id is
    small by the time it is ranked.
    """
    versions = valid_orders(raw).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_order = Window.partitionBy("order_id")
    ranked = (
        versions.withColumn("copies", F.sum("_copies").over(per_order))
        .withColumn("distinct_versions", F.count(F.lit(1)).over(per_order))
        .withColumn("_rn", F.row_number().over(per_order.orderBy(*duplicate_rank_order())))
    )
    return ranked.filter((F.col("_rn") == 1) & (F.col("copies") >= 2)).select(
        "order_id",
        F.col("copies").cast("bigint"),
        F.col("distinct_versions").cast("bigint"),
        (F.col("distinct_versions") > 1).alias("conflicting"),
        F.col("order_date").alias("kept_order_date"),
        F.trim("customer_name").alias("kept_customer_name"),
    )


def formula_mismatch_orders(clean: DataFrame) -> DataFrame:
    """Clean orders whose net sales differ from quantity x price less discount by over a cent."""
    expected = expected_sales()
    gap = money(F.abs(F.col("net_sales") - expected))
    return clean.select(
        "order_id",
        "order_date",
        "customer_key",
        "quantity",
        "unit_price",
        "discount_pct",
        "net_sales",
        expected.alias("expected_sales"),
        gap.alias("gap"),
    ).filter(F.col("gap") > Decimal("0.01"))


def data_quality_profile(raw: DataFrame) -> DataFrame:
    """Nulls, blanks, untrimmed values, distinct values and range of every raw column.

    Counts, minima and maxima come from one pass.  Distinct counts unpivot
    the columns to (column, value) pairs combined on the map side, so a
    column with few values never ships more than those values.
    """
    stats = []
    for f in RAW_SCHEMA.fields:
        c = F.col(f.name)
        text = isinstance(f.dataType, T.StringType)
        stats += [
            F.count_if(c.isNull()).alias(f"{f.name}__nulls"),
            (F.count_if(F.trim(c) == "") if text else F.lit(0).cast("bigint")).alias(f"{f.name}__blanks"),
            (F.count_if(c.startswith(" ") | c.endswith(" ")) if text else F.lit(0).cast("bigint")).alias(
                f"{f.name}__untrimmed"
            ),
            F.min(c).cast("string").alias(f"{f.name}__min"),
            F.max(c).cast("string").alias(f"{f.name}__max"),
        ]
    one_row = raw.agg(F.count(F.lit(1)).alias("row_count"), *stats)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"{name}__nulls").alias("null_count"),
                    F.col(f"{name}__blanks").alias("blank_count"),
                    F.col(f"{name}__untrimmed").alias("untrimmed_count"),
                    F.col(f"{name}__min").alias("min_value"),
                    F.col(f"{name}__max").alias("max_value"),
                )
                for name in RAW_COLUMNS
            ]
        )
    ).alias("_c")
    profile = one_row.select("row_count", per_column).select("row_count", "_c.*")
    pairs = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("value")) for n in RAW_COLUMNS])
        ).alias("_p")
    ).select("_p.*")
    distinct = (
        pairs.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.lit(1).alias("_one"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    return profile.join(distinct, "column_name", "left").select(
        "column_name",
        "row_count",
        "null_count",
        "blank_count",
        "untrimmed_count",
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        "min_value",
        "max_value",
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over ``order_records``.

_VALID = """order_id IS NOT NULL AND order_date IS NOT NULL AND customer_name IS NOT NULL
  AND quantity IS NOT NULL AND unit_price IS NOT NULL AND discount IS NOT NULL
  AND sales IS NOT NULL AND profit IS NOT NULL
  AND quantity > 0 AND unit_price >= 0 AND discount BETWEEN 0 AND 100 AND sales >= 0"""

REJECTED_ORDER_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN order_id IS NULL THEN 'null order_id' WHEN order_date IS NULL THEN 'null order_date'
    WHEN customer_name IS NULL THEN 'null customer_name' WHEN quantity IS NULL THEN 'null quantity'
    WHEN unit_price IS NULL THEN 'null unit_price' WHEN discount IS NULL THEN 'null discount'
    WHEN sales IS NULL THEN 'null sales' WHEN profit IS NULL THEN 'null profit'
    WHEN quantity <= 0 THEN 'quantity not positive' WHEN unit_price < 0 THEN 'negative unit_price'
    WHEN NOT (discount BETWEEN 0 AND 100) THEN 'discount out of range' WHEN sales < 0 THEN 'negative sales'
  END AS reason FROM order_records) r
WHERE reason IS NOT NULL"""

_ALL = ", ".join(RAW_COLUMNS)
DUPLICATE_ORDER_REPORT_SQL = f"""
SELECT order_id, copies, distinct_versions, distinct_versions > 1 AS conflicting,
  order_date AS kept_order_date, trim(customer_name, ' ') AS kept_customer_name
FROM (
  SELECT *, sum(n) OVER (PARTITION BY order_id) AS copies, count(*) OVER (PARTITION BY order_id) AS distinct_versions,
    row_number() OVER (PARTITION BY order_id ORDER BY order_date ASC, customer_name ASC, {REST_ORDER_SQL}) AS rn
  FROM (SELECT {_ALL}, count(*) AS n FROM order_records WHERE {_VALID} GROUP BY ALL) v) r
WHERE rn = 1 AND copies >= 2"""

FORMULA_MISMATCH_ORDERS_SQL = with_clean(
    """
SELECT order_id, order_date, customer_key, quantity, unit_price, discount_pct, net_sales,
  CAST(round(gross_sales * (100 - discount_pct) * 0.01, 2) AS DECIMAL(38,2)) AS expected_sales,
  CAST(abs(net_sales - round(gross_sales * (100 - discount_pct) * 0.01, 2)) AS DECIMAL(38,2)) AS gap
FROM clean WHERE abs(net_sales - round(gross_sales * (100 - discount_pct) * 0.01, 2)) > 0.01"""
)

