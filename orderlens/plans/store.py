"""The stored clean order table, laid out for lookups.

Orders are written partitioned by ``order_month_year`` (date lookups prune
whole folders), range-partitioned and sorted by category, discount and order id
(row-group min/max statistics then skip most of a file for those filters),
with Parquet bloom filters on ``order_id`` and ``customer_key`` for point
lookups.

Each write goes to a new version folder and becomes visible only when its
commit marker is written, so a reader never sees a half-written store and a
failed write leaves the previous version current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import customer_key
from orderlens.schema import CLEAN_COLUMNS
from orderlens.sources.tables import read_if_written

BLOOM_COLUMNS = ["order_id", "customer_key"]

# Files are range-partitioned and sorted on this key: a busy month spreads over
# many evenly sized files, each sorted for row-group skipping.
SORT_KEY = ["order_month_year", "category", "discount_pct", "order_id"]


def _commits(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/_commits"


def _version_dir(store_dir: str, version: str) -> str:
    return f"{store_dir.rstrip('/')}/data/version={version}"


def current_version(spark: SparkSession, store_dir: str) -> str | None:
    """The latest committed version, or None for an empty store."""
    marks = read_if_written(spark, _commits(store_dir))
    if marks is None:
        return None
    row = marks.agg(F.max_by("version", "committed_at").alias("v")).first()
    return row.v if row else None


def write_order_store(clean: DataFrame, store_dir: str) -> str:
    """Write clean orders as a new version of the store and commit it; returns the version."""
    spark = clean.sparkSession
    version = f"{uuid.uuid4().hex}"
    writer = (
        clean.select(*CLEAN_COLUMNS)
        .repartitionByRange(*SORT_KEY)
        .sortWithinPartitions(*SORT_KEY)
        .write.mode("overwrite")
        .partitionBy("order_month_year")
    )
    for c in BLOOM_COLUMNS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(_version_dir(store_dir, version))
    spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("committed_at")).write.mode(
        "append"
    ).parquet(_commits(store_dir))
    return version


def read_order_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current version of the store, in clean-order column order."""
    version = current_version(spark, store_dir)
    if version is None:
        raise FileNotFoundError(f"no committed order store under {store_dir}")
    return spark.read.parquet(_version_dir(store_dir, version)).select(*CLEAN_COLUMNS)


def lookup_orders(store: DataFrame, order_ids: DataFrame | list[int]) -> DataFrame:
    """Clean orders whose id is in ``order_ids``, a list or a frame with an ``order_id`` column.

    A list becomes a filter of the scan, which skips files by their statistics
    and bloom filters.

    A semi-join returns each stored order once however often its id is
    asked for; ids without a clean order give no row.
    """
    if isinstance(order_ids, list):
        return store.filter(F.col("order_id").isin(order_ids))
    return store.join(order_ids.select("order_id").distinct(), "order_id", "left_semi")


def customer_order_history(store: DataFrame, name: str) -> DataFrame:
    """All orders of one customer found by name (any case or outer spaces), newest first."""
    key = customer_key(F.lit(name))
    return store.filter(F.col("customer_key") == key).orderBy(F.desc("order_date"), F.desc("order_id"))
