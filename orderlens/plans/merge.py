"""Incremental merge of delivered order files into a persistent order table.

The table keeps, per order id, the raw row that ranks first under the
cleaning order (earliest date, lowest untrimmed name, then the other columns).
Because "keep the first-ranked row" is a minimum, merging is associative and
idempotent: applying files one by one, in batches, twice, or again after a
crash all end in the table a full rebuild gives.  Clean columns are derived
from the stored rows on read with the same projection as ``clean_orders``.

Layout under ``store_dir``:

* ``orders/batch=B/order_range=R`` - winning raw rows of the order-id ranges
  that a batch touched; ranges have a fixed width, so there are more of them as
  orders grow and a nightly batch rewrites only those its orders fall in;
* ``changes/batch=B`` - what each delivery of the batch added to the clean
  table or altered in it, with the values before and after;
* ``loaded/batch=B`` and ``quarantine/batch=B`` - rows loaded and lines rejected;
* ``applied`` - the ledger of (file, delivery) pairs with their batch and the
  ranges it rewrote.

The ledger entry commits a batch.  Files of older batches are never touched, so
a batch that stops before its entry changes nothing and is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.cleaning import deduplicate_orders, enrich_orders, normalize_orders, valid_orders
from orderlens.schema import CLEAN_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from orderlens.session import checkpoint_dir
from orderlens.sources.order_files import parse_order_files
from orderlens.sources.tables import read_if_written

RANGE_IDS = 1_000_000


def _path(store_dir: str, part: str) -> str:
    return f"{store_dir.rstrip('/')}/{part}"


def applied_files(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The ledger of applied (file_name, delivered_at) pairs."""
    return read_if_written(spark, _path(store_dir, "applied"))


def current_ranges(spark: SparkSession, store_dir: str) -> dict[int, str]:
    """The committed batch that holds each order-id range."""
    ledger = applied_files(spark, store_dir)
    if ledger is None:
        return {}
    written = ledger.select("batch", "turn", F.explode("ranges").alias("order_range")).distinct()
    return {r.order_range: r.batch for r in written.groupBy("order_range").agg(F.max_by("batch", "turn").alias("batch")).collect()}


def _stored(spark: SparkSession, store_dir: str, ranges: dict[int, str]) -> DataFrame:
    paths = [_path(store_dir, f"orders/batch={batch}/order_range={r}") for r, batch in ranges.items()]
    return spark.read.schema(RAW_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], RAW_SCHEMA)


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """``parse_order_files`` for every delivery by itself, also of files delivered more than once."""
    mark = "\x1f"
    each = lines.withColumn("file_name", F.concat("file_name", F.lit(mark), F.unix_micros("delivered_at").cast("string")))
    return parse_order_files(each).withColumn("file_name", F.expr(f"substring_index(file_name, '{mark}', size(split(file_name, '{mark}')) - 1)"))


# Columns whose values before and after are kept in the change log.
LOGGED_COLUMNS = {
    "order_date": "date",
    "customer_key": "string",
    "discount_pct": "decimal(5,2)",
    "net_sales": "decimal(16,2)",
    "profit": "decimal(16,2)",
}
CHANGE_SCHEMA = ", ".join(
    ["file_name string", "delivered_at timestamp", "order_id bigint", "change_type string"]
    + [f"{side}_{name} {kind}" for name, kind in LOGGED_COLUMNS.items() for side in ("old", "new")]
    + ["turn int"]
)


def _keep_order() -> Column:
    """A value that is least for the copy of an order that cleaning keeps (NULLs last)."""
    rest = [c for c in RAW_COLUMNS if c not in ("order_id", "order_date", "customer_name")]
    flagged = [x for c in rest for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    return F.struct("order_date", "customer_name", *flagged)


def delivery_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """The clean rows that each delivery in ``incoming`` inserts or updates, given the rows ``stored`` before.

    ``incoming`` holds valid raw rows with ``file_name`` and ``delivered_at``,
    ``stored`` one raw row per order id.  The row kept after a delivery is the
    least one so far, a running minimum over the deliveries of an order id, so
    all deliveries are followed in one pass.  A delivery is logged only if it
    alters a column of the clean table.
    """
    unknown = [F.lit(None).cast("timestamp").alias("delivered_at"), F.lit(None).cast("string").alias("file_name")]
    before = stored.select("order_id", *unknown, _keep_order().alias("_row"))
    arrived = incoming.groupBy("order_id", "delivered_at", "file_name").agg(F.min(_keep_order()).alias("_row"))
    in_turn = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("delivered_at"), F.asc_nulls_first("file_name"))
    best_so_far = F.min("_row").over(in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    kept = before.unionByName(arrived).withColumn("_row", best_so_far).select("order_id", "delivered_at", "file_name", "_row.*")
    # All other clean columns follow from these, so a clean row changes only if one of these does.
    clean = normalize_orders(kept).select(
        "order_id",
        "delivered_at",
        "file_name",
        F.struct("customer_key", F.col("discount").alias("discount_pct"), F.col("sales").alias("net_sales"), *[c for c in RAW_COLUMNS if c not in ("discount", "sales")]).alias("_new"),
    )
    steps = clean.withColumn("_old", F.lag("_new").over(in_turn))
    return steps.filter(F.col("delivered_at").isNotNull() & ~F.col("_new").eqNullSafe(F.col("_old"))).select(
        "file_name",
        "delivered_at",
        "order_id",
        F.when(F.col("_old").isNull(), "insert").otherwise("update").alias("change_type"),
        *[F.col(f"{side}.{c}").alias(f"{side[1:]}_{c}") for c in LOGGED_COLUMNS for side in ("_old", "_new")],
    )


def apply_order_files(lines: DataFrame, store_dir: str, range_ids: int = RANGE_IDS) -> str | None:
    """Apply every file delivery in ``lines`` not yet in the ledger; returns the batch id.

    Returns None when nothing is pending (a rerun is a no-op).
    """
    spark = lines.sparkSession
    checkpoint_dir(spark)
    ledger = applied_files(spark, store_dir)
    pending, turn = lines, 0
    if ledger is not None:
        pending = lines.join(ledger.select("file_name", "delivered_at").distinct(), ["file_name", "delivered_at"], "left_anti")
        turn = ledger.agg(F.max("turn")).first()[0] + 1
    pending = pending.checkpoint(eager=True)
    if pending.isEmpty():
        return None
    batch = uuid.uuid4().hex

    parsed = parse_deliveries(pending).checkpoint(eager=True)
    loaded = parsed.filter(F.col("reason").isNull()).select(*RAW_COLUMNS, "file_name", "line_number", "delivered_at")
    loaded.write.parquet(_path(store_dir, f"loaded/batch={batch}"))
    rejected = parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_number", "delivered_at", "line", "reason")
    rejected.write.parquet(_path(store_dir, f"quarantine/batch={batch}"))

    order_range = F.floor(F.col("order_id") / range_ids).cast("bigint").alias("order_range")
    valid = valid_orders(loaded)
    incoming = valid.select(*RAW_COLUMNS)
    touched = sorted(r.order_range for r in incoming.select(order_range).distinct().collect())
    if touched:
        held = {r: b for r, b in current_ranges(spark, store_dir).items() if r in set(touched)}
        stored = _stored(spark, store_dir, held)
        delivery_changes(valid, stored).withColumn("turn", F.lit(turn)).write.parquet(_path(store_dir, f"changes/batch={batch}"))
        best = deduplicate_orders(incoming.unionByName(stored))
        placed = best.select(*RAW_COLUMNS, order_range).repartition("order_range")
        placed.write.partitionBy("order_range").parquet(_path(store_dir, f"orders/batch={batch}"))

    entry = pending.select("file_name", "delivered_at").distinct()
    entry = entry.select("*", F.lit(batch).alias("batch"), F.lit(turn).alias("turn"), F.lit(touched).cast("array<bigint>").alias("ranges"))
    entry.coalesce(1).write.mode("append").parquet(_path(store_dir, "applied"))
    return batch


def read_merged_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """The merged table as clean orders (one row per order id)."""
    return enrich_orders(normalize_orders(_stored(spark, store_dir, current_ranges(spark, store_dir)))).select(*CLEAN_COLUMNS)


def order_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """The change log: one row per delivery and order id whose clean row it inserted or updated.

    Changes of a batch count once its ledger entry is written, so a run that
    stopped midway leaves no trace here and is logged once when it is repeated.
    ``turn`` numbers the batches: within an order id, changes follow each other
    by turn, delivery time and file name.  A file that reaches the store after
    later deliveries is logged in the turn that applied it.
    """
    ledger = applied_files(spark, store_dir)
    batches = [] if ledger is None else ledger.filter(F.size("ranges") > 0).select("batch").distinct().collect()
    if not batches:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return spark.read.schema(CHANGE_SCHEMA).parquet(*[_path(store_dir, f"changes/batch={b.batch}") for b in batches])


def quarantined_lines(spark: SparkSession, store_dir: str) -> DataFrame | None:
    return read_if_written(spark, _path(store_dir, "quarantine"))
