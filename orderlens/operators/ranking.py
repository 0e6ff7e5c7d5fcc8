"""Exact global ranks and tiles without a single-partition window.

``ntile`` over an unpartitioned window sorts every row in one task.  Here the
rows are range-partitioned on the full sort key (which ends in a unique key,
so large tie groups spread over many ranges), each range is sorted locally,
and a row's global rank is its position in its range plus the number of rows
in all earlier ranges.  The per-range counts are one row per range, so the
offsets table has a proven size bound and is broadcast.

The range assignment comes from sampling, so the positioned rows are
checkpointed to the shared checkpoint folder before the counts are taken:
both then read the same fixed assignment, even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order_by: list[Column], ranges: int | None = None) -> DataFrame:
    """Add ``_rank`` (1-based position under ``order_by``) and ``_n`` (row count).

    ``order_by`` must be a total order (end it with a unique key), so ranks
    are repeatable.  ``ranges`` defaults to the shuffle partition count.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = (
        df.repartitionByRange(max(1, ranges), *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    positioned = positioned.withColumn("_range", F.shiftright("_pos", _LOCAL_BITS)).withColumn(
        "_local", F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    in_order = Window.orderBy("_range")
    offsets = (
        positioned.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_n", F.sum("_rows").over(Window.partitionBy()))
        .select("_range", "_offset", "_n")
    )
    return (
        positioned.join(F.broadcast(offsets), "_range")
        .withColumn("_rank", F.col("_offset") + F.col("_local") + 1)
        .drop("_pos", "_range", "_local", "_offset")
    )


def tile_of(rank: Column, n: Column, tiles: int) -> Column:
    """The ``ntile(tiles)`` bucket of a 1-based rank among ``n`` rows.

    The first ``n mod tiles`` tiles hold one row more than the rest; with
    fewer rows than tiles, row r is in tile r.
    """
    q = F.floor(n / tiles).cast("bigint")
    m = (n % tiles).cast("bigint")
    big = m * (q + 1)
    return (
        F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1)
        .otherwise(m + F.floor((rank - big - 1) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def exact_ntile(df: DataFrame, order_by: list[Column], tiles: int, out: str, ranges: int | None = None) -> DataFrame:
    """Add column ``out``: the tile (1..tiles) of each row under ``order_by``."""
    ranked = global_rank(df, order_by, ranges)
    return ranked.withColumn(out, tile_of(F.col("_rank"), F.col("_n"), tiles)).drop("_rank", "_n")


def exact_ntiles(df: DataFrame, key: str, orders: dict[str, list[Column]], tiles: int, ranges: int | None = None) -> DataFrame:
    """Several exact tiles at once: ``orders`` maps each output column to its sort order.

    Each ordering is range-partitioned and ranked locally as in
    ``global_rank``; the positioned branches are checkpointed together in one
    job, then one broadcast table of per-range offsets (one row per range and
    ordering) turns positions into ranks.  Every sort order must end in the
    unique ``key``.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    branches = None
    for name, order_by in orders.items():
        branch = (
            df.repartitionByRange(max(1, ranges), *order_by)
            .sortWithinPartitions(*order_by)
            .select(key, F.lit(name).alias("_order"), F.monotonically_increasing_id().alias("_pos"))
        )
        branches = branch if branches is None else branches.unionByName(branch)
    positioned = (
        branches.checkpoint(eager=True)
        .withColumn("_range", F.shiftright("_pos", _LOCAL_BITS))
        .withColumn("_local", F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    per_order = Window.partitionBy("_order")
    offsets = (
        positioned.groupBy("_order", "_range")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(F.sum("_rows").over(per_order.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .withColumn("_n", F.sum("_rows").over(per_order))
        .select("_order", "_range", "_offset", "_n")
    )
    tiled = positioned.join(F.broadcast(offsets), ["_order", "_range"]).select(
        key, "_order", tile_of(F.col("_offset") + F.col("_local") + 1, F.col("_n"), tiles).alias("_tile")
    )
    return tiled.groupBy(key).agg(*[F.max(F.when(F.col("_order") == name, F.col("_tile"))).alias(name) for name in orders])
