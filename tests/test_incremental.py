"""Incremental merge and streaming ingest end where a full rebuild ends."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import rows_of
from orderlens.operators import cleaning
from orderlens.plans import merge
from orderlens.schema import RAW_COLUMNS
from orderlens.sources import order_files
from orderlens.sources.tables import read_order_file_lines, read_order_messages


def test_merge_in_batches_equals_rebuild_and_rerun_is_noop(spark, small_dir):
    lines = read_order_file_lines(spark, small_dir)
    store = tempfile.mkdtemp(prefix="merge-test-")
    stamps = sorted(r.delivered_at for r in lines.select("delivered_at").distinct().collect())
    for cut in (stamps[len(stamps) // 3], stamps[2 * len(stamps) // 3]):
        merge.apply_order_files(lines.filter(F.col("delivered_at") <= F.lit(cut)), store)
    assert merge.apply_order_files(lines, store) is not None
    assert merge.apply_order_files(lines, store) is None
    rebuilt = cleaning.clean_orders(order_files.load_order_files(lines).select(*RAW_COLUMNS))
    assert rows_of(merge.read_merged_orders(spark, store)) == rows_of(rebuilt)


def _split_messages(spark, small_dir, parts):
    msgs = read_order_messages(spark, small_dir).withColumn("_part", F.pmod(F.col("stream_offset"), F.lit(parts)))
    folder = tempfile.mkdtemp(prefix="messages-")
    for p in range(parts):
        msgs.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return folder
