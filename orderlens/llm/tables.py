"""Shared steps of the corpus operators: reading, keeping and looking up rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import scratch_path
from orderlens.sources.tables import read_table

BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the cluster's shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor re-reads the table instead of redoing
    the work, and later readers see only the columns that they ask for.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """Mark a stored narrow table for broadcasting if it has at most BROADCAST_ROWS rows.

    A larger one is left to a shuffled join.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches of a task in slices of a few rows, so that what is made from one stays small."""
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)
