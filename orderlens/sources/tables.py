"""Readers for the stored input tables.

Each table is a Parquet dataset ``<data_dir>/<name>.parquet``.  Reads declare
their schema by selecting and casting the known columns, so nothing is
inferred and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schema import RAW_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def raw_orders(df: DataFrame) -> DataFrame:
    """Project any frame with the 14 raw columns onto the typed raw schema."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def read_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed raw order table, as loaded."""
    return raw_orders(read_table(spark, data_dir, "order_records"))


def read_order_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files, one row per text line."""
    return read_table(spark, data_dir, "order_file_lines").select(
        F.col("file_name").cast("string"),
        F.col("line_number").cast("int"),
        F.col("delivered_at").cast("timestamp"),
        F.col("line").cast("string"),
    )


def read_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events from the partitioned message log."""
    return read_table(spark, data_dir, "order_messages").select(
        F.col("stream_partition").cast("int"),
        F.col("stream_offset").cast("bigint"),
        F.col("published_at").cast("timestamp"),
        F.col("message_key").cast("string"),
        F.col("payload").cast("string"),
    )
