"""The fourteen published datasets, their SQL views and their export.

Every dataset is built from one stored clean order table.  Customer segments
are computed and stored once, and the feature view is a projection of them, so
the fourteen outputs share their expensive parts.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import reports, segments
from orderlens.operators.customers import FEATURE_COLUMNS
from orderlens.session import keep

VIEW_NAMES = [
    "vw_ecommerce_sales_clean",
    "vw_sales_formula_check",
    "vw_category_performance",
    "vw_discount_analysis_by_level",
    "vw_discount_analysis_by_category",
    "vw_discount_analysis_by_product",
    "vw_monthly_sales_trend",
    "vw_payment_mode_analysis",
    "vw_region_performance",
    "vw_customer_features",
    "vw_customer_segments",
    "vw_repeat_customer_summary",
    "vw_customer_segment_summary",
    "vw_discount_by_customer_segment",
]
CLEAN_VIEW = VIEW_NAMES[0]


CSV_OPTIONS = {
    "header": True,
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_datasets(clean: DataFrame) -> dict[str, DataFrame]:
    """All fourteen datasets, keyed by view name, from one stored clean order table.

    Customers are told apart by the 16 bytes that their key spells, which halves
    the key in every shuffle and sorts alike; the datasets show it as text.
    """
    compact = clean.withColumn("customer_key", F.unhex("customer_key"))
    stored_segments = keep(segments.customer_segments(compact), "segments")
    segs = stored_segments.withColumn("customer_key", F.lower(F.hex("customer_key")))
    return {
        "vw_ecommerce_sales_clean": clean,
        "vw_sales_formula_check": reports.sales_formula_check(clean),
        "vw_category_performance": reports.category_performance(compact, stored=True),
        "vw_discount_analysis_by_level": reports.discount_by_level(compact, stored=True),
        "vw_discount_analysis_by_category": reports.discount_by_category(compact, stored=True),
        "vw_discount_analysis_by_product": reports.discount_by_product(compact, stored=True),
        "vw_monthly_sales_trend": reports.monthly_sales_trend(compact, stored=True),
        "vw_payment_mode_analysis": reports.payment_mode_analysis(compact, stored=True),
        "vw_region_performance": reports.region_performance(compact, stored=True),
        "vw_customer_features": segs.select(*FEATURE_COLUMNS),
        "vw_customer_segments": segs,
        "vw_repeat_customer_summary": segments.repeat_customer_summary(segs),
        "vw_customer_segment_summary": segments.customer_segment_summary(segs),
        "vw_discount_by_customer_segment": segments.discount_by_customer_segment(compact, stored_segments),
    }


def register_views(datasets: dict[str, DataFrame]) -> None:
    """Publish each dataset as a temporary view, replacing any older one."""
    for name, df in datasets.items():
        df.createOrReplaceTempView(name)


def publish_tables(datasets: dict[str, DataFrame], out_dir: str, written: dict[str, str] | None = None) -> None:
    """Publish each dataset in the session's catalog, where other sessions and applications find it by name.

    Every run writes new files under ``out_dir`` and then points the names at
    them, so a reader never sees a half-written dataset.  The names last as long
    as the catalog does: use a session with a persistent one.  ``written`` gives
    the folders of datasets that this run has written already.
    """
    written = written or {}
    run = uuid.uuid4().hex
    for name, df in datasets.items():
        path = written.get(name) or f"{out_dir.rstrip('/')}/{name}/{run}"
        if name not in written:
            df.write.parquet(path)
        spark = df.sparkSession
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")


def published_columns(spark: SparkSession, names: list[str]) -> DataFrame:
    """Per published dataset and column: rows and filled values, as another session reads them."""
    other = spark.newSession()
    counted = []
    for name in names:
        columns = other.table(name).columns
        row = other.table(name).agg(F.count(F.lit(1)).alias("row_count"), *[F.count(f"`{c}`").alias(f"_{i}") for i, c in enumerate(columns)])
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("filled_count")) for i, c in enumerate(columns)]))
        counted.append(row.select(F.lit(name).alias("view_name"), "row_count", cells.alias("_c")).select("view_name", "_c.column_name", "row_count", "_c.filled_count"))
    return reduce(DataFrame.unionByName, counted)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per view: its name and the rows a SQL count over it returns."""
    counts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_clean_dataset(clean: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean orders as their dataset under ``out_dir`` (replacing it) and read them back, for the other datasets to start from."""
    path = f"{out_dir.rstrip('/')}/{CLEAN_VIEW}"
    clean.write.mode("overwrite").parquet(path)
    return clean.sparkSession.read.schema(clean.schema).parquet(path)


def export_datasets(datasets: dict[str, DataFrame], out_dir: str, fmt: str = "parquet", written: tuple[str, ...] = ()) -> DataFrame:
    """Write each dataset to ``out_dir/<view name>`` (replacing it) and count what was written.

    Datasets named in ``written`` are in their folders already and only counted.

    CSV follows RFC 4180: a header row, values as they are with their outer
    white space, quotes doubled.  NULL is an empty field, an empty text ``""``.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError("format must be parquet or csv")
    spark = next(iter(datasets.values())).sparkSession
    counts = []
    for name, df in datasets.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.options(**CSV_OPTIONS).csv(path)
            back = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
        else:
            if name not in written:
                writer.parquet(path)
            back = spark.read.parquet(path)
        counts.append(back.select(F.lit(name).alias("dataset"), F.lit(fmt).alias("format")).groupBy("dataset", "format").count())
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    names = spark.createDataFrame([(n, fmt) for n in datasets], "dataset string, format string")
    return (
        names.join(out, ["dataset", "format"], "left")
        .select("dataset", "format", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("row_count"))
    )
