"""Delivered CSV order files, stored one row per text line.

Each file's first line is its header; the header's display names map to
columns ignoring case, spaces, hyphens and a leading byte-order mark, in any
order.  Fields follow RFC 4180 quoting.  Every step is a column expression
over the lines (regular expressions, ``try_cast``), so files of any size are
parsed in parallel; the only join brings each file's header mapping (one row
per file) to its lines.

A line that does not parse is kept aside with its reason instead of being
dropped silently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.dates import utc_date
from orderlens.schema import DISPLAY_NAMES, RAW_COLUMNS, RAW_SCHEMA

# Lines are matched with a comma put in front, so every field is a comma
# followed by a quoted or plain value (possessive, so long fields match
# without backtracking and no field is ever an empty match).
_FIELD = r',("(?:[^"]++|"")*+"|[^",]*+)'
# A whole (comma-prefixed) line made only of well-formed fields.
_LINE = r'^(?:,(?:"(?:[^"]++|"")*+"|[^",]*+))*+$'

_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def header_key(name: Column) -> Column:
    """Normalised header name: no byte-order mark, spaces or hyphens; lower case."""
    return F.lower(F.regexp_replace(name, "[\\x{FEFF} \\-]", ""))


def _display_key(display: str) -> str:
    return display.replace(" ", "").replace("-", "").lower()


HEADER_KEYS = {col: _display_key(display) for col, display in zip(RAW_COLUMNS, DISPLAY_NAMES)}


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return (Windows line ends)."""
    return F.regexp_replace(line, "\\r\\z", "")


def split_fields(line: Column) -> Column:
    """The line's fields, unquoted; an empty field becomes NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda x: F.nullif(
            F.when(x.startswith('"'), F.regexp_replace(F.regexp_extract(x, r'(?s)^"(.*)"$', 1), '""', '"')).otherwise(x),
            F.lit(""),
        ),
    )


def parse_value(text: Column, data_type: T.DataType) -> Column:
    """Strictly typed value of a field; NULL when the text does not qualify."""
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return F.when(text.rlike(_INTEGER), text.try_cast(data_type))
    if isinstance(data_type, T.DecimalType):
        return F.when(text.rlike(_DECIMAL), text.try_cast(data_type))
    if isinstance(data_type, T.DateType):
        return F.when(text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    return text


def once(*columns: Column) -> Column:
    """The given columns as one struct ``_once``, computed once per row.

    The struct passes through a one-element ``explode``: filters and
    projections above it cannot be pushed or collapsed into it, so expensive
    expressions (regular expressions, parsing) are evaluated once instead of
    being copied into every expression that reads them.
    """
    return F.explode(F.array(F.struct(*columns))).alias("_once")


def field_text(column: str) -> Column:
    """The text of ``column`` in a parsed line, by its header position; NULL when absent."""
    pos = F.col(f"_pos_{column}")
    return F.when(pos > 0, F.try_element_at("_fields", pos))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of each file's latest delivery only (a repeated delivery is read once)."""
    latest = lines.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    return lines.join(latest, ["file_name", "delivered_at"], "left_semi")


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file (latest delivery): the position of each column in its header.

    ``header_ok`` is true when all 14 names are present; ``field_count`` is
    the number of header fields every data line must match.
    """
    header = lines.filter(F.col("line_number") == 1).select(
        "file_name", split_fields(strip_line_end(F.col("line"))).alias("_names")
    )
    keys = F.transform("_names", lambda n: header_key(F.coalesce(n, F.lit(""))))
    positions = [F.array_position(keys, F.lit(HEADER_KEYS[c])).cast("int").alias(f"_pos_{c}") for c in RAW_COLUMNS]
    out = header.select("file_name", F.size("_names").alias("field_count"), *positions)
    ok = reduce(lambda a, b: a & b, [F.col(f"_pos_{c}") > 0 for c in RAW_COLUMNS])
    return out.withColumn("header_ok", ok)


def parse_order_files(lines: DataFrame) -> DataFrame:
    """Every non-blank data line of each file's latest delivery, parsed or with a reason.

    Returns the 14 raw columns, ``file_name``, ``line_number``,
    ``delivered_at``, the raw ``line`` and ``reason`` (NULL when it loaded).
    The work is staged in separate projections so that each regular
    expression and each field parse runs once per line.
    """
    latest = latest_deliveries(lines)
    headers = file_headers(latest)
    data = (
        latest.filter(F.col("line_number") > 1)
        .withColumn("_text", strip_line_end(F.col("line")))
        .filter(F.col("_text") != "")
    )
    joined = data.join(headers, "file_name", "left")
    keep = ["file_name", "line_number", "delivered_at", "line", "header_ok", "field_count"]
    positions = [f"_pos_{c}" for c in RAW_COLUMNS]
    split = joined.select(
        *keep,
        *positions,
        once(
            split_fields(F.col("_text")).alias("_fields"),
            F.concat(F.lit(","), F.col("_text")).rlike(_LINE).alias("_well_formed"),
        ),
    ).select(*keep, *positions, "_once.*")
    typed = split.select(
        *keep,
        once(
            F.col("_well_formed").alias("_well_formed"),
            F.size("_fields").alias("_n_fields"),
            *[field_text(f.name).alias(f"_t_{f.name}") for f in RAW_SCHEMA.fields],
            *[parse_value(field_text(f.name), f.dataType).alias(f"_v_{f.name}") for f in RAW_SCHEMA.fields],
        ),
    ).select(*keep, "_once.*")
    reason = (
        F.when(F.col("header_ok").isNull() | ~F.col("header_ok"), F.lit("bad header"))
        .when(~F.col("_well_formed"), F.lit("bad quoting"))
        .when(F.col("_n_fields") != F.col("field_count"), F.lit("wrong field count"))
    )
    for c in RAW_COLUMNS:
        reason = reason.when(F.col(f"_t_{c}").isNotNull() & F.col(f"_v_{c}").isNull(), F.lit(f"bad {c}"))
    safe = F.col("header_ok") & F.col("_well_formed") & (F.col("_n_fields") == F.col("field_count"))
    return typed.select(
        *[F.when(safe, F.col(f"_v_{c}")).alias(c) for c in RAW_COLUMNS],
        "file_name",
        "line_number",
        "delivered_at",
        "line",
        reason.alias("reason"),
    )


def load_order_files(lines: DataFrame) -> DataFrame:
    """Typed raw order rows from delivered files, one per loaded data line."""
    return (
        parse_order_files(lines)
        .filter(F.col("reason").isNull())
        .select(*RAW_COLUMNS, "file_name", "line_number")
    )


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of every file in ``folder`` and its subfolders, as ``parse_order_files`` takes them.

    Only line feeds end a line.  Large files are read in parts, so line numbers
    only tell the header (1) from the rest (2); ``file_name`` is the path within
    the folder and ``delivered_at`` the time the file was last changed.
    """
    root = folder.rstrip("/") + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder).select(
        F.substring(path, F.locate(root, path) + len(root), F.length(path)).alias("file_name"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line")).alias("_place"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("value").alias("line"),
    )
    first = lines.groupBy("file_name").agg(F.min("_place").alias("_first"))
    return lines.join(first, "file_name").select(
        "file_name", F.when(F.col("_place") == F.col("_first"), 1).otherwise(2).alias("line_number"), "delivered_at", "line"
    )


def import_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw order rows of all CSV files in a folder, with the file each came from."""
    return load_order_files(read_csv_folder(spark, folder)).drop("line_number")


def rejected_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a folder's CSV files that do not load, with file and reason."""
    return rejected_file_lines(read_csv_folder(spark, folder)).drop("line_number")


def rejected_file_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: data lines that did not load, with file, line number and reason."""
    return (
        parse_order_files(lines)
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_number", "delivered_at", "line", "reason")
    )


def load_reconciliation(lines: DataFrame) -> DataFrame:
    """Per file: deliveries, data lines received, rows loaded and lines rejected."""
    deliveries = lines.groupBy("file_name").agg(
        F.count_distinct("delivered_at").alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
    parsed = parse_order_files(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(F.col("reason").isNull()).alias("loaded_rows")
    )
    headers = file_headers(latest_deliveries(lines)).select("file_name", "header_ok")
    return (
        deliveries.join(parsed, "file_name", "left")
        .join(headers, "file_name", "left")
        .select(
            "file_name",
            "deliveries",
            F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
            F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
            (F.coalesce("data_lines", F.lit(0)) - F.coalesce("loaded_rows", F.lit(0))).cast("bigint").alias("rejected_lines"),
            F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
            "first_delivered_at",
            "last_delivered_at",
        )
    )


def late_file_orders(lines: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Per file, orders delivered more than ``threshold_days`` after they were placed."""
    parsed = parse_order_files(lines).filter(F.col("reason").isNull() & F.col("order_date").isNotNull())
    late = parsed.withColumn(
        "_lateness", F.datediff(utc_date("delivered_at"), F.col("order_date"))
    ).filter(F.col("_lateness") > threshold_days)
    return late.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max("_lateness").cast("int").alias("max_lateness_days"),
        F.min("order_date").alias("oldest_order_date"),
    )
