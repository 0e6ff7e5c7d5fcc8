"""Order messages from the partitioned message log.

Each payload is parsed once into a VARIANT, which keeps the JSON type of every
value, so the checks below can tell a number from a string of digits and a
missing field from one of the wrong shape.  Known fields are the 14 raw column
names, matched exactly; other fields are ignored.  A payload that is not a
JSON object, or whose known fields do not all qualify, is quarantined with its
reason.  Everything is column expressions, so the log is parsed in parallel,
batch or streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schema import RAW_COLUMNS, RAW_SCHEMA
from orderlens.sources.order_files import once

_DIGITS = r"^[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_WHOLE_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _kind(v: Column, name: str) -> Column:
    """JSON type of a field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, ..., VOID for null; NULL when missing."""
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _as_text(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "string")


def parse_field(kind: Column, text: Column, name: str, data_type: T.DataType) -> tuple[Column, Column]:
    """(typed value, is-acceptable) for one known field, from its JSON type and text."""
    absent = kind.isNull() | (kind == "VOID")
    if name == "order_id":
        whole = kind.isin(*_WHOLE_TYPES)
        digits = (kind == "STRING") & text.rlike(_DIGITS)
        value = F.when(whole | digits, text.try_cast("bigint"))
    elif isinstance(data_type, (T.IntegerType, T.LongType)):
        value = F.when(kind.isin(*_WHOLE_TYPES), text.try_cast(data_type))
    elif isinstance(data_type, T.DecimalType):
        numeric = kind.isin(*_WHOLE_TYPES) | kind.startswith("DECIMAL")
        value = F.when((numeric | (kind == "STRING")) & text.rlike(_DECIMAL), text.try_cast(data_type))
    elif isinstance(data_type, T.DateType):
        value = F.when((kind == "STRING") & text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    else:
        value = F.when(kind == "STRING", text)
    return value, absent


def parse_order_messages(messages: DataFrame) -> DataFrame:
    """Every message with its typed raw columns, or a reason it was rejected.

    Returns the 14 raw columns, ``stream_partition``, ``stream_offset``,
    ``published_at``, ``message_key``, ``payload`` and ``reason`` (NULL when
    the message parsed).  The payload is parsed once, each field's JSON type
    and text are read once, and the checks then use those columns.
    """
    keep = ["stream_partition", "stream_offset", "published_at", "message_key", "payload"]
    parsed = messages.select(*keep, once(F.try_parse_json("payload").alias("_v"))).select(*keep, "_once.*")
    v = F.col("_v")
    fields = parsed.select(
        *keep,
        once(
            (v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")).alias("_object"),
            v.isNull().alias("_invalid"),
            *[_kind(v, c).alias(f"_k_{c}") for c in RAW_COLUMNS],
            *[_as_text(v, c).alias(f"_s_{c}") for c in RAW_COLUMNS],
        ),
    ).select(*keep, "_once.*")
    checked = []
    for f in RAW_SCHEMA.fields:
        value, absent = parse_field(F.col(f"_k_{f.name}"), F.col(f"_s_{f.name}"), f.name, f.dataType)
        checked += [value.alias(f"_x_{f.name}"), absent.alias(f"_a_{f.name}")]
    typed = fields.select(*keep, once(F.col("_object").alias("_object"), F.col("_invalid").alias("_invalid"), *checked)).select(
        *keep, "_once.*"
    )
    reason = F.when(F.col("_invalid"), F.lit("invalid json")).when(~F.col("_object"), F.lit("not an object"))
    for c in RAW_COLUMNS:
        reason = reason.when(~F.col(f"_a_{c}") & F.col(f"_x_{c}").isNull(), F.lit(f"bad {c}"))
    return typed.select(*[F.col(f"_x_{c}").alias(c) for c in RAW_COLUMNS], *keep, reason.alias("reason"))


def load_order_messages(messages: DataFrame) -> DataFrame:
    """Typed raw order rows, one per message that parsed."""
    return (
        parse_order_messages(messages)
        .filter(F.col("reason").isNull())
        .select(*RAW_COLUMNS, "stream_partition", "stream_offset", "published_at")
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Quarantine: messages that did not parse, with partition, offset and reason."""
    return (
        parse_order_messages(messages)
        .filter(F.col("reason").isNotNull())
        .select("stream_partition", "stream_offset", "published_at", "message_key", "payload", "reason")
    )
