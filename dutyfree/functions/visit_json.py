"""Decoding, parsing and encoding of visit topic messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyfree.functions.clock import format_timestamp, parse_timestamp
from dutyfree.functions.json_objects import (
    CORRUPT_RECORD_COLUMN,
    evaluate_once,
    with_json_fields,
)
from dutyfree.schemas import VISIT

# Some producers spell sub_cat as sub_category.
_MESSAGE_FIELDS = {**VISIT, "date_time": "string", "sub_category": "string"}


def decode_payload(value: Column) -> Column:
    """Decode message bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(value.cast("string"))


def parse_visit_json(messages: DataFrame) -> DataFrame:
    """Add the parsed visit as a `payload` struct, or null if the message is not a JSON object.

    A missing or unparseable field is null and does not affect the others. An unparseable pid makes
    a cart event look like a browse event, so `has_bad_pid` distinguishes it from a missing pid.
    """
    decoded = messages.withColumn("_text", decode_payload(F.col("value")))
    with_raw_fields = with_json_fields(decoded, "_raw", "_text", _MESSAGE_FIELDS)
    converted = {
        "date_time": parse_timestamp("_raw.date_time").alias("date_time"),
        "sub_cat": F.expr("coalesce(_raw.sub_cat, _raw.sub_category) AS sub_cat"),
    }
    visit = F.struct(*(converted.get(name, f"_raw.{name}") for name in VISIT))
    parsed = evaluate_once(
        with_raw_fields, "payload", F.when(F.isnotnull("_raw"), visit)
    )
    return parsed.withColumn(
        "has_bad_pid", F.isnotnull(f"_raw.{CORRUPT_RECORD_COLUMN}")
    ).drop("_text", "_raw")


def flatten_payload(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols` followed by the visit fields."""
    return parsed.select(*passthrough_cols, "payload.*")


def parse_visits(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols` and the visit fields for each message. Malformed messages have all-null visit fields."""
    return flatten_payload(parse_visit_json(messages), *passthrough_cols)


def rejection_reason() -> Column:
    """Return a parsed message's rejection reason (empty, malformed, bad_time or bad_pid), or null if it is valid."""
    value = F.col("value")
    return (
        F.when(value.isNull() | (F.octet_length(value) == 0), "empty")
        .when(F.isnull("payload"), "malformed")
        .when(F.isnull("payload.date_time"), "bad_time")
        .when(F.col("has_bad_pid"), "bad_pid")
    )


def encode_visit_json() -> Column:
    """Serialize the visit as a JSON object with a UTC timestamp string and explicit nulls."""
    fields = (
        format_timestamp(name).alias(name) if name == "date_time" else name
        for name in VISIT
    )
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
