"""Parsing and validation of JSON lines from the daily flight files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyfree.formats import sql_text
from dutyfree.functions.clock import parse_date
from dutyfree.functions.json_objects import (
    CORRUPT_RECORD_COLUMN,
    evaluate_once,
    with_json_fields,
)
from dutyfree.schemas import FLIGHT, to_ddl

_STRING_FIELDS = [name for name, sql_type in FLIGHT.items() if sql_type == "string"]
_INTEGER_FIELDS = [name for name, sql_type in FLIGHT.items() if sql_type == "bigint"]
_LINE_FIELDS = {
    **FLIGHT,
    "flight_date": "string",
    **dict.fromkeys(_STRING_FIELDS, "variant"),
}


def is_blank() -> Column:
    """Return whether line_text is empty or contains only spaces."""
    return F.trim("line_text") == ""


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Add the twelve flight fields, `is_object` and `is_valid` to every line.

    Missing or wrongly typed fields are null; all fields are null if the line is not a JSON object. A line
    is valid if no field is null. Extra keys are ignored, and duplicate keys use the last value.
    """
    parsed = with_json_fields(lines, "_raw", "line_text", _LINE_FIELDS)
    # A non-integer value does not overwrite an earlier value for the same key, so reparse the affected lines.
    last_values_sql = f"if(_raw.{CORRUPT_RECORD_COLUMN} IS NULL, NULL, from_json(line_text, '{to_ddl(dict.fromkeys(_INTEGER_FIELDS, 'variant'))}'))"
    parsed = evaluate_once(parsed, "_last", F.expr(last_values_sql))
    integer_template = "if(_last IS NULL OR schema_of_variant(_last.{0}) = 'BIGINT', _raw.{0}, NULL) AS {0}"
    converted = {
        name: F.expr(integer_template.format(name)) for name in _INTEGER_FIELDS
    }
    converted |= {
        name: _json_string(f"_raw.{name}").alias(name) for name in _STRING_FIELDS
    }
    converted["flight_date"] = parse_date("_raw.flight_date").alias("flight_date")
    flight = F.when(
        F.isnotnull("_raw"), F.struct(*(converted[name] for name in FLIGHT))
    )
    fields = [f"_flight.{name}" for name in FLIGHT]
    return evaluate_once(parsed, "_flight", flight).selectExpr(
        *lines.columns,
        *fields,
        "_flight IS NOT NULL AS is_object",
        " AND ".join(f"{field} IS NOT NULL" for field in fields) + " AS is_valid",
    )


def valid_flights(lines: DataFrame) -> DataFrame:
    """Parse the lines and return the valid flights without the raw text."""
    return (
        parse_flight_lines(lines)
        .filter("is_valid")
        .drop("line_text", "is_object", "is_valid")
    )


def validate_flight_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines against the strict schema, which rejects extra keys, and report validation errors.

    `reason` is null for a valid line; otherwise it is the first applicable of malformed, missing_field,
    wrong_type and unknown_field. `field_name` is the lexicographically first key with that error.
    Blank lines are dropped.
    """
    # Run each extra check only on lines that could fail it. Twelve fields need eleven commas, so extra keys need more.
    raw_values_sql = f"if(is_valid, NULL, from_json(line_text, '{to_ddl(dict.fromkeys(FLIGHT, 'string'))}'))"
    has_extra_commas = f"octet_length(line_text) - octet_length(replace(line_text, ',')) >= {len(FLIGHT)}"
    unknown_keys = f"array_except(json_object_keys(line_text), array({', '.join(map(sql_text, FLIGHT))}))"
    field_sql_by_reason = {
        "missing_field": f"if(is_valid, NULL, {_first_null_field('_written.')})",
        "wrong_type": _first_null_field(""),
        "unknown_field": f"if({has_extra_commas}, array_min({unknown_keys}), NULL)",
    }
    when_clauses = " ".join(
        f"WHEN {reason} IS NOT NULL THEN '{reason}'" for reason in field_sql_by_reason
    )
    return (
        evaluate_once(
            parse_flight_lines(lines.filter(~is_blank())),
            "_written",
            F.expr(raw_values_sql),
        )
        .selectExpr(
            "*",
            *(
                f"{field_sql} AS {reason}"
                for reason, field_sql in field_sql_by_reason.items()
            ),
        )
        .selectExpr(
            *lines.columns,
            *FLIGHT,
            f"CASE WHEN NOT is_object THEN 'malformed' {when_clauses} END AS reason",
            f"if(is_object, coalesce({', '.join(field_sql_by_reason)}), NULL) AS field_name",
        )
    )


def _json_string(variant_col: str) -> Column:
    return F.expr(
        f"if(schema_of_variant({variant_col}) = 'STRING', string({variant_col}), NULL)"
    )


def _first_null_field(prefix: str) -> str:
    return (
        "CASE "
        + " ".join(
            f"WHEN {prefix}{name} IS NULL THEN '{name}'" for name in sorted(FLIGHT)
        )
        + " END"
    )
