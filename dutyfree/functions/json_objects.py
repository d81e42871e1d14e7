"""Strict JSON parsing: the input must be a single well-formed object, and values are never coerced."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyfree.schemas import Schema, to_ddl

# Field of the parsed struct that is non-null when an integer field has a type mismatch.
CORRUPT_RECORD_COLUMN = "_fault"

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def evaluate_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it.

    Spark inlines a projected expression into every filter that references it, but never inlines a generator.
    """
    return df.withColumn(output_col, F.explode_outer(F.array(expr)))


def with_json_fields(
    df: DataFrame, output_col: str, json_col: str, schema: Schema
) -> DataFrame:
    """Add the top-level fields of `json_col` as a struct, or null if it is not a JSON object.

    A type mismatch in an integer field nulls only that field. A string field accepts any value as
    JSON text; declare it as `variant` to distinguish strings from other types.
    """
    parsed = df.withColumn(
        output_col,
        F.expr(
            _from_json(json_col, to_ddl({**schema, CORRUPT_RECORD_COLUMN: "string"}))
        ),
    )
    is_object = f"{output_col}.{CORRUPT_RECORD_COLUMN} IS NULL AND {_has_single_closing_brace(json_col)} OR {_is_json_object(json_col)}"
    return parsed.withColumn(output_col, F.expr(f"if({is_object}, {output_col}, NULL)"))


def with_json_map(df: DataFrame, output_col: str, json_col: str) -> DataFrame:
    """Add all top-level entries of `json_col` as a map, or null if it is not a JSON object.

    Values other than strings and null are returned as JSON text. Duplicate keys produce separate entries.
    """
    entries = _from_json(json_col, "map<string, string>")
    return evaluate_once(
        df,
        output_col,
        F.expr(
            f"if({_has_single_closing_brace(json_col)} OR {_is_json_object(json_col)}, {entries}, NULL)"
        ),
    )


def _from_json(json_expr: str, sql_type: str) -> str:
    options = ", ".join(f"'{key}', '{value}'" for key, value in _OPTIONS.items())
    return f"from_json({json_expr}, '{sql_type}', map({options}))"


def _has_single_closing_brace(json_col: str) -> str:
    """Build a check that the only `}` ends the input. This rules out trailing content, which from_json ignores."""
    return f"octet_length(substring_index({json_col}, '}}', 1)) = octet_length({json_col}) - 1"


def _is_json_object(json_col: str) -> str:
    """Build the full JSON object check, which costs a second parse and is needed only for unusual input.

    The input is parsed as the first element of an array that ends with a sentinel holding the input's hash.
    The sentinel is the second element only if the input is well formed and has no trailing content.
    """
    items = _from_json(
        f"""concat('[', {json_col}, ',{{"seal":', xxhash64({json_col}), '}}]')""",
        "array<struct<seal: bigint>>",
    )
    return f"exists(array({items}), items -> get(items, 0) IS NOT NULL AND get(items, 1).seal = xxhash64({json_col}))"
