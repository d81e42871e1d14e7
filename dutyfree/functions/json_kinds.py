"""Type inference and parsing for JSON objects with an unknown schema.

Inferred types are bigint, double, boolean, date, struct, array and string. Structs and arrays remain JSON text.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.functions.clock import DATE_PATTERN
from dutyfree.functions.json_objects import evaluate_once, with_json_map

# Limits how many keys schema inference collects to the driver, regardless of the input.
MAX_COLUMNS = 10_000

# Aggregate expression for the narrowest common type of a key's values.
COMMON_TYPE_SQL = """CASE
    WHEN min(kind) = max(kind) THEN min(kind)
    WHEN every(kind IN ('bigint', 'double')) THEN 'double'
    ELSE 'string'
END"""

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_VALUE_TYPE_SQL = rf"""CASE
    WHEN tagged RLIKE r'\As{DATE_PATTERN}\z' AND try_cast(substring(tagged, 2) AS date) IS NOT NULL THEN 'date'
    WHEN startswith(tagged, 's') THEN 'string'
    WHEN startswith(tagged, '{{') THEN 'struct'
    WHEN startswith(tagged, '[') THEN 'array'
    WHEN tagged IN ('true', 'false') THEN 'boolean'
    WHEN NOT contains(tagged, '.') AND try_cast(tagged AS bigint) IS NOT NULL THEN 'bigint'
    WHEN tagged IS NOT NULL THEN 'double'
END"""


def count_value_types(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count `lines` per group, top-level `key` and value type (`kind`) found in line_text.

    Null values have a null type, and duplicate keys use the last value. Rows with a null key count
    whole lines: JSON objects under the struct type, and all other lines under a null type.
    """
    # All values are parsed as strings, so prefix each JSON string with a marker to distinguish "1" from 1.
    tagged = lines.withColumn(
        "_tagged", F.regexp_replace("line_text", _JSON_STRING_PATTERN, '"s$1"')
    )
    last_entry = "struct(substring(name, 2) AS key, element_at(texts, int(array_position(keys, name))) AS tagged)"
    root_entry = "struct(string(NULL) AS key, '{' AS tagged)"
    return (
        with_json_map(tagged, "_entries", "_tagged")
        .selectExpr(
            *group_cols,
            "reverse(map_keys(_entries)) AS keys",
            "reverse(map_values(_entries)) AS texts",
        )
        .selectExpr(
            *group_cols,
            f"inline_outer(concat(transform(array_distinct(keys), name -> {last_entry}), array({root_entry})))",
        )
        .groupBy(*group_cols, "key", F.expr(_VALUE_TYPE_SQL).alias("kind"))
        .agg(F.count("*").alias("lines"))
    )


def infer_types(type_counts: DataFrame) -> dict[str, str]:
    """Map each key from `count_value_types` to its narrowest common type, with keys in code point order."""
    key_types = (
        type_counts.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(F.expr(COMMON_TYPE_SQL))
        .limit(MAX_COLUMNS + 1)
        .collect()
    )
    if len(key_types) > MAX_COLUMNS:
        raise ValueError(f"the objects have more than {MAX_COLUMNS} different keys")
    return dict(sorted(map(tuple, key_types)))


def resolve_column_names(keys: Iterable[str]) -> dict[str, str]:
    """Map keys to sanitized column names. Case-insensitive collisions get a numeric suffix; snake_case keys take priority."""
    names, used_names = {}, set()
    for key in sorted(keys, key=lambda key: (not re.fullmatch("[a-z0-9_]+", key), key)):
        name = base_name = re.sub(r"\W", "_", key) or "_"
        suffix = 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        names[key] = name
    return names


def parse_json_objects(lines: DataFrame, key_types: Mapping[str, str]) -> DataFrame:
    """Parse line_text into one column per key. Missing keys are null, and non-object lines yield all nulls."""
    parsed = with_json_map(lines, "_entries", "line_text")
    parsed = evaluate_once(parsed, "_keys", F.reverse(F.map_keys("_entries")))
    names = resolve_column_names(key_types)
    columns = []
    for key, value_type in key_types.items():
        index_from_end = F.nullif(-F.array_position("_keys", key).cast("int"), F.lit(0))
        raw_value = F.element_at(F.map_values("_entries"), index_from_end)
        columns.append(
            raw_value.try_cast(
                "string" if value_type in ("struct", "array") else value_type
            ).alias(names[key])
        )
    return parsed.select(*columns)
