"""Validation and schema alignment for loading files into tables."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dutyfree.operators.keys import any_null
from dutyfree.schemas import Schema, to_ddl
from dutyfree.sinks.appending import AppendTable
from dutyfree.sinks.tables import Table

log = logging.getLogger(__name__)


class LoadError(Exception):
    """Raised when records are rejected or a post-load row count check fails."""


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Align `df` to the schema, dropping unknown columns and filling missing ones with null."""
    return df.to(StructType.fromDDL(to_ddl(schema)))


def validate_load(
    df: DataFrame, required_columns: Iterable[str], max_bad_records: int = 0
) -> DataFrame:
    """Drop rows with a null in a required column, raising LoadError if there are more than `max_bad_records`.

    The input must come from a strict parser that returns null on a type mismatch instead of coercing.
    """
    is_bad = any_null(required_columns)
    bad_count = df.filter(is_bad).count()
    if bad_count > max_bad_records:
        raise LoadError(
            f"{bad_count} bad records, but at most {max_bad_records} are allowed"
        )
    if bad_count:
        log.warning("%d bad records are left out", bad_count)
    return df.filter(~is_bad)


def load_ignore_unknown(df: DataFrame, table: Table) -> int:
    """Append `df`, ignoring columns not in the table's schema, and return the table's new row count."""
    table.append(conform_to_schema(df, table.spec.schema))
    return log_row_count(table)


def load_idempotent(df: DataFrame, table: AppendTable, *names: str) -> int:
    """Like load_ignore_unknown, but skip a load already committed under these names. Requires a `counted` table."""
    row_count = table.load(conform_to_schema(df, table.spec.schema), *names)[
        "table_rows"
    ]
    log.info("%s now holds %d rows", table.spec.name, row_count)
    return row_count


def log_row_count(table: Table) -> int:
    """Log and return the table's row count. Spark reads it from the Parquet footers."""
    row_count = table.row_count()
    log.info("%s now holds %d rows", table.spec.name, row_count)
    return row_count


def require_equal_counts(label: str, expected: int, actual: int) -> None:
    """Raise LoadError if the actual row count differs from the expected count."""
    if expected != actual:
        raise LoadError(f"{label}: expected {expected} rows, found {actual}")
