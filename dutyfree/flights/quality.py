"""Flight data quality checks: schema drift, value ranges, duplicates and missing flights."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutyfree.functions.flight_fields import SERVICE_KEYS
from dutyfree.functions.json_kinds import COMMON_TYPE_SQL, count_value_types
from dutyfree.operators.keys import any_null
from dutyfree.schemas import FLIGHT


def flight_schema_detection(lines: DataFrame) -> DataFrame:
    """Infer the type of each top-level key per daily file, and count the lines with and without a value for it.

    All files are scanned in one pass. Lines that are not JSON objects are skipped.
    """
    # The null key holds the file's object count, so its value_count is always the maximum.
    object_count = F.max("value_count").over(Window.partitionBy("file_date"))
    return (
        count_value_types(lines, "file_date")
        .groupBy("file_date", F.col("key").alias("field_name"))
        .agg(
            F.expr(COMMON_TYPE_SQL).alias("detected_type"),
            F.expr("sum(if(kind IS NULL, 0, lines)) AS value_count"),
        )
        .withColumn("null_count", object_count - F.col("value_count"))
        .filter("field_name IS NOT NULL")
    )


def flight_column_profile(flights: DataFrame) -> DataFrame:
    """Profile each column per day: row count, null count, distinct count, minimum and maximum."""
    column_types = {
        name: sql_type for name, sql_type in FLIGHT.items() if name != "flight_date"
    }
    stack_args = ", ".join(
        f"'{name}', NULL, {name}" if sql_type == "string" else f"'{name}', {name}, NULL"
        for name, sql_type in column_types.items()
    )
    return (
        flights.selectExpr(
            "flight_date",
            f"stack({len(column_types)}, {stack_args}) AS (column_name, number, text)",
        )
        .groupBy("flight_date", "column_name", "number", "text")
        .agg(F.count("*").alias("copies"))
        .groupBy("flight_date", "column_name")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(if(number IS NULL AND text IS NULL, copies, 0)) AS null_count"),
            F.expr("count(number) + count(text) AS distinct_count"),
            F.expr("coalesce(string(min(number)), min(text)) AS min_value"),
            F.expr("coalesce(string(max(number)), max(text)) AS max_value"),
        )
    )


def deduplicate_flights(flights: DataFrame) -> DataFrame:
    """Return the latest record for each flight, with its original row count in `copies`.

    Flights are keyed by service and date. Rows with a null key column cannot be matched, so only their
    exact duplicates are removed. The highest id is kept, with ties broken by the greatest remaining values.
    """
    keys = ["flight_date", *SERVICE_KEYS]
    record = F.struct("id", *(name for name in FLIGHT if name not in [*keys, "id"]))
    return (
        flights.groupBy(*keys, F.when(any_null(keys), record))
        .agg(F.max(record).alias("newest"), F.count("*").alias("copies"))
        .selectExpr(
            *(name if name in keys else f"newest.{name}" for name in FLIGHT), "copies"
        )
    )


def flight_source_reconciliation(
    db_flights: DataFrame, file_flights: DataFrame
) -> DataFrame:
    """Count ids per day that are only in the database, only in the files, matching or mismatched.

    An id matches if both sources have the same set of records for it, so exact duplicates are ignored.
    """
    combined = db_flights.selectExpr(
        *FLIGHT, "true AS in_database", "false AS in_files"
    ).union(file_flights.selectExpr(*FLIGHT, "false", "true"))
    presence_flags = [F.max(flag).alias(flag) for flag in ("in_database", "in_files")]
    return (
        combined.groupBy(*FLIGHT)
        .agg(*presence_flags)
        .groupBy("flight_date", "id")
        .agg(F.expr("every(in_database AND in_files) AS agrees"), *presence_flags)
        .groupBy("flight_date")
        .agg(
            F.expr("count_if(NOT in_files) AS only_database"),
            F.expr("count_if(NOT in_database) AS only_files"),
            F.expr("count_if(agrees) AS agreeing"),
            F.expr("count_if(in_database AND in_files AND NOT agrees) AS differing"),
        )
    )
