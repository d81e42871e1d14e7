"""Readers for the daily flight files, stored as JSON Lines in `<folder>/<date>.json`.

For large days, that path may be a folder of part files whose names sort in line order.
"""

from collections.abc import Iterable
from datetime import date
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyfree import storage
from dutyfree.functions.clock import parse_date
from dutyfree.functions.flight_json import validate_flight_lines, is_blank
from dutyfree.functions.json_kinds import (
    infer_types,
    parse_json_objects,
    count_value_types,
)
from dutyfree.operators.numbering import with_chunked_row_number
from dutyfree.schemas import FLIGHT, FLIGHT_LINE
from dutyfree.sources.files import WATCH_OPTIONS, extract_from_path

_DAILY_FILE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9].json"


def daily_path(folder: str, day: date) -> str:
    return f"{folder}/{day}.json"


def list_file_dates(spark: SparkSession, folder: str) -> list[date]:
    """List the dates that have a daily file, oldest first."""
    names = (
        name
        for name in storage.list_names(spark, folder)
        if fnmatchcase(name, _DAILY_FILE_GLOB)
    )
    return [date.fromisoformat(name.removesuffix(".json")) for name in names]


def json_daily_scan(spark: SparkSession, folder: str, *days: date) -> DataFrame:
    """Read the given days' files with an inferred schema, for exploring data of unknown structure.

    Each key becomes a column of the narrowest type that fits all its values, except flight_date, which is
    always present as a date. Lines that are not JSON objects yield all-null rows; blank lines are skipped.
    """
    lines = read_flight_lines(spark, folder, days).filter(~is_blank())
    records = parse_json_objects(
        lines, infer_types(count_value_types(lines)) | {"flight_date": "string"}
    )
    return records.withColumn("flight_date", parse_date("flight_date"))


def json_schema_scan(spark: SparkSession, folder: str, *days: date) -> DataFrame:
    """Read the given days' files with the declared schema: twelve fields plus file_date per non-blank line.

    Invalid lines (not a JSON object, or with a missing, null or wrongly typed field) also have `reason`,
    `field_name` and `line_text` populated. Unknown keys are ignored.
    """
    validated = validate_flight_lines(read_flight_lines(spark, folder, days))
    error_columns = ("reason", "field_name", "line_text")
    error_exprs = (
        f"if(reason != 'unknown_field', {name}, NULL) AS {name}"
        for name in error_columns
    )
    return validated.selectExpr(*FLIGHT, "file_date", *error_exprs)


def read_flight_lines(
    spark: SparkSession, folder: str, days: Iterable[date]
) -> DataFrame:
    """Read the given days' lines in a single scan, returning file_date, line_text and the input `split`."""
    return _with_file_metadata(
        spark.read.text(
            [daily_path(folder, day) for day in sorted(set(days))], lineSep="\n"
        )
    )


def watch_flight_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from daily files as they arrive. Each day's data must be moved into the folder atomically."""
    storage.make_folder(spark, folder)
    reader = spark.readStream.options(**WATCH_OPTIONS)
    return _with_file_metadata(
        reader.text(f"{folder}/{_DAILY_FILE_GLOB}", lineSep="\n")
    )


def _with_file_metadata(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.select(
        extract_from_path(r"/([0-9]{4}-[0-9]{2}-[0-9]{2})\.json(/[^/]+)?$")
        .cast("date")
        .alias("file_date"),
        F.rtrim("value", F.lit("\r")).alias("line_text"),
        F.struct("_metadata.file_name", "_metadata.file_block_start").alias("split"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add line_id, the 1-based line number within each daily file. `lines` must come directly from a scan."""
    return with_chunked_row_number(lines, "line_id", ["file_date"], "split").select(
        *FLIGHT_LINE
    )
