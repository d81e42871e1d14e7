"""Load flights into the warehouse using the declared schema."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.flights.quality import deduplicate_flights
from dutyfree.functions.flight_json import validate_flight_lines, is_blank
from dutyfree.operators.reuse import cached
from dutyfree.schemas import FLIGHT
from dutyfree.sinks.loads import (
    load_ignore_unknown,
    log_row_count,
    require_equal_counts,
    validate_load,
)
from dutyfree.sinks.tables import TableSpec, Warehouse
from dutyfree.sources.flight_files import (
    daily_path,
    json_schema_scan,
    read_flight_lines,
)

log = logging.getLogger(__name__)

FLIGHT_FACTS = TableSpec("flight_delays", FLIGHT, ("flight_date",))
UNPARTITIONED_FLIGHTS = TableSpec("flight_delays_unpartitioned", FLIGHT)
DISTINCT_FLIGHTS = TableSpec(
    "distinct_flights", {**FLIGHT, "copies": "bigint"}, ("flight_date",)
)
VALIDATED_FLIGHTS = TableSpec(
    "checked_flights",
    {"line_id": "bigint", "file_date": "date", **FLIGHT},
    ("file_date",),
)
QUARANTINE = TableSpec(
    "quarantined_lines",
    {
        "line_id": "bigint",
        "file_date": "date",
        "reason": "string",
        "field_name": "string",
        "line_text": "string",
    },
    ("file_date",),
)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    {
        "file_date": "date",
        "reason": "string",
        "field_name": "string",
        "line_text": "string",
    },
    ("file_date",),
)


@dataclass(frozen=True)
class BulkLoadResult:
    """The dates of the loaded files and the date of the file that stopped the load, if any."""

    loaded: list[date]
    stopped_at: date | None


@dataclass(frozen=True)
class LineCounts:
    """Counts of valid, invalid and blank lines in the validated files."""

    good: int
    bad: int
    blank: int


def load_daily_files(
    warehouse: Warehouse, folder: str, days: Iterable[date]
) -> BulkLoadResult:
    """Append daily files to the fact table in date order, stopping at the first file with an invalid line.

    That file and all later ones are skipped. All files are parsed in one parallel pass, and the parsed
    rows are cached until it finishes, so no row is visible before its entire file has been validated.
    """
    spark, days = warehouse.spark, sorted(set(days))
    table = warehouse.table(FLIGHT_FACTS)
    if not days:
        return BulkLoadResult([], None)
    validated_df = validate_flight_lines(read_flight_lines(spark, folder, days))
    with cached(validated_df.select(*FLIGHT, "file_date", "reason")) as records:
        (stopped_at,) = (
            records.filter("reason IS NOT NULL").agg(F.min("file_date")).first()
        )
        accepted = [day for day in days if stopped_at is None or day < stopped_at]
        if accepted:
            table.append(
                records.filter(F.col("file_date") <= accepted[-1]).select(*FLIGHT)
            )
    if stopped_at:
        log.warning(
            "a bad line in %s stopped the load after %d files",
            daily_path(folder, stopped_at),
            len(accepted),
        )
    return BulkLoadResult(accepted, stopped_at)


def load_unpartitioned(
    warehouse: Warehouse, folder: str, days: Iterable[date], max_bad_records: int = 0
) -> int:
    """Append daily files to the unpartitioned table in a single load and return its new row count.

    Unknown keys are ignored. Invalid lines are counted and written to REJECTED_LINES, replacing those from
    earlier loads of the same dates. If their count exceeds `max_bad_records`, nothing is appended.
    """
    table, days = warehouse.table(UNPARTITIONED_FLIGHTS), list(days)
    with cached(json_schema_scan(warehouse.spark, folder, *days)) as records:
        rejected_df = records.filter("reason IS NOT NULL").select(
            *REJECTED_LINES.schema
        )
        warehouse.table(REJECTED_LINES).replace_where(
            rejected_df, "file_date", {str(day) for day in days}
        )
        return load_ignore_unknown(
            validate_load(records, FLIGHT, max_bad_records), table
        )


def quarantine_lines(warehouse: Warehouse, lines: DataFrame) -> LineCounts:
    """Write valid lines as typed flights, and quarantine invalid lines unchanged with their rejection reason.

    Reprocessing a file replaces its rows in both tables. The job fails unless the stored and blank
    line counts add up to the input count.
    """
    stats = (
        lines.groupBy("file_date")
        .agg(F.count("*").alias("lines"), F.count_if(is_blank()).alias("blank"))
        .collect()
    )
    file_dates = {str(row.file_date) for row in stats}
    row_counts = []
    with cached(
        validate_flight_lines(lines).withColumn(
            "line_text", F.expr("nvl2(reason, line_text, NULL)")
        )
    ) as records:
        for spec, condition in (
            (VALIDATED_FLIGHTS, "reason IS NULL"),
            (QUARANTINE, "reason IS NOT NULL"),
        ):
            table = warehouse.table(spec)
            table.replace_where(
                records.filter(condition).selectExpr(*spec.schema),
                "file_date",
                file_dates,
            )
            row_counts.append(table.read_where("file_date", file_dates).count())
    counts = LineCounts(*row_counts, blank=sum(row.blank for row in stats))
    require_equal_counts(
        "good, bad and blank lines",
        sum(row.lines for row in stats),
        sum(row_counts) + counts.blank,
    )
    return counts


def store_distinct_flights(warehouse: Warehouse, flights: DataFrame) -> int:
    """Overwrite the deduplicated table with the latest record for each flight and return its row count."""
    table = warehouse.table(DISTINCT_FLIGHTS)
    table.replace_all(deduplicate_flights(flights))
    return log_row_count(table)
