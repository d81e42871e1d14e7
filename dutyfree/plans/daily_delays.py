"""Daily delay job: aggregate flight files into three JSON reports and load them into date-partitioned tables."""

from collections.abc import Collection, Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.flights.delays import REPORT_KEYS, delay_reports
from dutyfree.functions.flight_json import is_blank, parse_flight_lines
from dutyfree.schemas import Schema
from dutyfree.session import run_concurrently
from dutyfree.sinks.files import write_json_reports
from dutyfree.sinks.loads import conform_to_schema
from dutyfree.sinks.merging import MergeTable
from dutyfree.sinks.tables import TableSpec, Warehouse
from dutyfree.sources.files import json_glob_scan, extract_from_path
from dutyfree.sources.flight_files import read_flight_lines

_COLUMNS = {
    "report": "string",
    "run_date": "date",
    "flight_date": "date",
    "airline_code": "string",
    "source_airport": "string",
    "destination_airport": "string",
    "distance_category": "int",
    "avg_arrival_delay": "double",
    "avg_departure_delay": "double",
}

# Output folder name template, formatted with the run date and report name.
_FOLDER_NAME = "%s_delay_by_%s"


def report_schema(report: str) -> Schema:
    """Return the schema of a report's JSON files."""
    columns = [
        "flight_date",
        *REPORT_KEYS[report],
        "avg_arrival_delay",
        "avg_departure_delay",
    ]
    return {name: _COLUMNS[name] for name in columns}


def report_table(report: str) -> TableSpec:
    """Return the table spec for a report.

    Rows include run_date because late-arriving data lets several runs write to the same flight_date partition.
    """
    return TableSpec(
        f"flight_delays_by_{report}",
        {"run_date": "date", **report_schema(report)},
        ("flight_date",),
    )


def daily_delay_job(
    warehouse: Warehouse,
    input_folder: str,
    output_folder: str,
    run_dates: Iterable[date],
) -> None:
    """Build and load the delay reports for each run date. A rerun replaces only its own rows.

    The files for all dates are scanned once, and their reports are written in a single job.
    Fields with the wrong type become null, and a line that is not a JSON object becomes an all-null flight.
    """
    spark, run_dates = warehouse.spark, sorted(set(run_dates))
    if not run_dates:
        return
    flights = parse_flight_lines(
        read_flight_lines(spark, input_folder, run_dates).filter(~is_blank())
    )
    write_report_files(delay_reports(flights, "file_date"), output_folder, run_dates)
    run_concurrently(
        spark,
        lambda report: load_report_files(warehouse, report, output_folder, run_dates),
        REPORT_KEYS,
    )


def write_report_files(
    reports: DataFrame, folder: str, run_dates: Iterable[date]
) -> None:
    """Write one JSON folder per run date and report, sorting the distance report by distance category."""
    # The JSON writer omits nulls, so each report's files contain only its own grouping columns.
    named_df = reports.withColumn(
        "name",
        F.format_string(_FOLDER_NAME, F.col("file_date").cast("string"), "report"),
    )
    df = named_df.drop("file_date", "report")
    # The additional sort keys allow a large report to be split across many tasks.
    sort_keys = [
        "distance_category",
        "flight_date",
        *REPORT_KEYS["airline"],
        *REPORT_KEYS["route"],
    ]
    write_json_reports(
        df,
        folder,
        [_FOLDER_NAME % (day, report) for day in run_dates for report in REPORT_KEYS],
        sort_keys,
    )


def load_report_files(
    warehouse: Warehouse, report: str, folder: str, run_dates: Collection[date]
) -> None:
    """Load the report files, replacing existing rows for `run_dates`. A bad record leaves the table unchanged."""
    paths = [f"{folder}/{_FOLDER_NAME % (day, report)}" for day in run_dates]
    run_date = extract_from_path(
        f"/{_FOLDER_NAME % ('([0-9-]+)', report)}/[^/]+$"
    ).cast("date")
    report_df = json_glob_scan(
        warehouse.spark, paths, report_schema(report)
    ).withColumn("run_date", run_date)
    table = MergeTable(warehouse, report_table(report))
    in_run_dates = F.col("run_date").isin(list(run_dates))
    affected_dates = table.values_of(
        table.read().filter(in_run_dates).unionByName(report_df)
    )
    table.rewrite(
        table.rows_in(affected_dates).filter(~in_run_dates).unionByName(report_df),
        affected_dates,
    )


def read_delay_reports(warehouse: Warehouse) -> DataFrame:
    """Union the three report tables, filling the grouping columns that a report does not use with null."""
    dfs = (
        warehouse.table(report_table(name)).read().withColumn("report", F.lit(name))
        for name in REPORT_KEYS
    )
    return reduce(DataFrame.union, (conform_to_schema(df, _COLUMNS) for df in dfs))
