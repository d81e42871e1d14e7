"""Streaming jobs that watch a folder and load each file as it arrives."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dutyfree import storage
from dutyfree.functions.flight_fields import average_delays
from dutyfree.functions.flight_json import is_blank, parse_flight_lines
from dutyfree.operators.reuse import cached, materialize
from dutyfree.plans.corrections import MERGED_FLIGHTS, merge_flight_lines
from dutyfree.schemas import FLIGHT, to_ddl
from dutyfree.sinks.appending import AppendTable
from dutyfree.sinks.loads import load_idempotent
from dutyfree.sinks.merging import MergeTable
from dutyfree.sinks.tables import TableSpec, Warehouse
from dutyfree.sources.files import WATCH_OPTIONS
from dutyfree.sources.flight_files import number_lines, watch_flight_lines
from dutyfree.streaming.runner import DEFAULT_TRIGGER, MicroBatchId, stream_batch_sink

ARRIVED_FLIGHTS = TableSpec(
    "arrived_flights", {**FLIGHT, "file_date": "date"}, ("flight_date", "file_date")
)
LOAD_LOG = TableSpec(
    "flight_load_log",
    {
        "file_date": "date",
        "status": "string",
        "line_count": "bigint",
        "bad_lines": "bigint",
        "table_rows": "bigint",
    },
)
LATEST_FLIGHTS = replace(MERGED_FLIGHTS, name="latest_flights")
AIRLINE_DELAYS = TableSpec(
    "current_airline_delays",
    {
        "flight_date": "date",
        "airline_code": "string",
        "flight_count": "bigint",
        "avg_arrival_delay": "double",
        "avg_departure_delay": "double",
    },
    ("flight_date",),
)


def start_load_on_arrival(
    folder: str,
    file_format: str,
    warehouse: Warehouse,
    spec: TableSpec,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    **derived_columns: Column,
) -> StreamingQuery:
    """Append each completed file under the folder to a table exactly once, and log the running row count.

    Columns not in the table schema are ignored. `derived_columns` defines those missing from the files,
    such as a partition date.
    """
    storage.make_folder(warehouse.spark, folder)
    table = AppendTable(warehouse, spec, counted=True)
    file_schema = {
        name: sql_type
        for name, sql_type in spec.schema.items()
        if name not in derived_columns
    }
    file_stream = warehouse.spark.readStream.load(
        folder, file_format, to_ddl(file_schema), **WATCH_OPTIONS
    )

    def load_batch(batch_df: DataFrame, batch: MicroBatchId) -> None:
        load_idempotent(batch_df, table, batch.name)

    return stream_batch_sink(
        file_stream.withColumns(derived_columns), load_batch, checkpoint, trigger
    )


def start_flight_file_loads(
    folder: str, warehouse: Warehouse, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append each incoming flight file if all its lines are valid, and log its load status.

    Unknown JSON keys are ignored. A rejected file adds no rows and does not block later files.
    """
    flights = warehouse.table(ARRIVED_FLIGHTS)
    load_log = warehouse.table(LOAD_LOG)
    loaded_line_count = F.sum(F.expr("if(status = 'loaded', line_count, 0)"))

    def load_batch(lines: DataFrame, _: MicroBatchId) -> None:
        logged_files = load_log.read()
        previous_row_count = logged_files.agg(loaded_line_count).first()[0] or 0
        with cached(lines):
            # One row per file. Log rows are written last, so a replay reprocesses only the unlogged files.
            log_entries = materialize(
                lines.groupBy("file_date")
                .agg(
                    F.expr("count(is_valid) AS line_count"),
                    F.expr("count_if(NOT is_valid) AS bad_lines"),
                )
                .join(logged_files, "file_date", "anti")
                .withColumn("status", F.expr("if(bad_lines = 0, 'loaded', 'rejected')"))
                .withColumn(
                    "table_rows",
                    loaded_line_count.over(Window.orderBy("file_date"))
                    + previous_row_count,
                )
            )
            accepted_dates = [
                entry.file_date
                for entry in log_entries.collect()
                if entry.status == "loaded"
            ]
            valid_lines = lines.filter("is_valid").drop("is_valid")
            flights.replace_partitions(
                valid_lines.filter(F.col("file_date").isin(accepted_dates))
            )
        load_log.append(log_entries)

    parsed = parse_flight_lines(watch_flight_lines(warehouse.spark, folder))
    # Blank lines are neither valid nor invalid. Keep them so that a file with only blank lines is still logged.
    flagged = parsed.withColumn("is_valid", F.when(~is_blank(), F.col("is_valid")))
    return stream_batch_sink(
        flagged.selectExpr(*ARRIVED_FLIGHTS.schema, "is_valid"),
        load_batch,
        checkpoint,
        trigger,
    )


def start_delay_report_refresh(
    folder: str, warehouse: Warehouse, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Incrementally refresh the airline delay report as late records and corrections arrive, in any order.

    Flights are deduplicated by ID, keeping the latest valid line. Only the dates that gain or lose a
    flight are recomputed.
    """
    flights = MergeTable(warehouse, LATEST_FLIGHTS)
    report = warehouse.table(AIRLINE_DELAYS)

    def refresh_report(lines: DataFrame, batch: MicroBatchId) -> None:
        dates = merge_flight_lines(flights, number_lines(lines), batch.name)
        grouped = flights.rows_in(dates).groupBy("flight_date", "airline_code")
        report.replace_where(
            grouped.agg(F.count("*").alias("flight_count"), *average_delays()),
            "flight_date",
            dates,
        )

    return stream_batch_sink(
        watch_flight_lines(warehouse.spark, folder), refresh_report, checkpoint, trigger
    )
