"""Run the batch jobs against the tables in a data folder, writing to a scratch warehouse.

The folder's `flights` table simulates the operational database, and its `flight_lines` are first staged
as daily files. Each function returns its job's output.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyfree import storage
from dutyfree.flights.delays import flights_per_day
from dutyfree.functions.visit_json import decode_payload
from dutyfree.plans import (
    corrections,
    daily_delays,
    detected_loads,
    flight_loads,
    history,
    imports,
    publishing,
    repairs,
    rollups,
)
from dutyfree.schemas import FLIGHT, VISIT, to_ddl
from dutyfree.sinks.loads import LoadError, conform_to_schema
from dutyfree.sinks.tables import Warehouse
from dutyfree.sources.database import DumpedDatabase
from dutyfree.sources.datasets import stage_daily_files, read_table, visit_archive
from dutyfree.sources.flight_files import list_file_dates
from dutyfree.sources.topic import FolderTopic
from dutyfree.visits import audience
from dutyfree.visits.counts import raw_log_count

log = logging.getLogger(__name__)

LINES_PER_BAD_RECORD = 20
# Initial high-water mark: incremental imports treat data through this date as already imported.
IMPORTED_THROUGH = date(2019, 5, 13)


def daily_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delay job for every daily file and return the union of the three report tables."""
    warehouse = Warehouse.scratch(spark)
    folder = stage_daily_files(spark, data_dir)
    daily_delays.daily_delay_job(
        warehouse,
        folder,
        storage.new_scratch_path(spark),
        list_file_dates(spark, folder),
    )
    return daily_delays.read_delay_reports(warehouse)


def flight_files_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily files, stopping at the first invalid one, and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    folder = stage_daily_files(spark, data_dir)
    flight_loads.load_daily_files(warehouse, folder, list_file_dates(spark, folder))
    return warehouse.table(flight_loads.FLIGHT_FACTS).read()


def load_unpartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily files at once and return the unpartitioned table plus the rejected lines with their reasons.

    Up to 5% of lines may be invalid. Above that threshold the load fails and only the rejected lines are returned.
    """
    warehouse = Warehouse.scratch(spark)
    folder = stage_daily_files(spark, data_dir)
    max_bad_records = (
        read_table(spark, data_dir, "flight_lines").count() // LINES_PER_BAD_RECORD
    )
    try:
        flight_loads.load_unpartitioned(
            warehouse, folder, list_file_dates(spark, folder), max_bad_records
        )
    except LoadError as exc:
        log.error("nothing was loaded: %s", exc)
    loaded_df = warehouse.table(flight_loads.UNPARTITIONED_FLIGHTS).read()
    return loaded_df.unionByName(
        warehouse.table(flight_loads.REJECTED_LINES).read(), allowMissingColumns=True
    )


def detected_schema_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily files with schema inference and return the flight columns and the inferred schema."""
    result = detected_loads.load_with_inferred_schema(
        Warehouse.scratch(spark),
        stage_daily_files(spark, data_dir),
        "json",
        "detected_flights",
        "flight_date",
    )
    df = result.table.read() if result.table else spark.range(0)
    columns = (
        (
            F.col(name)
            if result.kinds.get(name) == sql_type
            else F.lit(None).cast(sql_type).alias(name)
        )
        for name, sql_type in FLIGHT.items()
    )
    return df.select(
        *columns,
        F.lit(",".join(map(":".join, result.kinds.items()))).alias("table_schema"),
    )


def flight_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of the flights in the daily files, with its validity period."""
    warehouse = Warehouse.scratch(spark)
    history.update_flight_history(
        warehouse, read_table(spark, data_dir, "flight_lines")
    )
    return warehouse.table(history.FLIGHT_VERSIONS).read()


def flight_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines from the daily files, with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    flight_loads.quarantine_lines(
        warehouse, read_table(spark, data_dir, "flight_lines")
    )
    return warehouse.table(flight_loads.QUARANTINE).read()


def flight_table_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated flight table, without exact duplicates or repeated entries of a flight."""
    warehouse = Warehouse.scratch(spark)
    flight_loads.store_distinct_flights(
        warehouse, read_table(spark, data_dir, "flights")
    )
    return warehouse.table(flight_loads.DISTINCT_FLIGHTS).read()


def flight_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily files into the flight table and return it with each row's origin."""
    warehouse = Warehouse.scratch(spark)
    lines = read_table(spark, data_dir, "flight_lines")
    corrections.flight_corrections_upsert(
        warehouse, lines, initial=read_table(spark, data_dir, "flights")
    )
    return (
        warehouse.table(corrections.MERGED_FLIGHTS).read().drop("file_date", "line_id")
    )


def source_flights_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights per day in the source database."""
    return flights_per_day(DumpedDatabase(spark, data_dir).table("flights"))


def database_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full import of the database's flights and return the warehouse table."""
    source = DumpedDatabase(spark, data_dir)
    folder = storage.new_scratch_path(spark)
    return (
        imports.database_import_job(source, "flights", folder, Warehouse.scratch(spark))
        .read()
        .selectExpr(*FLIGHT)
    )


def database_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the database's flights as comma-separated text and return the exported records."""
    folder = storage.new_scratch_path(spark)
    column_order = ["id", *(name for name in FLIGHT if name != "id")]
    imports.database_text_export(
        DumpedDatabase(spark, data_dir), "flights", folder, columns=column_order
    )
    return spark.read.text(folder, lineSep="\n").toDF("record_text")


def database_incremental_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import flights incrementally by date and return them with the saved high-water mark."""
    return _import_twice(spark, data_dir, "flight_date", IMPORTED_THROUGH)


def database_incremental_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import flights incrementally by id, flagging those that a date-based high-water mark would miss.

    The import starts at the lowest id with a flight_date after IMPORTED_THROUGH.
    """
    is_new = F.col("flight_date") > IMPORTED_THROUGH
    last_imported_id = F.coalesce(
        F.min(F.when(is_new, F.col("id"))) - 1, F.max("id"), F.lit(0)
    )
    (last_value,) = read_table(spark, data_dir, "flights").agg(last_imported_id).first()
    imported_df = _import_twice(spark, data_dir, "id", last_value)
    return imported_df.withColumn("missed_by_date_mark", ~is_new).selectExpr(
        *FLIGHT, "missed_by_date_mark", "new_mark"
    )


def database_increment_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental imports by date and return the warehouse's flights.

    Each imported row includes its high-water mark and the table's row count after its load. The source gains
    one day of data, then a second day, then the remainder. The second and third extracts are loaded together.
    """
    warehouse = Warehouse.scratch(spark)
    increments = imports.IncrementStore(
        spark, storage.new_scratch_path(spark), "flights"
    )
    spec = imports.import_table_spec("flights", {**FLIGHT, "extract_mark": "date"})

    def get_snapshot(days: int) -> DumpedDatabase:
        return DumpedDatabase(
            spark, data_dir, F.col("flight_date") <= IMPORTED_THROUGH + timedelta(days)
        )

    warehouse.table(spec).append(
        conform_to_schema(get_snapshot(0).table("flights"), spec.schema)
    )
    for sources in (
        [get_snapshot(1)],
        [get_snapshot(2), DumpedDatabase(spark, data_dir)],
        [],
    ):
        for source in sources:
            increments.import_new_rows(source, "flight_date", IMPORTED_THROUGH)
        counts = increments.load_into(warehouse, spec)
    count_by_watermark = F.map_from_arrays(
        F.lit(list(counts)).cast("array<date>"), F.lit(list(counts.values()))
    )
    return (
        warehouse.table(spec)
        .read()
        .withColumn(
            "table_rows", count_by_watermark[F.col("extract_mark")].cast("bigint")
        )
    )


def _import_twice(
    spark: SparkSession, data_dir: str, check_column: str, last_value: object
) -> DataFrame:
    """Run an incremental import, then rerun from the saved high-water mark to simulate the next scheduled run."""
    increments = imports.IncrementStore(
        spark, storage.new_scratch_path(spark), "flights"
    )
    for _ in range(2):
        watermark = increments.import_new_rows(
            DumpedDatabase(spark, data_dir), check_column, last_value
        )
    return increments.read(FLIGHT).withColumn(
        "new_mark", F.lit(watermark).cast(FLIGHT[check_column])
    )


def publish_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the page requests as visits and return each message with its parsed fields."""
    topic = FolderTopic(storage.new_scratch_path(spark))
    publishing.publish_visits(read_table(spark, data_dir, "page_requests"), topic)
    field_names = [
        "date_time",
        "state",
        "ip_address",
        "category",
        "sub_cat",
        "type",
        "pid",
    ]
    parsed_visit = F.from_json("value", to_ddl({**VISIT, "date_time": "string"}))
    messages = (
        topic.read(spark)
        .select(decode_payload(F.col("value")).alias("value"))
        .withColumn("visit", parsed_visit)
    )
    return messages.selectExpr(*(f"visit.{name}" for name in field_names), "value")


def archive_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the table defined over the archive."""
    return raw_log_count(visit_archive(Warehouse.scratch(spark), data_dir).read())


def visit_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the archive and return the warehouse's daily browse counts."""
    warehouse = Warehouse.scratch(spark)
    rollups.visit_rollup_job(
        visit_archive(warehouse, data_dir), storage.new_scratch_path(spark), warehouse
    )
    return warehouse.table(rollups.BROWSE_VISITS).read()


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a date-partitioned table and return its rows."""
    warehouse = Warehouse.scratch(spark)
    rollups.archive_compaction(visit_archive(warehouse, data_dir), warehouse)
    return warehouse.table(rollups.VISITS_BY_DAY).read()


def archive_sub_cat_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive with missing sub_cat values imputed where other visits to the same page agree."""
    return repairs.repair_archive(
        read_table(spark, data_dir, "visit_archive"), Warehouse.scratch(spark)
    ).read()


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per type over a rolling seven-day window from the stored daily sketches."""
    sketches = rollups.store_visitor_sketches(
        read_table(spark, data_dir, "visit_archive"), Warehouse.scratch(spark)
    )
    return audience.approx_rolling_visitors(sketches.read())
