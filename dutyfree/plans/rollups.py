"""Rollup and compaction jobs for the visit archive."""

import math

from pyspark.sql import DataFrame

from dutyfree import storage
from dutyfree.schemas import VISIT
from dutyfree.session import scoped_settings
from dutyfree.sinks.files import write_parquet_snapshot, new_run_id
from dutyfree.sinks.loads import log_row_count, require_equal_counts
from dutyfree.sinks.merging import MergeTable
from dutyfree.sinks.tables import Table, TableSpec, Warehouse
from dutyfree.sources.archive import VisitArchive
from dutyfree.sources.files import parquet_glob_scan, extract_from_path
from dutyfree.visits.audience import daily_visitor_sketches
from dutyfree.visits.counts import daily_browse_visits, with_event_date

BROWSE_COUNT = {
    "event_date": "date",
    "type": "string",
    "state": "string",
    "category": "string",
    "visit_count": "bigint",
}

BROWSE_VISITS = TableSpec("daily_browse_visits", BROWSE_COUNT, ("event_date",))
BROWSE_HISTORY = TableSpec(
    "daily_browse_history", {"snapshot_id": "bigint", **BROWSE_COUNT}, ("snapshot_id",)
)
VISITS_BY_DAY = TableSpec(
    "visits_by_day", {**VISIT, "event_date": "date"}, ("event_date",)
)
VISITOR_SKETCHES = TableSpec(
    "daily_visitor_sketches",
    {
        "event_date": "date",
        "type": "string",
        "event_count": "bigint",
        "visitor_sketch": "binary",
    },
    ("event_date",),
)

# Limit concurrent writers per task, since each open Parquet file buffers a row group.
OPEN_FILES_PER_TASK = 16
# Dates are hash-partitioned across tasks, so the average per task must stay well below OPEN_FILES_PER_TASK.
DAYS_PER_TASK = 4


def visit_rollup_job(
    archive: VisitArchive, snapshot_root: str, warehouse: Warehouse
) -> int:
    """Write the archive's daily browse counts to a new snapshot, load it and return the table's row count.

    Each snapshot is a full recomputation, so only this run's snapshot is loaded, overwriting its date partitions.
    The table records the archive's last batch as processed, so a stream interrupted during that batch does not
    double-count it.
    """
    last_batch = archive.last_batch()
    snapshot = write_parquet_snapshot(
        daily_browse_visits(archive.read()), snapshot_root, new_run_id()
    )
    table = MergeTable(warehouse, BROWSE_VISITS)
    table.adopt(snapshot, last_batch)
    return log_row_count(table)


def load_rollup_snapshots(snapshot_root: str, warehouse: Warehouse) -> int:
    """Load new snapshots into the history table, ignoring unknown columns, and return its row count."""
    spark = warehouse.spark
    table = warehouse.table(BROWSE_HISTORY)
    loaded = {int(snapshot_id) for (snapshot_id,) in table.partitions()}
    pending = [
        name
        for name in storage.list_names(spark, snapshot_root)
        if name.isdecimal() and int(name) not in loaded
    ]
    if pending:
        df = parquet_glob_scan(
            spark, [f"{snapshot_root}/{name}" for name in pending], BROWSE_COUNT
        )
        # Each snapshot is one partition, so retrying an interrupted load cannot duplicate it.
        table.replace_partitions(
            df.withColumn(
                "snapshot_id", extract_from_path("/([0-9]+)/[^/]+$").cast("bigint")
            )
        )
    return log_row_count(table)


def archive_compaction(
    archive: VisitArchive, warehouse: Warehouse, target_partition_size: str = "512m"
) -> int:
    """Compact the archive into a date-partitioned table of a few large files and return its row count.

    Each file is written from about `target_partition_size` of shuffle data: one file for a small date
    partition, several for a large one. The archive is not modified.

    Each task streams rows to one concurrent writer per date, because sorting by date first would use several
    times `target_partition_size` in memory. A task falls back to sorting its remaining rows only when it
    reaches `OPEN_FILES_PER_TASK` dates, so an archive with many dates is spread across more tasks.
    """
    visits = with_event_date(archive.read())
    table = warehouse.table(VISITS_BY_DAY)
    num_days = visits.select("event_date").distinct().count()
    num_tasks = max(
        int(warehouse.spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(num_days / DAYS_PER_TASK),
    )
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_partition_size,
        "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK),
        "spark.sql.shuffle.partitions": str(num_tasks),
        # Coalescing more dates into a task would keep more files open without reducing the file count.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(warehouse.spark, settings):
        table.replace_all(visits)
    row_count = log_row_count(table)
    require_equal_counts("compacted archive", visits.count(), row_count)
    return row_count


def store_visitor_sketches(visits: DataFrame, warehouse: Warehouse) -> Table:
    """Overwrite the sketch partitions for the dates in `visits`, leaving other partitions unchanged.

    `visits` must contain complete data for every date it covers.
    """
    table = warehouse.table(VISITOR_SKETCHES)
    table.replace_partitions(daily_visitor_sketches(visits))
    return table
