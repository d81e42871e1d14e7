"""Readers for the five input tables, each stored as `<name>.parquet` (a file or a folder of part files)."""

from pyspark.sql import DataFrame, SparkSession

from dutyfree import storage
from dutyfree.schemas import FLIGHT, FLIGHT_LINE, MESSAGE, PAGE_REQUEST, VISIT, to_ddl
from dutyfree.sinks.files import restore_daily_files
from dutyfree.sinks.tables import Warehouse
from dutyfree.sources.archive import VisitArchive

TABLES = {
    "flights": FLIGHT,
    "flight_lines": FLIGHT_LINE,
    "visit_archive": VISIT,
    "visit_messages": MESSAGE,
    "page_requests": PAGE_REQUEST,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def stage_daily_files(
    spark: SparkSession, data_dir: str, in_order: bool = False
) -> str:
    """Rebuild the daily files from `flight_lines` in a new scratch folder and return its path."""
    folder = storage.new_scratch_path(spark)
    restore_daily_files(read_table(spark, data_dir, "flight_lines"), folder, in_order)
    return folder


def visit_archive(warehouse: Warehouse, data_dir: str) -> VisitArchive:
    """Return the `visit_archive` dataset as a VisitArchive in the given warehouse."""
    return VisitArchive(warehouse, table_path(data_dir, "visit_archive"))
