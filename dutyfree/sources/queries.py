"""Standalone queries that run each reader and parser against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dutyfree.functions import visit_json, visit_uri
from dutyfree.sources import flight_files, views
from dutyfree.sources.datasets import stage_daily_files, read_table
from dutyfree.visits.counts import with_event_date

ACTIVITY_VIEWS = {
    "flight_days": """
        SELECT 'flights' AS domain, flight_date AS day, count(*) AS records, count_if(arrival_delay >= 15) AS notable
        FROM flights GROUP BY flight_date""",
    "visit_days": """
        SELECT 'visits' AS domain, event_date AS day, count(*) AS records, count(pid) AS notable
        FROM visits GROUP BY event_date""",
    "activity": "SELECT * FROM flight_days UNION ALL SELECT * FROM visit_days",
}
ACTIVITY_STATEMENT = "SELECT domain, day, records, notable, notable / records AS notable_share FROM activity"


def sql_over_views(
    spark: SparkSession,
    data_dir: str,
    statement: str = ACTIVITY_STATEMENT,
    **extra_views: str
) -> DataFrame:
    """Run a SQL statement against the `flights` and `visits` views, the activity views and any `extra_views`.

    The default statement returns each day's record count and its share of delayed flights or cart events.
    """
    tables = {
        "flights": read_table(spark, data_dir, "flights"),
        "visits": with_event_date(read_table(spark, data_dir, "visit_archive")),
    }
    return views.sql_over_views(
        spark, {**tables, **ACTIVITY_VIEWS, **extra_views}, statement
    )


def json_daily_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily files, with a typed column for each JSON key they contain."""
    folder = stage_daily_files(spark, data_dir)
    return flight_files.json_daily_scan(
        spark, folder, *flight_files.list_file_dates(spark, folder)
    )


def json_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily files with the declared schema, keeping the raw text of records that violate it."""
    folder = stage_daily_files(spark, data_dir)
    return flight_files.json_schema_scan(
        spark, folder, *flight_files.list_file_dates(spark, folder)
    )


def parse_visit_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each topic message into a visit."""
    return visit_json.parse_visits(
        read_table(spark, data_dir, "visit_messages"), "message_id"
    )


def parse_visit_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page request into a visit."""
    return visit_uri.parse_visit_uri(read_table(spark, data_dir, "page_requests"))


def encode_visit_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each archived visit as a JSON message that can be republished to the topic."""
    return read_table(spark, data_dir, "visit_archive").select(
        visit_json.encode_visit_json().alias("value")
    )
