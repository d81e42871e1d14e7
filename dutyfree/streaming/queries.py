"""Run each streaming job to completion on the tables in a data directory, writing to a scratch warehouse.

The `visit_messages` table serves as the topic's backlog, and `flight_lines` is first staged as
daily files. Each function returns its job's output table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dutyfree import storage
from dutyfree.functions.clock import HOUR_SECONDS
from dutyfree.plans.rollups import BROWSE_VISITS
from dutyfree.session import scoped_settings
from dutyfree.sinks.appending import SETTLED_HOUR
from dutyfree.sinks.tables import TableSpec, Warehouse
from dutyfree.sources.archive import VisitArchive
from dutyfree.sources.datasets import stage_daily_files, read_table, table_path
from dutyfree.sources.topic import FolderTopic
from dutyfree.streaming import (
    archiving,
    arrivals,
    browse_counts,
    carts,
    heavy,
    matching,
    profiles,
    sessions,
    spikes,
    top_products,
)
from dutyfree.streaming.replay import replay_by_arrival_time
from dutyfree.streaming.runner import AVAILABLE_NOW
from dutyfree.visits.counts import with_pids_as_text


def stream_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive of all parsed messages."""
    archive = _new_archive(Warehouse.scratch(spark))
    _run_available_now(
        spark,
        archiving.start_raw_archive,
        _read_message_stream(spark, data_dir),
        archive,
    )
    return archive.read()


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-lettered messages with their rejection reason and hex-encoded payload."""
    warehouse = Warehouse.scratch(spark)
    _run_available_now(
        spark,
        archiving.start_dead_letters,
        _read_message_stream(spark, data_dir),
        _new_archive(warehouse),
        warehouse,
    )
    dead_letters = warehouse.table(archiving.DEAD_LETTERS).read()
    return dead_letters.selectExpr(
        "message_id",
        "partition_no",
        "partition_offset",
        "reason",
        "hex(value) AS value_hex",
    )


def stream_visit_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's deduplicated visits."""
    return _stream_topic_to_table(
        spark, data_dir, archiving.start_visit_dedup, archiving.DISTINCT_VISITS
    ).drop("event_date")


def stream_cart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals of cart events."""
    return _stream_topic_to_table(
        spark, data_dir, carts.start_cart_counts, carts.CART_COUNTS
    )


def stream_cart_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 30-second cart windows, including late events."""
    return with_pids_as_text(
        _stream_topic_to_table(
            spark, data_dir, carts.start_cart_windows, carts.CART_WINDOWS
        )
    )


def stream_cart_windows_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermarked cart windows, replaying one micro-batch per hour of arrival time."""
    warehouse = Warehouse.scratch(spark)
    checkpoint = storage.new_scratch_path(spark)
    topic = FolderTopic(storage.new_scratch_path(spark))
    messages = topic.subscribe(spark)
    # Disable no-data micro-batches, since the next hour's batch evicts expired windows anyway.
    with scoped_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        query = carts.start_timely_cart_windows(
            messages, warehouse, checkpoint, "0 seconds"
        )
    try:
        for _ in replay_by_arrival_time(
            read_table(spark, data_dir, "visit_messages"), topic, HOUR_SECONDS
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    return with_pids_as_text(
        warehouse.table(carts.TIMELY_CART_WINDOWS).read().drop(SETTLED_HOUR)
    )


def cart_window_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the closed cart windows as Avro, load the files and return the resulting table."""
    export_dir = storage.new_scratch_path(spark)
    warehouse = Warehouse.scratch(spark)
    _run_available_now(
        spark,
        carts.start_window_export,
        _read_message_stream(spark, data_dir),
        export_dir,
    )
    _run_available_now(spark, carts.start_window_loads, export_dir, warehouse)
    return with_pids_as_text(
        warehouse.table(carts.CLOSED_CART_WINDOWS).read().drop("window_date")
    )


def stream_daily_browse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's daily browse counts."""
    return _stream_topic_to_table(
        spark,
        data_dir,
        browse_counts.start_daily_browse_counts,
        browse_counts.LIVE_BROWSE_VISITS,
    )


def topic_to_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic to the archive and return the archive's daily browse counts."""
    warehouse = Warehouse.scratch(spark)
    archive = _new_archive(warehouse, history=table_path(data_dir, "visit_archive"))
    _run_available_now(
        spark,
        browse_counts.start_topic_to_rollup,
        _read_message_stream(spark, data_dir),
        archive,
        warehouse,
    )
    return warehouse.table(BROWSE_VISITS).read()


def stream_sliding_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most carted products in each sliding window."""
    rankings = _stream_topic_to_table(
        spark,
        data_dir,
        top_products.start_sliding_top_products,
        top_products.TOP_PRODUCTS,
    )
    return rankings.drop("window_date")


def stream_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows in which a type's traffic share reached three times its baseline in the archive."""
    warehouse = Warehouse.scratch(spark)
    history = read_table(spark, data_dir, "visit_archive")
    _run_available_now(
        spark,
        spikes.start_traffic_spikes,
        _read_message_stream(spark, data_dir),
        history,
        warehouse,
    )
    return warehouse.table(spikes.TRAFFIC_SPIKES).read().drop("window_date")


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visitor sessions built from the topic's on-time events."""
    return _stream_topic_to_table(
        spark, data_dir, sessions.start_visitor_sessions, sessions.SESSIONS
    ).drop(SETTLED_HOUR)


def stream_browse_cart_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each on-time browse event with its matching cart event, if any."""
    matches = _stream_topic_to_table(
        spark, data_dir, matching.start_browse_cart_match, matching.MATCHES
    )
    return matches.drop(SETTLED_HOUR).withColumnRenamed("date_time", "browse_time")


def stream_visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visitor profiles, bootstrapped from the archive and updated from the topic."""
    warehouse = Warehouse.scratch(spark)
    history = read_table(spark, data_dir, "visit_archive")
    _run_available_now(
        spark,
        profiles.start_visitor_profiles,
        _read_message_stream(spark, data_dir),
        history,
        warehouse,
    )
    return profiles.current_profiles(warehouse)


def stream_heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP addresses that sent at least 0.1% of the topic's messages."""
    warehouse = Warehouse.scratch(spark)
    _run_available_now(
        spark,
        heavy.start_heavy_visitors,
        _read_message_stream(spark, data_dir),
        warehouse,
    )
    return heavy.heavy_visitors(warehouse)


def flight_files_load_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load log after processing all daily files."""
    warehouse = Warehouse.scratch(spark)
    _run_available_now(
        spark,
        arrivals.start_flight_file_loads,
        stage_daily_files(spark, data_dir),
        warehouse,
    )
    return warehouse.table(arrivals.LOAD_LOG).read()


def delay_report_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline delay report with all late-arriving records and corrections applied."""
    warehouse = Warehouse.scratch(spark)
    _run_available_now(
        spark,
        arrivals.start_delay_report_refresh,
        stage_daily_files(spark, data_dir, in_order=True),
        warehouse,
    )
    return warehouse.table(arrivals.AIRLINE_DELAYS).read()


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderTopic(table_path(data_dir, "visit_messages")).subscribe(spark)


def _new_archive(warehouse: Warehouse, history: str | None = None) -> VisitArchive:
    return VisitArchive(warehouse, storage.new_scratch_path(warehouse.spark), history)


def _run_available_now(
    spark: SparkSession, start_query: Callable[..., StreamingQuery], *args: object
) -> None:
    start_query(
        *args, checkpoint=storage.new_scratch_path(spark), trigger=AVAILABLE_NOW
    ).awaitTermination()


def _stream_topic_to_table(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    spec: TableSpec,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    _run_available_now(
        spark, start_query, _read_message_stream(spark, data_dir), warehouse
    )
    return warehouse.table(spec).read()
