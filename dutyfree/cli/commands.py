"""CLI command handlers. Each declares its option groups and passes the parsed arguments to one job."""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from dutyfree.cli.options import Run
from dutyfree.flights.delays import flights_per_day
from dutyfree.functions.visit_json import parse_visits
from dutyfree.plans import (
    corrections,
    detected_loads,
    flight_loads,
    history,
    imports,
    publishing,
    repairs,
    rollups,
)
from dutyfree.plans.daily_delays import daily_delay_job
from dutyfree.reports import all_queries
from dutyfree.sources.database import JdbcDatabase
from dutyfree.sources.queries import sql_over_views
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
from dutyfree.streaming.runner import stream_console_sink
from dutyfree.visits.audience import approx_visitors_between
from dutyfree.visits.counts import cart_counts, raw_log_count

COMMANDS: dict[str, tuple[Callable[[Run], StreamingQuery | None], tuple[str, ...]]] = {}


def command(*option_groups: str) -> Callable:
    """Register a function as a CLI command of the same name, with underscores replaced by dashes."""

    def register(handler: Callable) -> Callable:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, option_groups
        return handler

    return register


@command("files", "dates", "output", "warehouse")
def daily_delays(run: Run) -> None:
    """Write the three delay reports for the daily flight files and load them into the warehouse."""
    daily_delay_job(run.warehouse, run.args.files, run.args.output, run.dates)


@command("files", "dates", "warehouse")
def load_flights(run: Run) -> None:
    """Append the daily files to the fact table, failing on the first invalid file."""
    result = flight_loads.load_daily_files(run.warehouse, run.args.files, run.dates)
    if result.stopped_at:
        raise SystemExit(
            f"the file of {result.stopped_at} has a bad line; check-flights tells which"
        )


@command("files", "dates", "tolerance", "warehouse")
def load_unpartitioned(run: Run) -> None:
    """Append the daily files to an unpartitioned table, skipping bad records up to the configured limit."""
    flight_loads.load_unpartitioned(
        run.warehouse, run.args.files, run.dates, run.args.max_bad_records
    )


@command("files", "dates", "warehouse")
def check_flights(run: Run) -> None:
    """Parse the daily files into typed flight records and quarantine invalid lines."""
    print(flight_loads.quarantine_lines(run.warehouse, run.lines))


@command("files", "dates", "initial", "warehouse")
def merge_corrections(run: Run) -> None:
    """Upsert new and corrected flights from the daily files into the merged table by id."""
    initial_flights = (
        run.spark.table(run.args.initial_table) if run.args.initial_table else None
    )
    corrections.flight_corrections_upsert(run.warehouse, run.lines, initial_flights)


@command("files", "detection", "warehouse")
def load_detected(run: Run) -> None:
    """Append new files from a directory to a table, inferring the schema from the first file."""
    args = run.args
    detected_loads.load_with_inferred_schema(
        run.warehouse, args.files, args.format, args.into, args.partition_by
    )


@command("files", "dates", "warehouse")
def extend_history(run: Run) -> None:
    """Add new and changed flights from the daily files to the version history."""
    history.update_flight_history(run.warehouse, run.lines)


@command("day", "warehouse", "result")
def flights_as_of(run: Run) -> None:
    """Query the flight history as of a given date."""
    run.deliver(history.flights_as_of(run.warehouse, run.args.day))


@command("table", "warehouse")
def dedup_flights(run: Run) -> None:
    """Store the latest record for each flight from a catalog table or parquet.`<path>`."""
    flight_loads.store_distinct_flights(run.warehouse, run.spark.table(run.args.table))


@command("statement", "source", "result")
def query_source(run: Run) -> None:
    """Run a query on the source database."""
    source = run.source
    if not isinstance(source, JdbcDatabase):
        raise SystemExit("only a JDBC source can run a query")
    run.deliver(source.query(run.args.statement))


@command("source", "table", "result")
def count_source(run: Run) -> None:
    """Count flights per day in the source database."""
    run.deliver(flights_per_day(run.source.table(run.args.table)))


@command("source", "table", "ranges", "output", "warehouse")
def import_table(run: Run) -> None:
    """Extract a full source table as Avro and load it into the warehouse."""
    args = run.args
    imports.database_import_job(
        run.source, args.table, args.output, run.warehouse, args.split_by, args.ranges
    )


@command("source", "table", "ranges", "output")
def extract_table(run: Run) -> None:
    """Extract a full source table as Avro without loading it, and print the output directory."""
    print(
        imports.extract_table(
            run.source,
            run.args.table,
            run.args.output,
            run.args.split_by,
            run.args.ranges,
        )
    )


@command("source", "table", "ranges", "output")
def export_text(run: Run) -> None:
    """Export a full source table as comma-separated text."""
    imports.database_text_export(
        run.source, run.args.table, run.args.output, run.args.split_by, run.args.ranges
    )


@command("source", "table", "ranges", "mark", "output")
def import_increment(run: Run) -> None:
    """Extract source rows above the saved high-water mark, and print the new mark."""
    args = run.args
    increment_store = imports.IncrementStore(run.spark, run.args.output, run.args.table)
    print(
        increment_store.import_new_rows(
            run.source, args.check_column, args.last_value, args.split_by, args.ranges
        )
    )


@command("files", "table", "warehouse")
def load_increments(run: Run) -> None:
    """Append pending incremental extracts to the warehouse table."""
    imports.IncrementStore(run.spark, run.args.files, run.args.table).load_into(
        run.warehouse
    )


@command("files", "topic")
def publish_visits(run: Run) -> None:
    """Publish a Parquet log of page requests to the topic."""
    publishing.publish_visits(run.spark.read.parquet(run.args.files), run.topic)


@command("archive", "warehouse", "result")
def count_archive(run: Run) -> None:
    """Register the visit archive as a table and count its rows."""
    run.deliver(raw_log_count(run.archive.read()))


@command("archive", "snapshots", "warehouse")
def rollup_visits(run: Run) -> None:
    """Count archived browse visits per day, save a snapshot and load it."""
    rollups.visit_rollup_job(run.archive, run.args.snapshots, run.warehouse)


@command("snapshots", "warehouse")
def load_snapshots(run: Run) -> None:
    """Load pending rollup snapshots into the history table."""
    rollups.load_rollup_snapshots(run.args.snapshots, run.warehouse)


@command("archive", "warehouse")
def compact_archive(run: Run) -> None:
    """Copy the archive into a table partitioned by day."""
    rollups.archive_compaction(run.archive, run.warehouse)


@command("archive", "warehouse")
def repair_archive(run: Run) -> None:
    """Store a copy of the archive with missing sub_cat values backfilled."""
    repairs.repair_archive(run.archive.read(), run.warehouse)


@command("archive", "warehouse")
def sketch_visitors(run: Run) -> None:
    """Store a sketch of the archive's distinct visitors per day and type."""
    rollups.store_visitor_sketches(run.archive.read(), run.warehouse)


@command("days", "warehouse", "result")
def estimate_visitors(run: Run) -> None:
    """Estimate distinct visitors per type over a date range from the stored sketches."""
    sketches = run.warehouse.table(rollups.VISITOR_SKETCHES).read()
    run.deliver(
        approx_visitors_between(sketches, run.args.first_day, run.args.last_day)
    )


@command("topic", "archive", "warehouse", "stream")
def stream_archive(run: Run) -> StreamingQuery:
    """Append every message from the topic to the archive."""
    return archiving.start_raw_archive(run.messages, run.archive, **run.stream)


@command("topic", "archive", "warehouse", "stream")
def stream_dead_letters(run: Run) -> StreamingQuery:
    """Archive valid messages and route invalid ones to the dead-letter table."""
    return archiving.start_dead_letters(
        run.messages, run.archive, run.warehouse, **run.stream
    )


@command("topic", "archive", "warehouse", "stream")
def stream_rollup(run: Run) -> StreamingQuery:
    """Archive the topic and keep the archive's daily browse counts up to date."""
    return browse_counts.start_topic_to_rollup(
        run.messages, run.archive, run.warehouse, **run.stream
    )


@command("topic", "warehouse", "stream", "state")
def stream_dedup(run: Run) -> StreamingQuery:
    """Stream deduplicated visits from the topic into a table."""
    return archiving.start_visit_dedup(run.messages, run.warehouse, **run.stream)


@command("topic", "warehouse", "stream", "state")
def stream_cart_counts(run: Run) -> StreamingQuery:
    """Maintain running totals of cart events in a table."""
    return carts.start_cart_counts(run.messages, run.warehouse, **run.stream)


@command("topic", "stream", "state")
def show_cart_counts(run: Run) -> StreamingQuery:
    """Print the running totals of cart events on every trigger."""
    return stream_console_sink(cart_counts(parse_visits(run.messages)), **run.stream)


@command("topic", "warehouse", "stream", "state")
def stream_cart_windows(run: Run) -> StreamingQuery:
    """Aggregate cart events in 30-second windows, including all late events."""
    return carts.start_cart_windows(run.messages, run.warehouse, **run.stream)


@command("topic", "warehouse", "stream", "state")
def stream_timely_windows(run: Run) -> StreamingQuery:
    """Aggregate cart events in windows, dropping late events to bound state."""
    return carts.start_timely_cart_windows(run.messages, run.warehouse, **run.stream)


@command("topic", "output", "stream", "state")
def export_windows(run: Run) -> StreamingQuery:
    """Write each finalized cart window once as Avro."""
    return carts.start_window_export(run.messages, run.args.output, **run.stream)


@command("files", "warehouse", "stream")
def watch_windows(run: Run) -> StreamingQuery:
    """Load exported cart windows as their files arrive."""
    return carts.start_window_loads(run.args.files, run.warehouse, **run.stream)


@command("topic", "warehouse", "stream")
def stream_browse_counts(run: Run) -> StreamingQuery:
    """Maintain daily browse counts from the topic."""
    return browse_counts.start_daily_browse_counts(
        run.messages, run.warehouse, **run.stream
    )


@command("topic", "warehouse", "stream")
def stream_top_products(run: Run) -> StreamingQuery:
    """Maintain the top five products by cart events in each sliding window."""
    return top_products.start_sliding_top_products(
        run.messages, run.warehouse, **run.stream
    )


@command("topic", "archive", "warehouse", "stream")
def stream_spikes(run: Run) -> StreamingQuery:
    """Maintain alerts for types whose traffic share spikes above the archive baseline."""
    return spikes.start_traffic_spikes(
        run.messages, run.archive.read(), run.warehouse, **run.stream
    )


@command("topic", "warehouse", "stream")
def stream_sessions(run: Run) -> StreamingQuery:
    """Maintain a table of visitor sessions."""
    return sessions.start_visitor_sessions(run.messages, run.warehouse, **run.stream)


@command("topic", "warehouse", "stream")
def stream_matches(run: Run) -> StreamingQuery:
    """Match each browse event to the cart event that followed it."""
    return matching.start_browse_cart_match(run.messages, run.warehouse, **run.stream)


@command("topic", "archive", "warehouse", "stream", "state")
def stream_profiles(run: Run) -> StreamingQuery:
    """Maintain one profile per visitor, bootstrapped from the archive."""
    return profiles.start_visitor_profiles(
        run.messages, run.archive.read(), run.warehouse, **run.stream
    )


@command("warehouse", "result")
def show_profiles(run: Run) -> None:
    """Output the current visitor profiles."""
    run.deliver(profiles.current_profiles(run.warehouse))


@command("topic", "warehouse", "stream")
def stream_heavy_visitors(run: Run) -> StreamingQuery:
    """Maintain a fixed-size heavy-hitters summary of visitor addresses."""
    return heavy.start_heavy_visitors(run.messages, run.warehouse, **run.stream)


@command("warehouse", "result")
def show_heavy_visitors(run: Run) -> None:
    """List the addresses that have sent about 0.1% of all messages or more."""
    run.deliver(heavy.heavy_visitors(run.warehouse))


@command("files", "warehouse", "stream")
def watch_flights(run: Run) -> StreamingQuery:
    """Load or reject each daily flight file as it arrives."""
    return arrivals.start_flight_file_loads(run.args.files, run.warehouse, **run.stream)


@command("files", "warehouse", "stream")
def watch_delays(run: Run) -> StreamingQuery:
    """Refresh the airline delay report as daily files arrive."""
    return arrivals.start_delay_report_refresh(
        run.args.files, run.warehouse, **run.stream
    )


@command("query", "data", "result")
def query(run: Run) -> None:
    """Run a predefined query against a data directory."""
    run.deliver(all_queries()[run.args.name](run.spark, run.args.data))


@command("statement", "views", "data", "result")
def sql(run: Run) -> None:
    """Run ad hoc SQL against a data directory's `flights` and `visits` views."""
    custom_views = dict(view.split("=", 1) for view in run.args.view)
    run.deliver(
        sql_over_views(run.spark, run.args.data, run.args.statement, **custom_views)
    )
