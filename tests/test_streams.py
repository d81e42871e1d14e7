"""Multi-batch tests for the streaming jobs, with failures injected at the most critical points."""

import json
import logging
from collections import Counter
from datetime import timedelta
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from dutyfree import storage
from dutyfree.formats import AVRO
from dutyfree.functions.visit_json import parse_visits
from dutyfree.plans.rollups import BROWSE_VISITS, visit_rollup_job
from dutyfree.schemas import MESSAGE, VISIT
from dutyfree.sinks.appending import NEVER_EXPIRES, SETTLED_HOUR
from dutyfree.sinks.files import export_avro
from dutyfree.sinks.merging import MergeTable
from dutyfree.sinks.tables import Table, TableSpec
from dutyfree.sources.archive import VisitArchive
from dutyfree.sources.datasets import read_table, table_path
from dutyfree.sources.files import avro_scan
from dutyfree.sources.topic import FolderTopic, KafkaTopic, from_kafka_records
from dutyfree.sql_files import load_sql
from dutyfree.streaming import (
    archiving,
    arrivals,
    browse_counts,
    carts,
    heavy,
    matching,
    profiles,
    queries,
    runner,
    sessions,
    spikes,
)
from dutyfree.visits.counts import cart_counts, with_pids_as_text
from tests.compare import assert_matches_sql, assert_same_rows, fetch_rows, collect_rows
from tests.faults import stop_after, stop_before, stopping_before_commit
from tests.odd_tables import generate_edge_case_tables
from tests.records import (
    NOON,
    at,
    day,
    make_flight_line,
    make_df,
    make_message,
    visit,
    write_daily_file,
    write_parquet,
)


class FakeTopic:
    """File-backed topic for sending test batches and restarting a job from the same checkpoint after each."""

    def __init__(self, spark, base_dir):
        self.folder = base_dir / "topic"
        self.checkpoint = str(base_dir / "checkpoint")
        self.messages = FolderTopic(str(self.folder)).subscribe(spark)
        self.sent = 0

    def send(self, messages):
        write_parquet(self.folder / f"{self.sent}.parquet", messages, MESSAGE)
        self.sent += len(messages)

    def send_visits(self, *visits):
        self.send(
            [
                make_message(self.sent + index, record)
                for index, record in enumerate(visits)
            ]
        )

    def run(self, start, *args):
        query = start(
            self.messages,
            *args,
            checkpoint=self.checkpoint,
            trigger=runner.AVAILABLE_NOW,
        )
        query.awaitTermination()
        return query

    def replay_odd_messages(self, start, *args):
        """Run the job on two batches of out-of-order edge-case messages, replaying the second batch."""
        messages = generate_edge_case_tables()["visit_messages"]
        self.send(messages[:500])
        self.run(start, *args)
        self.send(messages[500:])
        with stopping_before_commit():
            self.run(start, *args)
        self.run(start, *args)


@pytest.fixture
def feed(spark, tmp_path):
    return FakeTopic(spark, tmp_path)


@pytest.fixture
def archive(warehouse, tmp_path):
    return VisitArchive(warehouse, str(tmp_path / "archive"))


def cart(seconds, pid):
    return visit(date_time=at(seconds), pid=pid)


def get_file_paths(df):
    return {path for (path,) in df.select("_metadata.file_path").collect()}


def get_discovered_file_count(spark):
    """Return the cumulative number of files discovered by Spark's file listings."""
    return (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED().getCount()
    )


def test_batch_ids_do_not_collide_across_checkpoints(spark, archive, tmp_path):
    for name in ("first", "second"):
        feed = FakeTopic(spark, tmp_path / name)
        feed.send_visits(visit(state=name))
        feed.run(archiving.start_raw_archive, archive)
    assert_same_rows(archive.read().select("state"), [("first",), ("second",)])


def test_append_lists_only_new_files_and_date_filter_prunes_partitions(spark, archive):
    archive.append_once(
        make_df(spark, [visit(date_time=at(-86400 * n)) for n in range(1, 31)], VISIT),
        "month",
    )
    assert archive.read().count() == 30
    initial_count = get_discovered_file_count(spark)
    archive.append_once(make_df(spark, [visit()], VISIT), "today")
    assert get_discovered_file_count(spark) == initial_count + 1
    assert archive.by_day.read().filter(f"event_date = '{NOON.date()}'").count() == 1
    assert get_discovered_file_count(spark) == initial_count + 2
    assert spark.table(archive.name).count() == 31


def test_partially_written_batch_recovers_without_duplicates(feed, archive):
    feed.send_visits(visit(), visit(date_time=at(-86400)))
    with stop_after(storage, "move"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        feed.run(archiving.start_raw_archive, archive)
    feed.run(archiving.start_raw_archive, archive)
    assert archive.read().count() == 2


@pytest.mark.parametrize(
    ("stop", "step"),
    [
        (stop_after, (storage, "move")),
        (stop_before, (MergeTable, "merge")),
        (stop_after, (MergeTable, "merge")),
    ],
)
def test_rollup_rebuild_before_restart_does_not_double_count(
    feed, archive, warehouse, tmp_path, stop, step
):
    feed.send_visits(visit(), visit())
    with stop(*step), pytest.raises(StreamingQueryException, match="Stop"):
        feed.run(browse_counts.start_topic_to_rollup, archive, warehouse)
    visit_rollup_job(archive, str(tmp_path / "snapshots"), warehouse)
    feed.send_visits(visit())
    for _ in range(2):
        feed.run(browse_counts.start_topic_to_rollup, archive, warehouse)
    assert_same_rows(
        warehouse.table(BROWSE_VISITS).read().select("visit_count"), [(3,)]
    )


def test_dedup_drops_late_duplicates_without_reading_target_table(feed, warehouse):
    with stop_before(Table, "read"):
        for seconds in (0, 60):
            feed.send_visits(cart(-90000, 1), cart(seconds, 1))
            feed.run(archiving.start_visit_dedup, warehouse)
    assert warehouse.table(archiving.DISTINCT_VISITS).row_count() == 3


@pytest.mark.parametrize(
    ("start", "spec"),
    [
        (sessions.start_visitor_sessions, sessions.SESSIONS),
        (matching.start_browse_cart_match, matching.MATCHES),
        (carts.start_timely_cart_windows, carts.TIMELY_CART_WINDOWS),
    ],
    ids=["sessions", "matches", "windows"],
)
def test_finalized_rows_are_not_rewritten(feed, warehouse, start, spec):
    def run_and_get_finalized_files(*seconds):
        events = [
            visit(date_time=at(n), pid=pid, ip_address=str(n % 7))
            for n in seconds
            for pid in (None, 1)
        ]
        feed.send_visits(*events)
        feed.run(start, warehouse)
        return get_file_paths(
            warehouse.table(spec).read().filter(f"{SETTLED_HOUR} < {NEVER_EXPIRES}")
        )

    run_and_get_finalized_files(0, 400)
    assert set() < run_and_get_finalized_files(2100) < run_and_get_finalized_files(2800)


def test_late_event_reopens_finalized_session(feed, warehouse):
    for seconds in ([0, 9000], [1800]):
        feed.send_visits(*(cart(n, 1) for n in seconds))
        feed.run(sessions.start_visitor_sessions, warehouse)
    sessions_df = (
        warehouse.table(sessions.SESSIONS).read().select("session_start", "session_end")
    )
    assert_same_rows(sessions_df, [(at(0), at(1800)), (at(9000), at(9000))])


def test_each_message_is_routed_to_archive_or_dead_letter_table(
    feed, archive, warehouse, odd_dir
):
    feed.replay_odd_messages(archiving.start_dead_letters, archive, warehouse)
    invalid_sql = load_sql("stream_dead_letters")
    invalid_df = (
        warehouse.table(archiving.DEAD_LETTERS)
        .read()
        .selectExpr("message_id", "hex(value) AS value_hex")
    )
    assert_matches_sql(
        invalid_df, f"SELECT message_id, value_hex FROM ({invalid_sql})", odd_dir
    )
    valid_sql = f"SELECT * EXCLUDE message_id FROM ({load_sql('parse_visit_json')}) ANTI JOIN ({invalid_sql}) USING (message_id)"
    assert_matches_sql(archive.read(), valid_sql, odd_dir)


def test_cart_windows_include_late_events_from_later_batches(feed, warehouse, odd_dir):
    feed.replay_odd_messages(carts.start_cart_windows, warehouse)
    windows_df = with_pids_as_text(warehouse.table(carts.CART_WINDOWS).read())
    assert_matches_sql(windows_df, load_sql("stream_cart_windows"), odd_dir)


def test_browse_cart_match_is_independent_of_arrival_order(feed, warehouse, odd_dir):
    feed.replay_odd_messages(matching.start_browse_cart_match, warehouse)
    matches_df = (
        warehouse.table(matching.MATCHES)
        .read()
        .drop(SETTLED_HOUR)
        .withColumnRenamed("date_time", "browse_time")
    )
    assert_matches_sql(matches_df, load_sql("stream_browse_cart_match"), odd_dir)


def test_appends_full_profiles_only_for_visitors_in_batch(spark, feed, warehouse):
    history_df = make_df(spark, [cart(-50, 4), visit(ip_address="other")], VISIT)
    versions = []
    for seconds in (0, 60):
        feed.send_visits(visit(date_time=at(seconds)))
        feed.run(profiles.start_visitor_profiles, history_df, warehouse)
        profiles_df = warehouse.table(profiles.PROFILE_VERSIONS).read()
        versions.append(
            set(collect_rows(profiles_df.select("*", "_metadata.file_path")))
        )
    assert versions[0] < versions[1]
    assert [row[:6] for row in versions[1] - versions[0]] == [
        ("192.0.2.1", at(-50), at(60), 2, 1, 4)
    ]


def test_heavy_hitters_stay_within_error_bounds_at_high_cardinality(spark, tmp_path):
    senders = (
        [f"light-{n}" for n in range(12_000)]
        + [f"heavy-{n}" for n in range(60) for _ in range(n)]
        + [None] * 50
    )
    messages = [
        make_message(index, visit(ip_address=ip)) for index, ip in enumerate(senders)
    ]
    write_parquet(tmp_path / "visit_messages.parquet", messages, MESSAGE)
    exact_counts = Counter(filter(None, senders))
    rows = collect_rows(queries.stream_heavy_visitors(spark, str(tmp_path)))
    estimates = {ip: estimate for ip, estimate, _ in rows}
    total = exact_counts.total()
    assert {row[-1] for row in rows} == {total}
    assert all(
        ip in estimates for ip, count in exact_counts.items() if count * 1000 >= total
    )
    assert all(
        exact_counts[ip] * 2000 >= total >= abs(exact_counts[ip] - estimates[ip]) * 2000
        for ip in estimates
    )


def test_heavy_hitters_are_found_with_fewer_counters_than_addresses(
    feed, warehouse, odd_dir
):
    feed.replay_odd_messages(
        partial(heavy.start_heavy_visitors, counters=15), warehouse
    )
    senders = fetch_rows(
        odd_dir,
        f"SELECT ip_address FROM ({load_sql('parsed_messages')}) WHERE ip_address IS NOT NULL",
    )
    exact_counts = Counter(ip for (ip,) in senders)
    ((ip, estimate, total),) = collect_rows(
        heavy.heavy_visitors(warehouse, one_in=5, counters=15)
    )
    assert (ip, total) == ("192.0.2.1", exact_counts.total()) and 0 <= exact_counts[
        ip
    ] - estimate <= total / 16
    assert warehouse.table(heavy.HEAVY_VISITORS).row_count() <= 16 < len(exact_counts)


def test_event_between_two_sessions_merges_them(feed, warehouse):
    feed.send_visits(cart(-1, 1), visit(date_time=at(3599)), visit(date_time=at(-9000)))
    feed.run(sessions.start_visitor_sessions, warehouse)
    feed.send_visits(cart(1799, 2), cart(5400, 3))
    feed.run(sessions.start_visitor_sessions, warehouse)
    sessions_df = (
        warehouse.table(sessions.SESSIONS).read().drop("ip_address", SETTLED_HOUR)
    )
    assert_same_rows(
        sessions_df,
        [
            (at(-9000), at(-9000), 1, 0),
            (at(-1), at(3599), 1, 2),
            (at(5400), at(5400), 0, 1),
        ],
    )


def test_spike_alert_is_retracted_when_late_events_raise_expected_count(
    spark, feed, warehouse
):
    history_df = make_df(spark, [visit(type="hats"), visit(), visit(), visit()], VISIT)
    alerts_table = warehouse.table(spikes.TRAFFIC_SPIKES)
    feed.send_visits(*[visit(type="hats")] * 6, visit(), visit())
    with stopping_before_commit():
        feed.run(spikes.start_traffic_spikes, history_df, warehouse)
    feed.run(spikes.start_traffic_spikes, history_df, warehouse)
    assert_same_rows(alerts_table.read().drop("window_date"), [(NOON, "hats", 6, 2.0)])
    feed.send_visits(visit())
    feed.run(spikes.start_traffic_spikes, history_df, warehouse)
    assert alerts_table.row_count() == 0


def test_watermarked_windows_are_upserted_and_expired_state_is_evicted(feed, warehouse):
    feed.send_visits(cart(5, 7), cart(6, 3), visit(date_time=at(90000)))
    feed.run(carts.start_timely_cart_windows, warehouse)
    feed.send_visits(cart(29, 7), cart(8, 5), cart(600, 1))
    with stopping_before_commit():
        feed.run(carts.start_timely_cart_windows, warehouse)
    feed.run(carts.start_timely_cart_windows, warehouse)
    feed.send_visits(cart(10, 9), cart(601, 1))
    (state_operator,) = feed.run(
        carts.start_timely_cart_windows, warehouse
    ).lastProgress.stateOperators
    table = warehouse.table(carts.TIMELY_CART_WINDOWS)
    windows_df = table.read().select(
        "window_start_time", "pids_incart", "product_count"
    )
    assert_same_rows(windows_df, [(at(0), [3, 5, 7, 7], 4), (at(600), [1, 1], 2)])
    assert state_operator.numRowsTotal == 1


def test_hourly_replay_counts_events_within_watermark(spark, odd_dir):
    events = fetch_rows(
        odd_dir,
        "SELECT date_trunc('hour', received_at), date_time, time_bucket(INTERVAL 30 SECONDS, date_time), category,"
        f" type, state, pid FROM ({load_sql('parsed_messages')}) WHERE pid IS NOT NULL AND date_time IS NOT NULL",
    )
    hours = sorted({event[0] for event in events})

    def count_within_watermark(batch_lag):
        counts = Counter()
        for index, hour in enumerate(hours):
            prior_times = [
                event[1]
                for event in events
                if event[0] in hours[: max(index - batch_lag, 0)]
            ]
            batch = (event[2:] for event in events if event[0] == hour)
            counts.update(
                event
                for event in batch
                if not prior_times
                or event[0] + timedelta(seconds=150) > max(prior_times)
            )
        return counts

    with patch.object(
        DataStreamWriter, "start", autospec=True, side_effect=DataStreamWriter.start
    ) as mock_start:
        windows = collect_rows(queries.stream_cart_windows_watermarked(spark, odd_dir))
    assert mock_start.call_count == 1
    actual = Counter(
        (start, *group, int(pid))
        for start, _, *group, pids, _ in windows
        for pid in pids.split(",")
    )
    assert (
        count_within_watermark(0)
        <= actual
        <= count_within_watermark(1)
        < Counter(event[2:] for event in events)
    )
    assert actual.total() == sum(window[-1] for window in windows)


def test_each_closed_window_is_exported_once(spark, feed, tmp_path):
    export_dir = str(tmp_path / "exports")
    feed.send_visits(cart(5, 7), cart(6, 3), cart(149, 1))
    feed.run(carts.start_window_export, export_dir)
    assert not (tmp_path / "exports").exists()
    feed.send_visits(cart(7, 7), cart(150, 1))
    with stop_before(carts, "write_once"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        feed.run(carts.start_window_export, export_dir)
    with stopping_before_commit():
        feed.run(carts.start_window_export, export_dir)
    feed.send_visits(cart(8, 9), cart(270, 1))
    for _ in range(2):
        feed.run(carts.start_window_export, export_dir)
    exported_df = avro_scan(spark, export_dir).select("window_end_time", "pids_incart")
    assert_same_rows(exported_df, [(at(30), [3, 7, 7]), (at(150), [1])])


def test_new_files_are_loaded_once_ignoring_unknown_columns(
    spark, warehouse, tmp_path, caplog
):
    table = warehouse.table(TableSpec("arrived", {"state": "string"}))

    def run_load():
        input_dir = str(tmp_path / "files")
        checkpoint = str(tmp_path / "checkpoint")
        query = arrivals.start_load_on_arrival(
            input_dir, AVRO, warehouse, table.spec, checkpoint, runner.AVAILABLE_NOW
        )
        query.awaitTermination()

    export_avro(
        make_df(spark, [visit(state="first")], VISIT), str(tmp_path / "files" / "a")
    )
    with stopping_before_commit():
        run_load()
    run_load()
    export_avro(
        make_df(spark, [visit(state="second")], VISIT), str(tmp_path / "files" / "b")
    )
    with caplog.at_level(logging.INFO, "dutyfree"), stop_before(
        Table, "read"
    ), stop_before(Table, "partitions"):
        run_load()
    assert_same_rows(table.read().select("state"), [("first",), ("second",)])
    assert "arrived now holds 2 rows" in caplog.text


def run_daily_file_batches(start, warehouse, base_dir, batches):
    """Write each batch of daily files (given as day offsets) and run the job, replaying the last batch."""

    def run_job():
        start(
            str(base_dir / "files"),
            warehouse,
            str(base_dir / "checkpoint"),
            runner.AVAILABLE_NOW,
        ).awaitTermination()

    lines = generate_edge_case_tables()["flight_lines"]
    for day_offsets in batches:
        for file_date in map(day, day_offsets):
            file_lines = [
                line["line_text"] for line in lines if line["file_date"] == file_date
            ]
            write_daily_file(base_dir / "files", file_date, file_lines)
        if day_offsets is batches[-1]:
            with stopping_before_commit():
                run_job()
        run_job()


def test_flight_files_are_loaded_once_or_rejected_entirely(
    warehouse, odd_dir, tmp_path
):
    run_daily_file_batches(
        arrivals.start_flight_file_loads, warehouse, tmp_path, [[0, 1, 2], [3, 4, 5, 7]]
    )
    log_df = warehouse.table(arrivals.LOAD_LOG).read()
    assert_matches_sql(log_df, load_sql("flight_files_load_on_arrival"), odd_dir)
    counts_df = (
        warehouse.table(arrivals.ARRIVED_FLIGHTS).read().groupBy("file_date").count()
    )
    assert_same_rows(
        counts_df,
        log_df.filter("status = 'loaded' AND line_count > 0").select(
            "file_date", "line_count"
        ),
    )


def test_delay_report_is_independent_of_file_arrival_order(
    warehouse, odd_dir, tmp_path
):
    run_daily_file_batches(
        arrivals.start_delay_report_refresh,
        warehouse,
        tmp_path,
        [[1, 4, 7], [0, 2, 3, 5]],
    )
    assert_matches_sql(
        warehouse.table(arrivals.AIRLINE_DELAYS).read(),
        load_sql("delay_report_late_refresh"),
        odd_dir,
    )


def test_correction_rewrites_only_affected_date_partitions(warehouse, tmp_path):
    def ingest_and_get_report_paths(file_date, *lines):
        write_daily_file(tmp_path / "files", file_date, lines)
        input_dir = str(tmp_path / "files")
        checkpoint = str(tmp_path / "checkpoint")
        arrivals.start_delay_report_refresh(
            input_dir, warehouse, checkpoint, runner.AVAILABLE_NOW
        ).awaitTermination()
        report_df = warehouse.table(arrivals.AIRLINE_DELAYS).read()
        return dict(
            collect_rows(report_df.select("flight_date", "_metadata.file_path"))
        )

    paths_before = ingest_and_get_report_paths(
        day(1), make_flight_line(id=1), make_flight_line(id=2, flight_date=day(1))
    )
    paths_after = ingest_and_get_report_paths(
        day(2), make_flight_line(id=2, flight_date=day(2))
    )
    assert (
        set(paths_after) == {day(0), day(2)}
        and paths_after[day(0)] == paths_before[day(0)]
    )


def test_single_run_processes_backlog_in_multiple_batches(
    spark, warehouse, odd_dir, tmp_path
):
    messages_df = FolderTopic(
        table_path(odd_dir, "visit_messages"), {"maxFilesPerTrigger": "1"}
    ).subscribe(spark)
    query = browse_counts.start_daily_browse_counts(
        messages_df, warehouse, str(tmp_path), runner.AVAILABLE_NOW
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    counts_df = warehouse.table(browse_counts.LIVE_BROWSE_VISITS).read()
    assert_matches_sql(counts_df, load_sql("stream_daily_browse_upsert"), odd_dir)


@pytest.mark.parametrize(
    ("start", "target", "seconds"),
    [
        (archiving.start_raw_archive, "archive", 60),
        (carts.start_cart_windows, "warehouse", 30),
        (carts.start_timely_cart_windows, "warehouse", 30),
    ],
)
def test_default_trigger_keeps_stream_running_at_expected_interval(
    request, feed, start, target, seconds
):
    query = start(feed.messages, request.getfixturevalue(target), feed.checkpoint)
    try:
        assert not query.awaitTermination(1)
        assert query._jsq.streamingQuery().trigger().intervalMs() == seconds * 1000
    finally:
        query.stop()


@pytest.mark.parametrize(("option", "parts"), [(None, 8), (3, 3)])
def test_state_partitions_are_configurable_without_affecting_batch_handler(
    feed, option, parts
):
    def record_batch(batch_df, _):
        batch_stats.append(
            (
                batch_df.count(),
                batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions"),
            )
        )

    batch_stats = []
    feed.send_visits(cart(0, 1))
    totals_df = cart_counts(parse_visits(feed.messages))
    query = runner.stream_batch_sink(
        totals_df,
        record_batch,
        feed.checkpoint,
        runner.AVAILABLE_NOW,
        "complete",
        option,
    )
    query.awaitTermination()
    assert (
        batch_stats == [(1, "8")]
        and query.lastProgress.stateOperators[0].numShufflePartitions == parts
    )


def test_console_sink_emits_all_totals(feed):
    feed.send_visits(cart(0, 1), cart(1, 2), visit(pid=3, state="South"), visit())
    query = runner.stream_console_sink(
        cart_counts(parse_visits(feed.messages)), feed.checkpoint, runner.AVAILABLE_NOW
    )
    query.awaitTermination()
    assert query.lastProgress.sink.numOutputRows == 2


def test_published_messages_reach_subscribers(spark, feed, archive):
    payload_df = make_df(
        spark, [(json.dumps(visit(state="São"), default=str),)], {"value": "string"}
    )
    FolderTopic(str(feed.folder)).publish(payload_df)
    feed.run(archiving.start_raw_archive, archive)
    assert_same_rows(archive.read(), [tuple(visit(state="São").values())])


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    schema = {
        "key": "binary",
        "value": "binary",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
    }
    messages_df = from_kafka_records(
        make_df(spark, [(None, b"a", 0, 1, NOON), (None, b"b", 1, 1, NOON)], schema)
    )
    assert dict(messages_df.dtypes) == MESSAGE
    assert collect_rows(messages_df) == [
        (1, 0, 1, NOON, b"a"),
        (2**48 + 1, 1, 1, NOON, b"b"),
    ]


def test_kafka_fail_on_data_loss_is_false_unless_overridden():
    assert (
        KafkaTopic("broker.example:9092", "visits").read_options(8)["failOnDataLoss"]
        == "false"
    )
    strict_topic = KafkaTopic(
        "broker.example:9092", "visits", {"failOnDataLoss": "true"}
    )
    assert strict_topic.read_options(8)["failOnDataLoss"] == "true"
