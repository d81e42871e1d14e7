"""Tests for batch job outputs and behavior on reruns."""

import json
from pathlib import Path
from unittest.mock import patch

import pytest

from dutyfree.flights.delays import delay_by_distance_category
from dutyfree.plans import corrections, daily_delays, flight_loads, history, rollups
from dutyfree.plans import queries as plan_queries
from dutyfree.schemas import FLIGHT, FLIGHT_LINE, VISIT
from dutyfree.session import scoped_settings
from dutyfree.sinks.loads import LoadError
from dutyfree.sinks.merging import MergeTable
from dutyfree.sinks.tables import Table
from dutyfree.sources import flight_files
from dutyfree.sources import queries as source_queries
from dutyfree.sources.archive import VisitArchive
from dutyfree.sources.datasets import read_table, visit_archive
from dutyfree.sql_files import load_sql
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import Stop, stop_after
from tests.records import (
    DAY,
    NOON,
    at,
    day,
    make_flight,
    make_flight_line,
    make_df,
    visit,
    write_daily_file,
    write_parquet,
)


def local(table):
    return Path(table.folder.removeprefix("file:"))


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    for offset in (0, 1):
        write_daily_file(
            tmp_path,
            day(offset),
            [f"{offset} {line_number}" for line_number in range(1, 3001)],
        )
    (tmp_path / "notes.json").write_text("not a daily file")
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        file_dates = flight_files.list_file_dates(spark, str(tmp_path))
        lines_df = flight_files.read_flight_lines(spark, str(tmp_path), file_dates)
        assert lines_df.select("split").distinct().count() > 10
        numbered_df = flight_files.number_lines(lines_df)
    assert_same_rows(
        numbered_df,
        [
            (n, day(offset), f"{offset} {n}")
            for offset in (0, 1)
            for n in range(1, 3001)
        ],
    )


def test_infers_column_types_and_renames_conflicting_keys(spark, tmp_path):
    texts = [
        make_flight_line(gate="G1", ID=2),
        make_flight_line(distance=0.5, flight_date="soon"),
        "",
        "junk",
    ]
    lines = [(line_id, day(line_id % 2), text) for line_id, text in enumerate(texts)]
    write_parquet(tmp_path / "flight_lines.parquet", lines, FLIGHT_LINE)
    result_df = source_queries.json_daily_scan(spark, tmp_path)
    assert dict(result_df.dtypes) == FLIGHT | {
        "distance": "double",
        "gate": "string",
        "ID_2": "bigint",
    }
    expected = [(DAY, 1, 2, 700.0, "G1"), (None, 1, None, 0.5, None), (None,) * 5]
    assert_same_rows(
        result_df.select("flight_date", "id", "ID_2", "distance", "gate"), expected
    )


# Synthetic invalid lines that a permissive JSON parser would accept.
SUBTLY_BAD_LINES = {
    make_flight_line(airtime=None): ("missing_field", "airtime"),
    make_flight_line(flight_date="2019"): ("wrong_type", "flight_date"),
    make_flight_line(airline_code=12): ("wrong_type", "airline_code"),
    make_flight_line()[:-1] + ', "distance": "700"}': ("wrong_type", "distance"),
    f"[{make_flight_line()}, {make_flight_line()}]": ("malformed", None),
    make_flight_line() + " junk": ("malformed", None),
    make_flight_line().replace('"', "'"): ("malformed", None),
}


@pytest.mark.parametrize(("good_lines", "is_loaded"), [(133, True), (132, False)])
def test_invalid_lines_are_reported_instead_of_coerced(
    spark, tmp_path, good_lines, is_loaded
):
    valid_line = '{"id": "first", ' + make_flight_line(gate="G1")[1:]
    lines = [
        (n, day(n % 2), text)
        for n, text in enumerate([*SUBTLY_BAD_LINES, *[valid_line] * good_lines])
    ]
    write_parquet(tmp_path / "flight_lines.parquet", lines, FLIGHT_LINE)
    errors = [(*error, text) for text, error in SUBTLY_BAD_LINES.items()]
    expected = {
        source_queries.json_schema_scan: good_lines,
        plan_queries.load_unpartitioned: good_lines * is_loaded,
    }
    for query, row_count in expected.items():
        result_df = query(spark, tmp_path)
        assert_same_rows(
            result_df.filter("reason IS NOT NULL").select(
                "reason", "field_name", "line_text"
            ),
            errors,
        )
        assert_same_rows(
            result_df.filter("reason IS NULL").select(*FLIGHT),
            [tuple(make_flight().values())] * row_count,
        )


def test_large_distance_report_is_sorted_across_files_on_write_and_overwrite(
    spark, tmp_path
):
    reports_df = spark.range(4_000).selectExpr(
        f"DATE '{DAY}' AS file_date",
        "'dist_cat' AS report",
        "date_from_unix_date(int(id)) AS flight_date",
        "nullif(int(id % 11), 0) AS distance_category",
        *(
            f"string(NULL) AS {key}"
            for key in ("airline_code", "source_airport", "destination_airport")
        ),
    )
    size_keys = ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")
    for _ in range(2):
        with scoped_settings(
            spark, {f"spark.sql.adaptive.{size_key}": "2k" for size_key in size_keys}
        ):
            daily_delays.write_report_files(reports_df, str(tmp_path), [DAY])
        parts = sorted((tmp_path / f"{DAY}_delay_by_dist_cat").glob("*.json"))
        lines = [line for part in parts for line in part.read_text().splitlines()]
        categories = [json.loads(line).get("distance_category", 0) for line in lines]
        assert len(parts) > 3 and categories == sorted(n % 11 for n in range(4_000))


def test_distance_report_is_sorted_ascending_with_nulls_first(spark, odd_dir):
    report_df = delay_by_distance_category(read_table(spark, odd_dir, "flights"))
    categories = [row.distance_category for row in report_df.collect()]
    assert categories[0] is None and categories == sorted(
        categories, key=lambda category: category or 0
    )


def test_daily_rerun_overwrites_only_rows_for_its_file_date(warehouse, tmp_path):
    input_dir = tmp_path / "files"
    output_dir = tmp_path / "reports"
    write_daily_file(
        input_dir,
        day(0),
        [make_flight_line(distance=miles) for miles in (4000, 10, 9000, 2200, 600)],
    )
    write_daily_file(
        input_dir,
        day(1),
        [
            make_flight_line(arrival_delay=50),
            make_flight_line(flight_date=day(1)),
            "junk",
        ],
    )
    daily_delays.daily_delay_job(
        warehouse, str(input_dir), str(output_dir), [day(0), day(1)]
    )

    report_names = ("airline", "dist_cat", "route")
    expected_dirs = [
        f"{day(offset)}_delay_by_{name}" for offset in (0, 1) for name in report_names
    ]
    assert sorted(path.name for path in output_dir.iterdir()) == expected_dirs
    parts = sorted((output_dir / f"{DAY}_delay_by_dist_cat").glob("*.json"))
    categories = [
        json.loads(line).get("distance_category")
        for part in parts
        for line in part.read_text().splitlines()
    ]
    assert categories == [None, 1, 2, 5, 8]

    write_daily_file(
        input_dir, day(1), [make_flight_line(flight_date=day(1), arrival_delay=-3)]
    )
    daily_delays.daily_delay_job(warehouse, str(input_dir), str(output_dir), [day(1)])
    airline_table = warehouse.table(daily_delays.report_table("airline"))
    assert_same_rows(
        airline_table.read(),
        [(day(0), day(0), "AA", 10.0, 5.0), (day(1), day(1), "AA", -3.0, 5.0)],
    )
    assert (local(airline_table) / f"flight_date={DAY}").is_dir()


def test_malformed_report_record_leaves_table_unchanged(warehouse, tmp_path):
    report_dir = tmp_path / f"{DAY}_delay_by_airline"
    report_dir.mkdir()
    (report_dir / "good.json").write_text(
        '{"flight_date": "2019-05-20", "airline_code": "AA", "avg_arrival_delay": 1.5}'
    )
    (report_dir / "notes.txt").write_text("not part of the report")
    daily_delays.load_report_files(warehouse, "airline", str(tmp_path), [DAY])
    (report_dir / "bad.json").write_text('{"flight_date": "someday"}')
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        daily_delays.load_report_files(warehouse, "airline", str(tmp_path), [DAY])
    assert_same_rows(
        warehouse.table(daily_delays.report_table("airline")).read(),
        [(DAY, DAY, "AA", 1.5, None)],
    )


def test_bulk_load_stops_at_first_invalid_file(warehouse, tmp_path):
    write_daily_file(
        tmp_path, day(0), [make_flight_line() + "\r", "\r", "", make_flight_line()]
    )
    write_daily_file(
        tmp_path, day(1), [make_flight_line(id=2), make_flight_line(id=3, gate="G1")]
    )
    write_daily_file(tmp_path, day(2), [make_flight_line(id=4)])
    result = flight_loads.load_daily_files(
        warehouse, str(tmp_path), [day(2), day(1), day(0)]
    )
    assert result == flight_loads.BulkLoadResult(loaded=[day(0)], stopped_at=day(1))
    assert (
        flight_loads.load_daily_files(warehouse, str(tmp_path), [day(2)]).stopped_at
        is None
    )
    assert_same_rows(
        warehouse.table(flight_loads.FLIGHT_FACTS).read().select("id"),
        [(1,), (1,), (4,)],
    )


def test_bulk_load_reads_each_line_once(spark, warehouse, tmp_path):
    write_daily_file(tmp_path, day(0), [make_flight_line(), make_flight_line(id=2)])
    write_daily_file(tmp_path, day(1), ["junk"])
    lines_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            lines_read.add(len(batch))
            yield batch

    def read_and_count(*args):
        lines_df = flight_files.read_flight_lines(*args)
        return lines_df.mapInArrow(count_rows, lines_df.schema)

    with patch.object(flight_loads, "read_flight_lines", read_and_count):
        assert flight_loads.load_daily_files(
            warehouse, str(tmp_path), [day(0), day(1)]
        ).loaded == [day(0)]
    assert lines_read.value == 3
    assert_same_rows(
        warehouse.table(flight_loads.FLIGHT_FACTS).read().select("id"), [(1,), (2,)]
    )


def test_unpartitioned_load_fails_above_max_bad_records(warehouse, tmp_path):
    write_daily_file(
        tmp_path,
        DAY,
        [make_flight_line(gate="G1"), make_flight_line(airtime=None), "junk"],
    )
    with pytest.raises(LoadError):
        flight_loads.load_unpartitioned(
            warehouse, str(tmp_path), [DAY], max_bad_records=1
        )
    assert (
        flight_loads.load_unpartitioned(
            warehouse, str(tmp_path), [DAY], max_bad_records=2
        )
        == 1
    )
    assert_same_rows(
        warehouse.table(flight_loads.UNPARTITIONED_FLIGHTS).read(),
        [tuple(make_flight().values())],
    )


def test_corrected_file_clears_its_quarantined_lines(spark, warehouse):
    def validate_lines(*texts):
        lines_df = make_df(
            spark,
            [(line_id, DAY, text) for line_id, text in enumerate(texts)],
            FLIGHT_LINE,
        )
        return flight_loads.quarantine_lines(warehouse, lines_df)

    assert validate_lines(
        make_flight_line(), " ", "junk", "junk"
    ) == flight_loads.LineCounts(good=1, bad=2, blank=1)
    assert validate_lines(
        make_flight_line(), make_flight_line(id=2)
    ) == flight_loads.LineCounts(good=2, bad=0, blank=0)
    assert warehouse.table(flight_loads.QUARANTINE).row_count() == 0


def test_corrections_upsert_moves_flights_between_partitions_and_ignores_older_files(
    spark, warehouse
):
    def upsert(file_date, **overrides):
        lines_df = make_df(
            spark, [(1, file_date, make_flight_line(**overrides))], FLIGHT_LINE
        )
        corrections.flight_corrections_upsert(
            warehouse, lines_df, make_df(spark, [make_flight(), make_flight()], FLIGHT)
        )
        return warehouse.table(corrections.MERGED_FLIGHTS)

    table = upsert(day(2), flight_date=day(1))
    assert not list((local(table) / f"flight_date={DAY}").glob("*.parquet"))
    assert_same_rows(
        upsert(day(1), flight_date=day(-1)).read().select("flight_date", "origin"),
        [(day(1), "updated")],
    )


def test_corrections_upsert_is_idempotent_after_failure(spark, warehouse, odd_dir):
    def upsert():
        inputs = read_table(spark, odd_dir, "flight_lines"), read_table(
            spark, odd_dir, "flights"
        )
        corrections.flight_corrections_upsert(warehouse, *inputs)

    with stop_after(MergeTable, "replace_where"), pytest.raises(Stop):
        upsert()
    upsert()
    merged_df = (
        warehouse.table(corrections.MERGED_FLIGHTS).read().drop("file_date", "line_id")
    )
    assert_matches_sql(merged_df, load_sql("flight_corrections_upsert"), odd_dir)


def test_history_updates_incrementally_across_failures_and_reruns(spark, warehouse):
    def update_history(*offsets):
        lines = [
            (n, day(offset), text)
            for offset in offsets
            for n, text in enumerate(files[offset])
        ]
        history.update_flight_history(warehouse, make_df(spark, lines, FLIGHT_LINE))

    rescheduled = make_flight_line(flight_date=day(5))
    files = [
        [rescheduled, make_flight_line(), make_flight_line(id=2)],
        [make_flight_line(gate="G1")],
        [rescheduled, "junk"],
        [make_flight_line()],
    ]
    update_history(0, 1)
    with stop_after(MergeTable, "replace_partitions"), pytest.raises(Stop):
        update_history(2, 3)
    update_history(0, 1, 2, 3)
    versions_df = warehouse.table(history.FLIGHT_VERSIONS).read()
    assert_same_rows(
        versions_df.select("id", "version_no", "flight_date", "valid_from", "valid_to"),
        [
            (1, 1, DAY, DAY, day(2)),
            (1, 2, day(5), day(2), day(3)),
            (1, 3, DAY, day(3), None),
            (2, 1, DAY, DAY, None),
        ],
    )
    assert_same_rows(
        history.flights_as_of(warehouse, day(2)).select("id", "flight_date"),
        [(1, day(5)), (2, DAY)],
    )


def test_rollup_includes_new_archive_files_without_double_counting(
    spark, warehouse, tmp_path
):
    archive = VisitArchive(warehouse, str(tmp_path / "archive"))
    snapshots_dir = tmp_path / "snapshots"
    assert archive.read().count() == 0
    write_parquet(
        tmp_path / "archive" / "a.parquet",
        [visit(), visit(pid=1), dict.fromkeys(VISIT)],
        VISIT,
    )
    assert rollups.visit_rollup_job(archive, str(snapshots_dir), warehouse) == 2
    write_parquet(tmp_path / "archive" / "b.parquet", [visit()], VISIT)
    assert rollups.visit_rollup_job(archive, str(snapshots_dir), warehouse) == 2

    assert spark.sql(f"SELECT count(*) FROM {archive.name}").first()[0] == 4
    assert [
        len(path.name) for path in snapshots_dir.iterdir() if path.name.isdecimal()
    ] == [13, 13]
    counts_df = warehouse.table(rollups.BROWSE_VISITS).read()
    assert_same_rows(
        counts_df,
        [(NOON.date(), "shoes", "North", "city", 2), (None, None, None, None, 1)],
    )


def test_each_snapshot_is_loaded_once_from_parquet_files_only(warehouse, tmp_path):
    row = (at(0).date(), "shoes", None, "city", 3)
    write_parquet(tmp_path / "100" / "a.parquet", [row], rollups.BROWSE_COUNT)
    write_parquet(tmp_path / "100" / "a.parquet.bak", [row], rollups.BROWSE_COUNT)
    write_parquet(tmp_path / "drafts" / "a.parquet", [row], rollups.BROWSE_COUNT)
    assert rollups.load_rollup_snapshots(str(tmp_path), warehouse) == 1
    write_parquet(
        tmp_path / "200" / "a.parquet",
        [(*row, "new")],
        {**rollups.BROWSE_COUNT, "note": "string"},
    )
    assert [
        rollups.load_rollup_snapshots(str(tmp_path), warehouse) for _ in range(2)
    ] == [2, 2]
    assert_same_rows(
        warehouse.table(rollups.BROWSE_HISTORY).read(), [(100, *row), (200, *row)]
    )


def test_compaction_writes_one_file_per_small_partition_and_leaves_archive_unchanged(
    warehouse, odd_dir
):
    archive = visit_archive(warehouse, odd_dir)
    original_files = {
        path: path.read_bytes() for path in Path(archive.folder).iterdir()
    }
    assert [rollups.archive_compaction(archive, warehouse) for _ in range(2)] == [
        archive.read().count()
    ] * 2
    partition_dirs = list(
        local(warehouse.table(rollups.VISITS_BY_DAY)).glob("event_date=*")
    )
    assert len(partition_dirs) > 10 and all(
        len(list(folder.glob("*.parquet"))) == 1 for folder in partition_dirs
    )
    assert {
        path: path.read_bytes() for path in Path(archive.folder).iterdir()
    } == original_files


def test_compaction_write_plan_has_no_sort(spark, warehouse, odd_dir):
    plans = []
    original_replace_all = Table.replace_all

    def explain_and_replace(table, rows):
        plans.append(
            spark.sql(
                f"EXPLAIN INSERT OVERWRITE {table.name} BY NAME TABLE {{rows}}",
                rows=rows,
            )
            .first()
            .plan
        )
        original_replace_all(table, rows)

    with patch.object(Table, "replace_all", explain_and_replace):
        rollups.archive_compaction(visit_archive(warehouse, odd_dir), warehouse)
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort [" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_compaction_writes_one_file_per_day_when_task_exceeds_open_file_limit(
    spark, warehouse, tmp_path
):
    num_days = 40
    visits = [
        visit(date_time=at(index % num_days * 86400), pid=index)
        for index in range(3 * num_days)
    ]
    write_parquet(
        tmp_path / "visit_archive.parquet", [*visits, visit(date_time=None)], VISIT
    )
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "1"}), patch.object(
        rollups, "DAYS_PER_TASK", 100
    ):
        rollups.archive_compaction(visit_archive(warehouse, str(tmp_path)), warehouse)
    table = warehouse.table(rollups.VISITS_BY_DAY)
    assert (
        len(list(local(table).glob("event_date=*/*.parquet")))
        == num_days + 1
        > rollups.OPEN_FILES_PER_TASK
    )
    assert_matches_sql(table.read(), load_sql("archive_compaction"), tmp_path)


def test_compaction_keeps_days_per_task_below_open_file_limit(
    spark, warehouse, tmp_path
):
    num_days = 100
    write_parquet(
        tmp_path / "visit_archive.parquet",
        [visit(date_time=at(day * 86400)) for day in range(num_days)],
        VISIT,
    )
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert (
            rollups.archive_compaction(
                visit_archive(warehouse, str(tmp_path)), warehouse
            )
            == num_days
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    files = local(warehouse.table(rollups.VISITS_BY_DAY)).glob(
        "event_date=*/part-*.parquet"
    )
    task_ids = [file.name.split("-")[1] for file in files]
    assert (
        len(task_ids) == num_days
        and max(map(task_ids.count, task_ids)) < rollups.OPEN_FILES_PER_TASK
    )
