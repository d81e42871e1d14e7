"""Tests for JDBC imports, using Spark's bundled Derby as an embedded in-memory database."""

import re
import uuid

import pytest
from pyspark.sql import functions as F

from dutyfree import storage
from dutyfree.flights.delays import flights_per_day
from dutyfree.plans.imports import (
    IncrementStore,
    database_import_job,
    database_text_export,
)
from dutyfree.schemas import FLIGHT
from dutyfree.sources.database import (
    JdbcDatabase,
    compute_split_points,
    count_below,
    read_in_ranges,
)
from tests.compare import assert_same_rows, explain_plan
from tests.faults import Stop, stop_after, stop_before
from tests.records import day, make_flight, make_df

RECORDS = [
    *(
        make_flight(id=flight_id, flight_date=day(flight_id // 4))
        for flight_id in range(12)
    ),
    make_flight(id=3, airline_code="", source_airport=" é,", airtime=None),
    make_flight(id=11, flight_date=day(2)),
]


class SourceDatabase:
    def __init__(self, spark):
        self.spark = spark
        self.url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        self.insert(RECORDS)
        self.database = JdbcDatabase(spark, self.url)

    def insert(self, records):
        make_df(self.spark, records, FLIGHT).coalesce(1).write.jdbc(
            self.url, '"flights"', mode="append"
        )


@pytest.fixture
def source(spark):
    return SourceDatabase(spark)


def to_tuples(records):
    return [tuple(record.values()) for record in records]


def test_query_runs_in_source_database(source):
    assert_same_rows(
        source.database.query('SELECT max("id") AS top FROM "flights"'), [(11,)]
    )


def test_daily_count_aggregation_is_pushed_down(source):
    counts_df = flights_per_day(source.database.table("flights"))
    assert "PushedAggregates: [COUNT(*)]" in explain_plan(
        counts_df
    ) and "HashAggregate" not in explain_plan(counts_df)
    assert_same_rows(counts_df, [(day(0), 5), (day(1), 4), (day(2), 5)])


def test_each_range_is_pushed_down_as_separate_query(source):
    flights_df = read_in_ranges(source.database.table("flights"))
    assert (
        len(re.findall(r"PushedFilters: \[[^]]*id [<>]", explain_plan(flights_df))) == 4
    )
    assert_same_rows(
        flights_df.groupBy(F.spark_partition_id()).count(),
        [(0, 3), (1, 4), (2, 3), (3, 4)],
    )


@pytest.mark.parametrize("ranges", [1, 3, 20])
@pytest.mark.parametrize(
    "ids", [[], [None], [5, 5], [-(2**63), None, 0, 2**63 - 1], list(range(-3, 8))]
)
def test_each_row_belongs_to_exactly_one_range(spark, ids, ranges):
    rows = [(row_id,) for row_id in ids]
    assert_same_rows(
        read_in_ranges(make_df(spark, rows, {"id": "bigint"}), "id", ranges), rows
    )


def test_skewed_ids_are_balanced_across_ranges(spark):
    ids = [*range(990), *range(10**9, 11 * 10**9, 10**9)]
    split_points = compute_split_points(
        make_df(spark, [(row_id,) for row_id in ids], {"id": "bigint"}), F.col("id"), 4
    )
    assert [
        sum(row_id < point for row_id in ids) for point in split_points
    ] == pytest.approx([250, 500, 750], abs=62)


def test_split_point_counts_are_pushed_down(source):
    counts_df = count_below(source.database.table("flights"), F.col("id"), [0, 4, 11])
    assert "PushedAggregates: [COUNT(CASE" in explain_plan(
        counts_df
    ) and "HashAggregate" not in explain_plan(counts_df)
    assert_same_rows(counts_df, [(0, 5, 12)])


def test_import_rerun_overwrites_table(source, warehouse, tmp_path):
    for num_ranges in (4, 3):
        table = database_import_job(
            source.database, "flights", str(tmp_path), warehouse, ranges=num_ranges
        )
        assert_same_rows(table.read(), to_tuples(RECORDS))
    assert len(list(tmp_path.glob("flights/*/*.avro"))) == 7


def test_text_export_does_not_quote_or_trim_values(source, tmp_path):
    database_text_export(source.database, "flights", str(tmp_path / "text"))
    records = [
        line
        for part in tmp_path.glob("text/part-*")
        for line in part.read_text("utf-8").splitlines()
    ]
    assert (
        len(records) == len(RECORDS)
        and "2019-05-20,,7, é,,END,900,5,1100,10,null,700,3" in records
    )


@pytest.mark.parametrize(
    ("check_column", "last_value", "takes_late_entry"),
    [("flight_date", day(1), False), ("id", 7, True)],
)
def test_import_resumes_from_saved_watermark(
    spark, source, tmp_path, check_column, last_value, takes_late_entry
):
    store = IncrementStore(spark, str(tmp_path), "flights")
    assert store.import_new_rows(source.database, check_column, last_value) == str(
        RECORDS[-1][check_column]
    )
    late_record = make_flight(id=12, flight_date=day(2))
    new_record = make_flight(id=13, flight_date=day(3))
    source.insert([late_record, new_record])
    for _ in range(2):
        assert store.import_new_rows(source.database, check_column, last_value) == str(
            new_record[check_column]
        )
    expected = (
        [record for record in RECORDS if record["id"] > 7]
        + [late_record] * takes_late_entry
        + [new_record]
    )
    assert_same_rows(store.read(FLIGHT), to_tuples(expected))
    with pytest.raises(ValueError, match="is imported by"):
        store.import_new_rows(source.database, "distance", 0)


@pytest.mark.parametrize("stop", [stop_before, stop_after])
def test_incremental_import_recovers_without_data_loss_or_duplicates(
    spark, source, tmp_path, stop
):
    store = IncrementStore(spark, str(tmp_path), "flights")
    with stop(storage, "move"), pytest.raises(Stop):
        store.import_new_rows(source.database, "id", -1)
    assert (store.mark(), store.read(FLIGHT).count()) in [
        (None, 0),
        ("11", len(RECORDS)),
    ]
    store.import_new_rows(source.database, "id", -1)
    assert_same_rows(store.read(FLIGHT), to_tuples(RECORDS))


def test_load_appends_each_increment_once_and_fails_on_corrupt_files(
    spark, source, warehouse, tmp_path
):
    table = database_import_job(source.database, "flights", str(tmp_path), warehouse)
    store = IncrementStore(spark, str(tmp_path), "flights")
    new_records = [make_flight(id=20), make_flight(id=21), make_flight(id=22)]

    def insert_and_import(record):
        source.insert([record])
        store.import_new_rows(source.database, "id", 11)

    insert_and_import(new_records[0])
    insert_and_import(new_records[1])
    with stop_after(storage, "move"), pytest.raises(Stop):
        store.load_into(warehouse)
    for _ in range(2):
        assert store.load_into(warehouse) == {"20": 16, "21": 16}
    insert_and_import(new_records[2])
    (tmp_path / "flights" / "increment-00000002" / "damaged.avro").write_text(
        "made-up junk"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.load_into(warehouse)
    assert_same_rows(table.read(), to_tuples(RECORDS + new_records[:2]))


def test_watermark_is_unchanged_without_new_rows(spark, source, tmp_path):
    store = IncrementStore(spark, str(tmp_path), "flights")
    assert store.import_new_rows(source.database, "flight_date", day(2)) == str(day(2))
    assert store.read(FLIGHT).isEmpty()
