"""Boundary-case tests that compare reports on small inputs with hand-computed results."""

from datetime import timedelta

import pytest

from dutyfree.reports import all_queries
from dutyfree.sources.datasets import TABLES
from tests.compare import assert_same_rows
from tests.records import (
    DAY,
    NOON,
    at,
    day,
    make_flight,
    make_flight_line,
    make_message,
    visit,
    write_parquet,
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **tables):
        for table, records in tables.items():
            write_parquet(tmp_path / f"{table}.parquet", records, TABLES[table])
        return all_queries()[name](spark, str(tmp_path))

    return run_report


def make_leg(source, destination, departure=900, arrival=1100, **overrides):
    airports = {"source_airport": source, "destination_airport": destination}
    times = {
        "departure_time": departure,
        "arrival_time": arrival,
        "departure_delay": 0,
        "arrival_delay": 0,
    }
    return make_flight(**(airports | times | overrides))


def make_line_rows(*lines):
    return [(index, DAY, text) for index, text in enumerate(lines)]


def test_connections_require_45_to_180_minute_layover_and_are_missed_under_30(report):
    flights = [
        make_leg("X", "HUB", 800, 1000),
        *(
            make_leg("HUB", "Y", departure, 2000)
            for departure in (1044, 1045, 1300, 1301, 1160)
        ),
        make_leg("HUB", "Y", 1030, 2000, departure_delay=-30),
        make_leg("HUB", "Y", 1029, 2000, departure_delay=-31),
        make_leg("HUB", "Y", 1100, 2000, airline_code="BB"),
        make_leg("HUB", "Y", 1100, 2000, arrival_delay=None),
        *[make_leg("X", "NIGHT", 2200, 2400, arrival_delay=20)] * 2,
        make_leg("NIGHT", "Y", 25, 200, flight_date=day(1)),
        make_leg("NIGHT", "Y", 24, 200, flight_date=day(1)),
    ]
    assert_same_rows(
        report("missed_connections", flights=flights),
        [("HUB", DAY, 4, 1), ("NIGHT", day(1), 2, 2)],
    )


def test_earliest_arrival_requires_45_minute_layover_and_same_flight_date(report):
    flights = [
        make_leg("A", "B", 2400, 100),
        make_leg("A", "C", 500, 900),
        make_leg("A", "F", 2300, 2400),
        make_leg("B", "C", 145, 300),
        make_leg("B", "D", 144, 300),
        make_leg("B", "A", 200, 300),
        make_leg("C", "E", 345, 30),
        make_leg("F", "G", 2359, 100),
        make_leg("C", "H", 1200, 1300, flight_date=day(1)),
    ]
    earliest_arrivals = {"B": 60, "C": 180, "E": 1470, "F": 1440}
    assert_same_rows(
        report("airport_earliest_arrival", flights=flights),
        [(DAY, "A", *arrival) for arrival in earliest_arrivals.items()],
    )


def test_fewer_legs_take_priority_over_shorter_distance(report):
    routes = [
        ("A", "B", 1),
        ("A", "B", 7),
        ("B", "C", 0),
        ("A", "C", 90),
        ("C", "D", 2),
        ("B", "D", 95),
        ("D", "D", 1),
    ]
    flights = [
        make_leg(source, destination, distance=distance)
        for source, destination, distance in routes
    ]
    flights += [
        make_leg("D", "A", distance=-1),
        make_leg("D", None),
        make_leg("D", "E", airline_code="BB", distance=5),
    ]
    best_paths = {
        "AB": (1, 1),
        "AC": (1, 90),
        "AD": (2, 92),
        "BC": (1, 0),
        "BD": (1, 95),
        "CD": (1, 2),
    }
    expected = [
        ("BB", "D", "E", 1, 5),
        *(("AA", *endpoints, *cost) for endpoints, cost in best_paths.items()),
    ]
    assert_same_rows(report("airport_fewest_legs", flights=flights), expected)


def test_streak_requires_three_consecutive_days_of_15_minute_delays(report):
    delays = [
        (0, 15),
        (1, 0),
        (1, 40),
        (2, 15),
        (3, 14),
        (4, 20),
        (5, 20),
        (6, None),
        (7, 20),
        (8, 20),
        (10, 20),
    ]
    flights = [
        make_flight(flight_date=day(offset), arrival_delay=delay, flight_num=flight_num)
        for offset, delay in delays
        for flight_num in (7, None)
    ]
    assert_same_rows(
        report("chronic_delay_streaks", flights=flights),
        [("AA", 7, "HUB", day(0), day(2), 3, 40)],
    )


def test_schema_detection_infers_types_from_every_json_object_line(report):
    lines = make_line_rows(
        '{"a": 1, "n": {"k": 1, "k": 2}, "d": "2020-02-29", "e": "2019-02-28", "f": 1, "g": 9223372036854775807}',
        '{"a": "x", "a": -9223372036854775808, "A": "1", "e": "2019-02-29", "f": 1e2, "g": 9223372036854775808}',
        '{"b": true, "t": "true", "l": [], "s": "[\\"]\\\\", "z": null, "": 1.0}',
        '{"a": "cut',
        '[{"a": true}]',
        "{}",
    )
    field_stats = {
        "a": ("bigint", 2),
        "e": ("string", 2),
        "f": ("double", 2),
        "g": ("double", 2),
        "z": ("string", 0),
    }
    fields_seen_once = {
        "n": "struct",
        "d": "date",
        "A": "string",
        "b": "boolean",
        "t": "string",
        "l": "array",
        "s": "string",
    }
    field_stats |= {
        key: (data_type, 1)
        for key, data_type in (fields_seen_once | {"": "double"}).items()
    }
    expected = [
        (DAY, key, data_type, count, 4 - count)
        for key, (data_type, count) in field_stats.items()
    ]
    assert_same_rows(report("flight_schema_detection", flight_lines=lines), expected)


def test_reconciliation_compares_sets_of_records(report):
    flights = [
        make_flight(id=1),
        make_flight(id=1),
        make_flight(id=2),
        make_flight(id=3, airtime=None),
        make_flight(id=4),
        make_flight(id=5),
    ]
    lines = [
        make_flight_line(id=1, gate="G1"),
        make_flight_line(id=2),
        make_flight_line(id=2, distance=1),
        make_flight_line(id=3),
    ]
    lines += [
        make_flight_line(id=4, flight_date=day(1)),
        make_flight_line(id=5, airtime="100"),
    ]
    actual = report(
        "flight_source_reconciliation",
        flights=flights,
        flight_lines=make_line_rows(*lines),
    )
    assert_same_rows(actual, [(DAY, 2, 0, 1, 2), (day(1), 0, 1, 0, 0)])


def test_dedup_keeps_highest_id_and_breaks_ties_by_highest_values(report):
    retained_row = make_flight(id=2, destination_airport="b", airtime=-1)
    null_key_row = make_flight(flight_num=None)
    flights = [
        make_flight(id=1, destination_airport="z"),
        make_flight(id=2, destination_airport="Z"),
        retained_row,
    ]
    flights += [
        retained_row | {"airtime": None, "distance": 999},
        null_key_row,
        null_key_row,
        null_key_row | {"id": 9},
    ]
    expected = [(retained_row, 4), (null_key_row, 2), (null_key_row | {"id": 9}, 1)]
    assert_same_rows(
        report("flight_table_dedup", flights=flights),
        [(*row.values(), n) for row, n in expected],
    )


def test_trending_products_use_seven_day_lookback(report):
    counts = {
        (1, 0): 2,
        (1, 7): 7,
        (2, 0): 1,
        (2, 8): 9,
        (3, 0): 1,
        (3, 1): 7,
        (4, 0): 2,
        (4, 3): 6,
    }
    counts |= {(pid, 0): 1 for pid in range(10, 20)}
    visits = [
        visit(pid=pid, date_time=NOON - timedelta(days_ago))
        for (pid, days_ago), n in counts.items()
        for _ in range(n)
    ]
    actual = report(
        "trending_products",
        visit_archive=[*visits, visit(), visit(pid=1, date_time=None)],
    )
    ranked = [
        (4, 2, 6, 8 / 7),
        (1, 2, 7, 1.0),
        (2, 1, 0, 1.0),
        *((pid, 1, 0, 1.0) for pid in range(10, 17)),
    ]
    expected = [(NOON.date(), rank, *row) for rank, row in enumerate(ranked, 1)]
    assert_same_rows(actual.filter(f"event_date = '{NOON.date()}'"), expected)


def test_duplicate_offsets_do_not_create_or_repeat_gaps(report):
    arrivals = [(3, 20), (3, 10), (7, 40), (7, 30), (8, 0)]
    messages = [
        make_message(n, None, at(time)) | {"partition_offset": offset}
        for n, (offset, time) in enumerate(arrivals)
    ]
    assert_same_rows(
        report("topic_offset_gaps", visit_messages=messages),
        [(0, 4, 6, 3, at(20), at(30))],
    )


def test_missing_sub_cat_is_filled_only_when_unambiguous_for_page(report):
    pages = [("one", ""), ("one", ""), ("two", "a"), ("two", "A"), (None, "a")]
    visits = [
        visit(type=product_type, sub_cat=sub_cat) for product_type, sub_cat in pages
    ]
    visits += [
        visit(type=product_type, sub_cat=None)
        for product_type in ("one", "two", "none", None)
    ]
    repair_outcomes = [
        ("one", "", "filled"),
        ("two", None, "ambiguous"),
        ("none", None, "unknown"),
        (None, None, "unknown"),
    ]
    actual = report("archive_sub_cat_repair", visit_archive=visits).select(
        "type", "sub_cat", "outcome"
    )
    assert_same_rows(actual, [(*page, "present") for page in pages] + repair_outcomes)
