"""Tests for row-level expressions and parsers. The malformed lines and messages are synthetic."""

import json
import random
from datetime import date, datetime

from pyspark.sql import functions as F

from dutyfree.functions.clock import (
    event_date,
    format_timestamp,
    minute_of_day,
    parse_date,
    parse_timestamp,
)
from dutyfree.functions.flight_fields import (
    average_delays,
    distance_category,
    with_flight_minutes,
)
from dutyfree.functions.flight_json import validate_flight_lines, parse_flight_lines
from dutyfree.functions.visit_json import (
    encode_visit_json,
    parse_visit_json,
    parse_visits,
    rejection_reason,
)
from dutyfree.functions.visit_uri import parse_visit_uri
from dutyfree.schemas import FLIGHT, FLIGHT_LINE, MESSAGE, PAGE_REQUEST, VISIT
from dutyfree.sources.datasets import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.records import (
    DAY,
    NOON,
    make_flight,
    make_flight_line,
    make_df,
    make_message,
    visit,
)


def assert_expression_results(spark, sql_type, expression, cases):
    """Assert that the expression over column x maps each key of `cases` to its expected value."""
    inputs = make_df(spark, [(value,) for value in cases], {"x": sql_type})
    assert dict(collect_rows(inputs.select("x", expression))) == cases


def make_lines_df(spark, lines):
    return make_df(
        spark, [(index, DAY, text) for index, text in enumerate(lines)], FLIGHT_LINE
    )


def make_messages_df(spark, values):
    return make_df(
        spark,
        [make_message(index, value, NOON) for index, value in enumerate(values)],
        MESSAGE,
    )


def test_distance_category_bounds_are_inclusive(spark):
    cases = {
        -1: None,
        0: 1,
        500: 1,
        501: 2,
        1000: 2,
        4501: 10,
        5000: 10,
        5001: None,
        2**63 - 1: None,
        None: None,
    }
    assert_expression_results(spark, "bigint", distance_category(F.col("x")), cases)


def test_distance_category_is_null_for_fractions_between_ranges(spark):
    assert_expression_results(
        spark,
        "double",
        distance_category(F.col("x")),
        {0.5: 1, 499.5: 1, 500.5: None, 501.5: 2},
    )


def test_averages_skip_nulls_and_round_halves_away_from_zero(spark):
    delays = [
        ("mixed", 10, None),
        ("mixed", None, None),
        ("mixed", -5, None),
        ("half", -597, 597),
    ]
    df = make_df(
        spark,
        delays + [("half", 0, 0)] * 119,
        {"key": "string", "arrival_delay": "bigint", "departure_delay": "bigint"},
    )
    assert set(collect_rows(df.groupBy("key").agg(*average_delays()))) == {
        ("mixed", 2.5, None),
        ("half", -4.98, 4.98),
    }


def test_minute_of_day_converts_only_valid_hhmm_times(spark):
    cases = {
        0: 0,
        59: 59,
        60: None,
        1345: 825,
        2359: 1439,
        2400: 0,
        2401: None,
        -1: None,
        None: None,
    }
    assert_expression_results(spark, "bigint", minute_of_day("x"), cases)


def test_arrival_before_departure_rolls_over_to_next_day(spark):
    times = [(2300, 100), (2400, 0), (900, 2400), (975, 1000), (900, 2500)]
    flights = make_df(
        spark,
        [
            make_flight(departure_time=departure, arrival_time=arrival)
            for departure, arrival in times
        ],
        FLIGHT,
    )
    minutes = with_flight_minutes(flights).select("departure_minute", "arrival_minute")
    assert collect_rows(minutes) == [
        (1380, 1500),
        (0, 0),
        (540, 1440),
        (None, None),
        (540, None),
    ]


def test_parse_date_requires_valid_date_in_exact_format(spark):
    invalid = [
        "2019-02-29",
        "2019-5-1",
        "2019-05",
        " 2019-05-01",
        "2019-05-01\n",
        "2019-05-01T",
        "0000-01-01",
        "",
    ]
    assert_expression_results(
        spark,
        "string",
        parse_date("x"),
        {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid)},
    )


def test_timestamps_use_utc_even_in_session_time_zone_dst_gap(spark):
    invalid = [
        "2021-03-14 24:00:00",
        "2021-03-14 23:59:60",
        "2021-03-14",
        "2021-03-14 02:30:00Z",
        "2021-03-14 2:30:00",
    ]
    dst_gap_time = datetime(2021, 3, 14, 2, 30)
    assert_expression_results(
        spark,
        "string",
        parse_timestamp("x"),
        {str(dst_gap_time): dst_gap_time, **dict.fromkeys(invalid)},
    )
    with_microseconds = dst_gap_time.replace(microsecond=999999)
    assert_expression_results(
        spark,
        "timestamp",
        format_timestamp("x"),
        {with_microseconds: str(dst_gap_time), None: None},
    )


def test_event_dates_change_at_utc_midnight(spark):
    timestamps = [
        datetime(2021, 2, 14),
        datetime(2021, 2, 13, 23, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    assert_expression_results(
        spark, "timestamp", event_date("x"), {ts: ts.date() for ts in timestamps}
    )


def test_flight_field_type_mismatch_nulls_only_that_field(spark):
    invalid_fields = dict(
        distance="700",
        airtime=1.5,
        id=2**63,
        airline_code=12,
        flight_num={"id": 9},
        flight_date=5,
    )
    parsed = parse_flight_lines(
        make_lines_df(
            spark,
            [
                make_flight_line(**{name: value})
                for name, value in invalid_fields.items()
            ],
        )
    )
    assert collect_rows(parsed.select(*FLIGHT)) == [
        tuple(make_flight(**{name: None}).values()) for name in invalid_fields
    ]


def test_validation_reports_first_error_and_first_field_in_sort_order(spark):
    cases = {
        make_flight_line(airline_code=""): (None, None),
        make_flight_line() + "x": ("malformed", None),
        "[]": ("malformed", None),
        "{}": ("missing_field", "airline_code"),
        make_flight_line(id=None, distance=None, airtime="x", gate=1): (
            "missing_field",
            "distance",
        ),
        make_flight_line(id=1.0, source_airport=5, gate=1): ("wrong_type", "id"),
        make_flight_line(gate=None, Zone=1): ("unknown_field", "Zone"),
    }
    validated = validate_flight_lines(make_lines_df(spark, [*cases, "", "  "])).select(
        "line_text", "reason", "field_name"
    )
    assert {
        text: (reason, field) for text, reason, field in collect_rows(validated)
    } == cases


def test_parse_visit_json_preserves_parseable_fields(spark):
    cases = [
        (visit(pid=7), visit(pid=7), None),
        (visit(pid="7"), visit(), "bad_pid"),
        (visit(pid=2**31), visit(), "bad_pid"),
        (visit(date_time="soon", pid=1.5), visit(date_time=None), "bad_time"),
        (
            visit(sub_cat=None, sub_category="men", device={"pid": 1}),
            visit(sub_cat="men"),
            None,
        ),
        (visit(state=[1, "a"], type=False), visit(state='[1,"a"]', type="false"), None),
        (b"", dict.fromkeys(VISIT), "empty"),
        (b'{"pid": 7, "state": "\xff"}', dict.fromkeys(VISIT), "malformed"),
        (b'{"pid": 7, "state": "x"', dict.fromkeys(VISIT), "malformed"),
    ]
    parsed = parse_visit_json(make_messages_df(spark, [value for value, _, _ in cases]))
    expected = [(*fields.values(), reason) for _, fields, reason in cases]
    assert collect_rows(parsed.select("payload.*", rejection_reason())) == expected


def test_json_object_detection_matches_python_parser_on_fuzzed_input(spark):
    def mutate(rng, text):
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *"{}[]\",:\\ 0.-e'x\t", "null"])
            text = text[:position] + inserted + text[position + rng.randint(0, 2) :]
        return text

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng = random.Random(1)
    lines = [
        mutate(
            rng, '{"id":[1,{"a":2}],"airline_code":{"b":"c"},"flight_date":[3],"x":"y"}'
        )
        for _ in range(8000)
    ]
    actual = parse_flight_lines(make_lines_df(spark, lines)).select(
        "line_text", "is_object"
    )
    assert [
        text
        for text, accepted in collect_rows(actual)
        if accepted != is_json_object(text)
    ] == []

    values = [
        mutate(rng, '{"pid":12,"state":"N","type":{"a":[1]},"x":[null]}')
        for _ in range(8000)
    ]
    parsed = parse_visit_json(make_messages_df(spark, map(str.encode, values)))
    actual = parsed.selectExpr("string(value)", "payload IS NOT NULL")
    assert [
        text
        for text, accepted in collect_rows(actual)
        if accepted != is_json_object(text)
    ] == []


def test_visit_json_round_trip(spark, odd_dir):
    visits = read_table(spark, odd_dir, "visit_archive").withColumn(
        "date_time", F.date_trunc("second", "date_time")
    )
    assert_same_rows(
        parse_visits(visits.select(encode_visit_json().cast("binary").alias("value"))),
        visits,
    )


def test_encode_visit_json_includes_null_fields(spark):
    (row,) = (
        make_df(spark, [dict.fromkeys(VISIT)], VISIT)
        .select(encode_visit_json())
        .collect()
    )
    assert json.loads(row[0]) == dict.fromkeys(VISIT)


def test_parse_visit_uri_extracts_path_segments_and_pid(spark):
    cases = {
        "/products/men/bags/cart.jsp?pid=42": ("products", "men", "bags", 42),
        "products//men/bags/cart.jsp?a=1&pid=007&pid=8": ("products", "men", "bags", 7),
        "/products/men/bags/cart.jsp?pid=&pid=8": ("products", "men", "bags", None),
        "/products/men/bags/cart.jsp?pid=2147483648": ("products", "men", "bags", None),
        "/products/men/bags/cart.jsp?pid=42/more": ("products", "men", "bags", None),
        "/women/list/hats/": ("women", "list", "hats", None),
        "/ a%20/": (" a%20", None, None, None),
        None: (None, None, None, None),
    }
    visits = parse_visit_uri(
        make_df(spark, [{"request_id": 1, "uri": uri} for uri in cases], PAGE_REQUEST)
    )
    assert collect_rows(visits.select("category", "sub_cat", "type", "pid")) == list(
        cases.values()
    )
