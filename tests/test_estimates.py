"""Tests that compare sketch estimates and iterative algorithms with exact reference results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from dutyfree.flights import queries as flights
from dutyfree.plans import queries as plans
from dutyfree.plans.rollups import store_visitor_sketches
from dutyfree.sql_files import load_sql
from dutyfree.visits import queries as visits
from dutyfree.visits.audience import approx_visitors_between
from tests.compare import assert_same_rows, fetch_rows, collect_rows

TIMESTAMPED_VISITS_SQL = f"({load_sql('archived_visits')}) WHERE ip_address IS NOT NULL AND date_time IS NOT NULL"


def assert_close_visitor_counts(actual_rows, ips_by_key):
    """Check (key1, key2, exact event count, visitor estimate) rows against each group's IP addresses."""
    assert_same_rows(
        [row[:3] for row in actual_rows],
        [(*key, len(ips)) for key, ips in ips_by_key.items()],
    )
    pairs = [(row[3], len(set(ips_by_key[row[:2]]))) for row in actual_rows]
    assert all(
        estimate >= 1 and abs(estimate - exact) <= max(0.15 * exact, 3)
        for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 1) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)


def test_daily_visitor_estimates_are_within_tolerance(spark, data_dir):
    exact = fetch_rows(
        data_dir,
        f"SELECT event_date, state, list(ip_address) FROM {TIMESTAMPED_VISITS_SQL} GROUP BY ALL",
    )
    daily_ips = {row[:2]: row[2] for row in exact}
    assert_close_visitor_counts(
        collect_rows(visits.approx_daily_visitors(spark, data_dir)), daily_ips
    )


def test_rolling_visitor_estimates_are_within_tolerance(spark, data_dir):
    exact = fetch_rows(
        data_dir,
        f"SELECT event_date, type, list(ip_address) FROM {TIMESTAMPED_VISITS_SQL} AND type IS NOT NULL GROUP BY ALL",
    )
    daily_ips = {row[:2]: row[2] for row in exact}
    rolling_ips = {
        (day, page_type): [
            ip
            for lag in range(7)
            for ip in daily_ips.get((day - timedelta(lag), page_type), [])
        ]
        for day, page_type in daily_ips
    }
    assert_close_visitor_counts(
        collect_rows(plans.approx_rolling_visitors(spark, data_dir)), rolling_ips
    )


def test_sketches_stay_small_and_merge_across_separately_stored_days(spark, warehouse):
    for day_index in range(3):
        visits_df = spark.range(
            day_index * 50_000, day_index * 50_000 + 100_000
        ).selectExpr(
            "string(id) AS ip_address",
            f"timestamp_seconds({day_index} * 86400) AS date_time",
            "'shoes' AS type",
        )
        sketches_df = store_visitor_sketches(visits_df, warehouse).read()
    assert all(len(row.visitor_sketch) < 9000 for row in sketches_df.collect())
    ((_, events, visitors),) = collect_rows(
        approx_visitors_between(sketches_df, date(1970, 1, 2), date(1970, 1, 9))
    )
    assert events == 200_000 and visitors == pytest.approx(150_000, rel=0.04)


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = fetch_rows(
        data_dir,
        "SELECT airline_code, distance_category, list(arrival_delay ORDER BY arrival_delay)"
        f" FROM ({load_sql('distance_category')}) WHERE arrival_delay IS NOT NULL GROUP BY ALL",
    )
    delays = {row[:2]: row[2] for row in groups}
    actual_rows = collect_rows(flights.approx_delay_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual_rows],
        [(*key, len(values)) for key, values in delays.items()],
    )
    for airline, category, count, *quantiles in actual_rows:
        values, tolerance = delays[airline, category], 0.005 * count + 1
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(values)
        for prob, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= prob * count
                <= bisect_right(values, value) + tolerance
            )


def test_hub_rank_matches_reference_pagerank(spark, data_dir):
    edges = fetch_rows(
        data_dir,
        "SELECT source_airport, destination_airport, count(*) FROM flights"
        " WHERE source_airport IS NOT NULL AND destination_airport IS NOT NULL GROUP BY ALL",
    )
    departures = Counter({airport: 0 for edge in edges for airport in edge[:2]})
    for source, _, count in edges:
        departures[source] += count
    scores = dict.fromkeys(departures, 1 / len(departures))
    for _ in range(200):
        teleport_mass = sum(
            score * (0.15 if departures[airport] else 1)
            for airport, score in scores.items()
        )
        previous_scores, scores = scores, dict.fromkeys(
            departures, teleport_mass / len(departures)
        )
        for source, destination, count in edges:
            scores[destination] += (
                0.85 * previous_scores[source] * count / departures[source]
            )
    expected = [
        (airport, score, departures[airport]) for airport, score in scores.items()
    ]
    assert_same_rows(flights.airport_hub_rank(spark, data_dir), expected)


def test_cart_probability_matches_markov_absorption_probability(spark, data_dir):
    events = fetch_rows(
        data_dir,
        f"SELECT ip_address, date_time, pid IS NOT NULL, type FROM {TIMESTAMPED_VISITS_SQL} AND type IS NOT NULL ORDER BY ALL",
    )
    cart_state = object()
    exit_state = object()
    transitions = defaultdict(Counter)
    for (ip, event_time, is_cart, page_type), next_event in zip(
        events, [*events[1:], (None,)]
    ):
        if not is_cart:
            same_session = next_event[0] == ip and next_event[
                1
            ] - event_time <= timedelta(seconds=1800)
            transitions[page_type][
                (
                    exit_state
                    if not same_session
                    else cart_state if next_event[2] else next_event[3]
                )
            ] += 1
    cart_probs = defaultdict(float, {cart_state: 1.0})
    for _ in range(500):
        for page_type, counts in transitions.items():
            cart_probs[page_type] = (
                sum(count * cart_probs[target] for target, count in counts.items())
                / counts.total()
            )
    expected = [
        (page_type, counts.total(), cart_probs[page_type])
        for page_type, counts in transitions.items()
    ]
    assert_same_rows(visits.page_cart_probability(spark, data_dir), expected)
