"""Model tests: holdout accuracy, complete output on edge-case data, and no leakage of future data."""

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dutyfree.models import (
    clusters,
    delay_prediction,
    propensity,
    queries,
    recommendations,
)
from dutyfree.schemas import FLIGHT, VISIT
from dutyfree.sources.datasets import read_table
from dutyfree.sql_files import load_sql
from dutyfree.visits.counts import with_event_date
from tests.compare import assert_same_rows, fetch_rows, collect_rows
from tests.records import DAY, NOON, day, make_flight, make_df, visit

VISITS_SQL = f"({load_sql('archived_visits')})"
HOLDOUT_FILTER = "flight_date > DATE '2019-05-13'"
LABELED_EXAMPLES_SQL = f"""(
    SELECT ip_address, event_date, type, count(pid) > 0 AS carted FROM {VISITS_SQL}
    WHERE ip_address IS NOT NULL AND event_date IS NOT NULL AND type IS NOT NULL
    GROUP BY ALL HAVING count(*) > count(pid))"""


def area_under_curve(rows):
    """Return the ROC AUC for rows whose last two fields are the boolean label and the score."""
    labels = np.array([row[-2] for row in rows])
    ranks = pd.Series([row[-1] for row in rows]).rank()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def assert_tight_clusters(profiles, labels, k):
    points, labels = np.array(profiles), np.array(labels)
    assert set(labels) <= set(range(k))
    assert len(set(zip(map(tuple, profiles), labels))) == len(set(map(tuple, profiles)))
    sq_distances = {
        label: np.square(points - points[labels == label].mean(0)).sum(1)
        for label in set(labels)
    }
    assigned_sq_distances = np.array(
        [sq_distances[label][index] for index, label in enumerate(labels)]
    )
    assert (
        np.mean(
            assigned_sq_distances <= np.min(list(sq_distances.values()), axis=0) + 1e-12
        )
        >= 0.95
    )
    assert assigned_sq_distances.sum() <= 0.4 * np.square(points - points.mean(0)).sum()


def with_holdout_values_zeroed(spark, data_dir, *columns):
    zeroed = {
        column: F.expr(f"if({HOLDOUT_FILTER}, {column} * 0, {column})")
        for column in columns
    }
    return read_table(spark, data_dir, "flights").withColumns(zeroed)


def carts_by_visitor(data_dir, condition):
    carts = defaultdict(set)
    predicate = f"pid IS NOT NULL AND ip_address IS NOT NULL AND {condition}"
    for ip, pid in fetch_rows(
        data_dir, f"SELECT ip_address, pid FROM {VISITS_SQL} WHERE {predicate}"
    ):
        carts[ip].add(pid)
    return carts


def test_delay_regression_beats_departure_delay_baseline(spark, sample_dir):
    actual = collect_rows(queries.arrival_delay_regression(spark, sample_dir))
    *_, departure, arrival, predicted = map(np.array, zip(*actual))
    assert root_mean_square(predicted - arrival) <= 0.93 * root_mean_square(
        departure - arrival
    )


def test_delay_regression_scores_all_holdout_flights_without_leakage(spark, odd_dir):
    actual = collect_rows(queries.arrival_delay_regression(spark, odd_dir))
    predicate = f"{HOLDOUT_FILTER} AND departure_delay IS NOT NULL AND arrival_delay IS NOT NULL"
    holdout_sql = f"SELECT id, flight_date, departure_delay, arrival_delay FROM flights WHERE {predicate}"
    assert_same_rows([row[:-1] for row in actual], fetch_rows(odd_dir, holdout_sql))
    flights = with_holdout_values_zeroed(
        spark, odd_dir, "arrival_time", "arrival_delay", "airtime", "id"
    )
    masked_predictions = delay_prediction.arrival_delay_regression(flights, day(-7))
    assert sorted(row[-1] for row in collect_rows(masked_predictions)) == pytest.approx(
        sorted(row[-1] for row in actual)
    )


def test_late_flight_classifier_auc_and_calibration(spark, sample_dir):
    actual = collect_rows(queries.late_flight_classifier(spark, sample_dir))
    ((late_rate,),) = fetch_rows(
        sample_dir,
        f"SELECT avg((arrival_delay >= 15)::INT) FROM flights WHERE NOT {HOLDOUT_FILTER}",
    )
    assert area_under_curve(actual) >= 0.65
    assert np.mean([row[-1] for row in actual]) == pytest.approx(late_rate, abs=0.03)


def test_late_flight_classifier_scores_all_holdout_flights_without_leakage(
    spark, odd_dir
):
    actual = queries.late_flight_classifier(spark, odd_dir)
    holdout_sql = f"SELECT id, flight_date, arrival_delay >= 15 FROM flights WHERE {HOLDOUT_FILTER} AND arrival_delay IS NOT NULL"
    assert_same_rows(
        actual.where("late_probability BETWEEN 0 AND 1").drop("late_probability"),
        fetch_rows(odd_dir, holdout_sql),
    )
    masked_columns = (
        "departure_time",
        "departure_delay",
        "arrival_time",
        "arrival_delay",
        "airtime",
    )
    flights = with_holdout_values_zeroed(spark, odd_dir, *masked_columns)
    masked_predictions = delay_prediction.late_flight_classifier(flights, day(-7))
    assert sorted(row[-1] for row in collect_rows(masked_predictions)) == pytest.approx(
        sorted(row[-1] for row in collect_rows(actual))
    )


@pytest.mark.parametrize(
    ("training", "delay", "chance"),
    [([], 5.0, 0.0), ([make_flight(arrival_delay=20)] * 2, 20.0, 1.0)],
)
def test_predictions_fall_back_on_empty_or_constant_training_data(
    spark, training, delay, chance
):
    flights = make_df(
        spark,
        [
            *training,
            make_flight(flight_date=day(1), airline_code=None, source_airport="NEW"),
        ],
        FLIGHT,
    )
    assert (
        delay_prediction.arrival_delay_regression(flights, DAY).first().predicted_delay
        == delay
    )
    assert (
        delay_prediction.late_flight_classifier(flights, DAY).first().late_probability
        == chance
    )


def test_route_clusters(spark, data_dir):
    actual = collect_rows(queries.route_delay_clusters(spark, data_dir))
    delay_buckets = ("< 0", "BETWEEN 0 AND 14", "BETWEEN 15 AND 59", ">= 60")
    shares_sql = ", ".join(
        f"avg((arrival_delay {condition})::INT)" for condition in delay_buckets
    )
    predicate = "source_airport || destination_airport || arrival_delay IS NOT NULL"
    profiles = fetch_rows(
        data_dir,
        f"SELECT source_airport, destination_airport, {shares_sql} FROM flights WHERE {predicate} GROUP BY ALL",
    )
    assert_same_rows([row[:-1] for row in actual], profiles)
    assert_tight_clusters([row[2:-1] for row in actual], [row[-1] for row in actual], 5)


def test_visitor_segments(spark, data_dir):
    actual = collect_rows(queries.visitor_segments(spark, data_dir))
    predicate = "pid IS NULL AND ip_address IS NOT NULL AND category IS NOT NULL"
    events = fetch_rows(
        data_dir, f"SELECT ip_address, category FROM visit_archive WHERE {predicate}"
    )
    counts = pd.crosstab(*map(np.array, zip(*events)))
    assert_same_rows([row[:2] for row in actual], counts.sum(axis=1).items())
    profiles = [(counts.loc[ip] / total).tolist() for ip, total, _ in actual]
    assert_tight_clusters(profiles, [row[-1] for row in actual], 8)


@pytest.mark.parametrize("visitors", [0, 1, 3])
def test_fewer_profiles_than_segments(spark, visitors):
    events = [
        visit(ip_address=str(index), category=str(index % 2))
        for index in range(visitors)
    ]
    segments = [
        row.segment_id
        for row in clusters.visitor_segments(make_df(spark, events, VISIT)).collect()
    ]
    assert (len(segments), len(set(segments))) == (visitors, min(visitors, 2))


def test_cart_propensity_auc_and_calibration(spark, sample_dir):
    actual = collect_rows(queries.cart_propensity_model(spark, sample_dir))
    ((cart_rate,),) = fetch_rows(
        sample_dir,
        f"SELECT avg(carted::INT) FROM {LABELED_EXAMPLES_SQL} WHERE event_date < '2021-02-07'",
    )
    assert area_under_curve(actual) >= 0.62
    assert np.mean([row[-1] for row in actual]) == pytest.approx(cart_rate, abs=0.03)


def test_cart_propensity_scores_all_holdout_examples_without_same_day_leakage(
    spark, odd_dir
):
    actual = queries.cart_propensity_model(spark, odd_dir)
    expected = fetch_rows(
        odd_dir, f"FROM {LABELED_EXAMPLES_SQL} WHERE event_date >= '2021-02-07'"
    )
    assert_same_rows(
        actual.where("cart_probability BETWEEN 0 AND 1").drop("cart_probability"),
        expected,
    )
    is_last_day = F.col("event_date") == NOON.date()
    visits = with_event_date(read_table(spark, odd_dir, "visit_archive")).where(
        ~is_last_day | F.isnull("pid")
    )
    masked_predictions = propensity.cart_propensity_model(
        visits, queries.VISITS_SCORED_FROM
    )
    assert_same_rows(masked_predictions.drop("carted"), actual.drop("carted"))


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    train_carts, holdout_carts = (
        carts_by_visitor(sample_dir, f"event_date {op} '2021-02-07'")
        for op in ("<", ">=")
    )
    popularity = Counter(pid for pids in train_carts.values() for pid in pids)
    ranked_pids = sorted(popularity, key=lambda pid: (-popularity[pid], pid))
    baseline_recs = {
        ip: [pid for pid in ranked_pids if pid not in carted][:10]
        for ip, carted in train_carts.items()
    }
    baseline_hits = [
        ip for ip, pids in baseline_recs.items() if holdout_carts[ip].intersection(pids)
    ]
    actual = collect_rows(queries.product_recommendations(spark, sample_dir))
    assert len(
        {ip for ip, _, pid, _ in actual if pid in holdout_carts[ip]}
    ) > 1.5 * len(baseline_hits)


def test_recommendations_fill_top_ten_with_distinct_uncarted_products(spark, odd_dir):
    train_carts = carts_by_visitor(odd_dir, "event_date < '2021-02-07'")
    products = set().union(*train_carts.values())
    recs_by_visitor = defaultdict(list)
    for ip, *entry in sorted(
        collect_rows(queries.product_recommendations(spark, odd_dir))
    ):
        recs_by_visitor[ip].append(entry)
    assert set(recs_by_visitor) <= set(train_carts)
    for ip, carted in train_carts.items():
        expected_count = min(10, len(products - carted))
        assert [rank for rank, _, _ in recs_by_visitor[ip]] == list(
            range(1, expected_count + 1)
        )
        assert (
            len({pid for _, pid, _ in recs_by_visitor[ip]} & (products - carted))
            == expected_count
        )
        assert recs_by_visitor[ip] == sorted(
            recs_by_visitor[ip], key=lambda entry: -entry[2]
        )


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(4)
    visitor_carts = {
        str(index): set(rng.geometric(0.04, index % 40 + 1).tolist())
        for index in range(60)
    }
    popularity = Counter(pid for pids in visitor_carts.values() for pid in pids)
    type_totals = Counter(pid % 4 for pid in popularity.elements())
    expected = []
    for ip, carted in visitor_carts.items():
        type_affinity = Counter(pid % 4 for pid in carted)
        scores = (
            popularity[pid]
            * (type_affinity[pid % 4] / type_totals[pid % 4] + 5 / popularity.total())
            for pid in popularity
            if pid not in carted
        )
        expected += [
            (ip, rank, score)
            for rank, score in enumerate(sorted(scores, reverse=True)[:10], 1)
        ]
    cart_events = [
        visit(ip_address=ip, pid=pid, type=str(pid % 4))
        for ip, carted in visitor_carts.items()
        for pid in carted
    ]
    actual = recommendations.product_recommendations(
        make_df(spark, cart_events, VISIT), date(2022, 1, 1)
    )
    assert_same_rows(actual.drop("pid"), expected)


def hourly_browse_counts(data_dir):
    predicate = "pid IS NULL AND type IS NOT NULL AND event_date >= '2021-01-17'"
    return Counter(
        fetch_rows(
            data_dir,
            f"SELECT type, date_trunc('hour', date_time) FROM {VISITS_SQL} WHERE {predicate}",
        )
    )


def test_forecast_beats_mean_and_seasonal_naive_baselines(spark, sample_dir):
    counts = hourly_browse_counts(sample_dir)
    actual = collect_rows(queries.browse_demand_forecast(spark, sample_dir))
    train_counts = Counter(
        product_type
        for product_type, hour in counts.elements()
        if hour < datetime(2021, 2, 6)
    )
    rmse = root_mean_square(
        [forecast - observed for _, _, observed, forecast in actual]
    )
    assert rmse < 0.95 * root_mean_square(
        [
            train_counts[product_type] / 480 - observed
            for product_type, _, observed, _ in actual
        ]
    )
    week = pd.Timedelta(days=7)
    assert rmse < 0.8 * root_mean_square(
        [
            counts[product_type, hour - week] - observed
            for product_type, hour, observed, _ in actual
        ]
    )


def test_forecast_covers_every_hour_for_each_type_in_training_data(spark, odd_dir):
    counts = hourly_browse_counts(odd_dir)
    product_types = {
        product_type for product_type, hour in counts if hour < datetime(2021, 2, 6)
    }
    hours = pd.date_range("2021-02-06", periods=168, freq="h").to_pydatetime()
    actual = (
        queries.browse_demand_forecast(spark, odd_dir)
        .where("forecast BETWEEN 0 AND 1e9")
        .drop("forecast")
    )
    assert_same_rows(
        actual,
        [
            (product_type, hour, counts[product_type, hour])
            for product_type in product_types
            for hour in hours
        ],
    )
