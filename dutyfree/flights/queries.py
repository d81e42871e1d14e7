"""Flight report entry points that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dutyfree.flights import airports, delays, network, punctuality, quality
from dutyfree.functions.flight_json import valid_flights
from dutyfree.sources.datasets import read_table


def delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average delays per day and airline."""
    return delays.delay_by_airline(read_table(spark, data_dir, "flights"))


def delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average delays per day and directed route."""
    return delays.delay_by_route(read_table(spark, data_dir, "flights"))


def delay_by_distance_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average delays per day and distance band."""
    return delays.delay_by_distance_category(read_table(spark, data_dir, "flights"))


def delay_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subtotals and the grand total for the delay reports."""
    return delays.delay_subtotals(read_table(spark, data_dir, "flights"))


def airline_on_time_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by on-time arrival rate for each month."""
    return punctuality.airline_on_time_scorecard(read_table(spark, data_dir, "flights"))


def worst_routes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most delayed routes per day."""
    return punctuality.worst_routes_per_day(read_table(spark, data_dir, "flights"))


def airline_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's seven-day rolling average delay and its week-over-week change."""
    return punctuality.airline_rolling_delay(read_table(spark, data_dir, "flights"))


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail delay percentiles per route."""
    return punctuality.route_delay_percentiles(read_table(spark, data_dir, "flights"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail delay quantiles per airline and distance band."""
    return punctuality.approx_delay_quantiles(read_table(spark, data_dir, "flights"))


def airline_delay_against_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's delay with that of its competitors on the same routes and days."""
    return punctuality.airline_delay_vs_peers(read_table(spark, data_dir, "flights"))


def chronic_delay_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that were late on three or more consecutive days."""
    return punctuality.chronic_delay_streaks(read_table(spark, data_dir, "flights"))


def airport_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per airport and hour."""
    return airports.airport_hourly_traffic(read_table(spark, data_dir, "flights"))


def airport_disruption_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each airport's daily departure delay."""
    return airports.airport_disruption_scores(read_table(spark, data_dir, "flights"))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled and missed connections per airport and day."""
    return airports.missed_connections(read_table(spark, data_dir, "flights"))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by their centrality in the route network."""
    return network.airport_hub_rank(read_table(spark, data_dir, "flights"))


def airport_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs between each pair of airports per airline."""
    return network.airport_fewest_legs(read_table(spark, data_dir, "flights"))


def airport_earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's earliest arrivals from the busiest airport."""
    return network.airport_earliest_arrival(read_table(spark, data_dir, "flights"))


def flight_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and value range of every flight column per day."""
    return quality.flight_column_profile(read_table(spark, data_dir, "flights"))


def flight_schema_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the keys and types of each daily file."""
    return quality.flight_schema_detection(read_table(spark, data_dir, "flight_lines"))


def flight_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile database flights with the daily files, reporting matches and mismatches per day."""
    file_flights = valid_flights(read_table(spark, data_dir, "flight_lines"))
    return quality.flight_source_reconciliation(
        read_table(spark, data_dir, "flights"), file_flights
    )


def distance_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every flight with its distance band."""
    return delays.with_distance_category(read_table(spark, data_dir, "flights"))
