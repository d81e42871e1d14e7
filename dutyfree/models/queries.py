"""Entry points that run each model on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dutyfree.models import (
    clusters,
    delay_prediction,
    forecast,
    propensity,
    recommendations,
)
from dutyfree.sources.datasets import read_table

# Cutoff dates between training and scoring. Call the models directly to use other dates.
FLIGHTS_TRAINED_THROUGH = date(2019, 5, 13)
VISITS_SCORED_FROM = date(2021, 2, 7)
DEMAND_TRAINING_DAYS = date(2021, 1, 17), date(2021, 2, 5)


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict arrival delays for flights after the training cutoff, using features known at departure."""
    return delay_prediction.arrival_delay_regression(
        read_table(spark, data_dir, "flights"), FLIGHTS_TRAINED_THROUGH
    )


def late_flight_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the day-ahead probability of a late arrival for flights after the training cutoff."""
    return delay_prediction.late_flight_classifier(
        read_table(spark, data_dir, "flights"), FLIGHTS_TRAINED_THROUGH
    )


def route_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes into five clusters by delay profile."""
    return clusters.route_delay_clusters(read_table(spark, data_dir, "flights"))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visitors into eight segments by the categories they browse."""
    return clusters.visitor_segments(read_table(spark, data_dir, "visit_archive"))


def cart_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a browsed product type is added to the cart on the same day."""
    return propensity.cart_propensity_model(
        read_table(spark, data_dir, "visit_archive"), VISITS_SCORED_FROM
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each visitor with cart history."""
    return recommendations.product_recommendations(
        read_table(spark, data_dir, "visit_archive"), VISITS_SCORED_FROM
    )


def browse_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one week of forecast and actual hourly browse counts per product type."""
    return forecast.browse_demand_forecast(
        read_table(spark, data_dir, "visit_archive"), *DEMAND_TRAINING_DAYS
    )
