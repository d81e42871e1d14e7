"""Arrival delay prediction. Both models train on flights through a cutoff date and score all later flights."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.functions.clock import DAY_MINUTES, minute_of_day
from dutyfree.functions.flight_fields import (
    LATE_MINUTES,
    ROUTE_KEYS,
    SERVICE_KEYS,
    distance_category,
)
from dutyfree.models.linear import fit_logistic, fit_ridge
from dutyfree.operators.keys import filter_not_null
from dutyfree.operators.reuse import prepare_join_lookup


def arrival_delay_regression(flights: DataFrame, train_through: date) -> DataFrame:
    """Predict a flight's arrival delay at departure time.

    A ridge regression estimates the minutes gained or lost en route from the airline, airports and distance band.
    The estimate is added to the departure delay.
    """
    labelled_flights = filter_not_null(
        flights, "departure_delay", "arrival_delay"
    ).withColumn("band", distance_category(F.col("distance")).cast("string"))
    is_training = F.col("flight_date") <= train_through
    train_df = labelled_flights.filter(is_training).withColumn(
        "lost", F.expr("double(arrival_delay) - departure_delay")
    )
    predict = fit_ridge(
        train_df, ["airline_code", *ROUTE_KEYS, "band"], "lost", penalty=30
    )
    return predict(labelled_flights.filter(~is_training)).selectExpr(
        "id",
        "flight_date",
        "departure_delay",
        "arrival_delay",
        "departure_delay + prediction AS predicted_delay",
    )


def late_flight_classifier(flights: DataFrame, train_through: date) -> DataFrame:
    """Predict the probability of a late arrival from schedule information available the day before.

    Delays accumulate over the day, so the departure hour matters. A flight's actual times are not known in advance,
    so its service's average scheduled departure hour in the training data is used as a proxy.
    """
    arrived_flights = filter_not_null(flights, "arrival_delay")
    is_training = F.col("flight_date") <= train_through
    scheduled_minute = F.pmod(
        minute_of_day("departure_time") - F.col("departure_delay"), F.lit(DAY_MINUTES)
    )
    scheduled_hours = (
        filter_not_null(arrived_flights.filter(is_training), *SERVICE_KEYS)
        .groupBy(*SERVICE_KEYS)
        .agg(F.floor(F.avg(scheduled_minute) / 60).cast("string").alias("usual_hour"))
    )
    features_df = arrived_flights.join(
        prepare_join_lookup(scheduled_hours), list(SERVICE_KEYS), "left"
    ).withColumns(
        {
            "weekday": F.expr("string(dayofweek(flight_date))"),
            "is_late": F.col("arrival_delay") >= LATE_MINUTES,
        }
    )
    feature_cols = ["airline_code", *ROUTE_KEYS, "weekday", "usual_hour"]
    predict = fit_logistic(
        features_df.filter(is_training), feature_cols, "is_late", penalty=10
    )
    scored = predict(features_df.filter(~is_training))
    return scored.selectExpr(
        "id", "flight_date", "is_late", "prediction AS late_probability"
    )
