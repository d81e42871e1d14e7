"""Airport-level reports on traffic, disruptions and connections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.functions.clock import DAY_MINUTES
from dutyfree.functions.flight_fields import (
    ROUTE_KEYS,
    average_delays,
    with_flight_minutes,
)
from dutyfree.operators.keys import filter_not_null
from dutyfree.operators.range_counts import count_in_ranges
from dutyfree.operators.ranking import day_range


def airport_hourly_traffic(flights: DataFrame) -> DataFrame:
    """Return departure and arrival counts and average delays per airport, date and hour."""
    movements = with_flight_minutes(flights).selectExpr(
        "flight_date",
        """stack(2,
            true, source_airport, departure_minute, departure_delay, NULL,
            false, destination_airport, arrival_minute, NULL, arrival_delay
        ) AS (departs, airport, minute, departure_delay, arrival_delay)""",
    )
    avg_arrival_delay, avg_departure_delay = average_delays()
    return (
        filter_not_null(movements, "airport", "minute")
        .groupBy(
            "airport",
            F.expr(
                f"date_add(flight_date, int(minute div {DAY_MINUTES})) AS traffic_date"
            ),
            F.expr("int(minute div 60 % 24) AS traffic_hour"),
        )
        .agg(
            F.expr("count_if(departs) AS departures"),
            F.expr("count_if(NOT departs) AS arrivals"),
            avg_departure_delay,
            avg_arrival_delay,
        )
    )


def airport_disruption_scores(flights: DataFrame, baseline_days: int = 14) -> DataFrame:
    """Compute the z-score of each airport's daily average departure delay against the preceding `baseline_days`.

    The standard deviation has a floor of one minute to avoid false positives on low-variance baselines.
    """
    baseline_window = day_range("source_airport", "flight_date", -baseline_days, -1)
    z_score_sql = "if(baseline_days >= 2, (day_delay - baseline_delay) / greatest(spread, 1), NULL)"
    return (
        filter_not_null(flights, "source_airport", "departure_delay")
        .groupBy("source_airport", "flight_date")
        .agg(F.avg("departure_delay").alias("day_delay"))
        .withColumns(
            {
                "baseline_days": F.count("day_delay").over(baseline_window),
                "baseline_delay": F.avg("day_delay").over(baseline_window),
                "spread": F.stddev_samp("day_delay").over(baseline_window),
            }
        )
        .withColumn("z_score", F.expr(z_score_sql))
        .drop("spread")
    )


def missed_connections(
    flights: DataFrame,
    min_layover: int = 45,
    max_layover: int = 180,
    transfer_minutes: int = 30,
) -> DataFrame:
    """Count scheduled same-airline connections and those missed due to delays, per airport and day.

    A connection has a scheduled layover between `min_layover` and `max_layover` minutes, inclusive. It is
    missed if the actual layover is under `transfer_minutes`. Connections grow quadratically with a hub's
    flights, so they are counted per departure minute without materializing the pairs.
    """
    valid_flights = filter_not_null(
        with_flight_minutes(flights),
        "arrival_minute",
        "airline_code",
        *ROUTE_KEYS,
        "arrival_delay",
        "departure_delay",
    ).withColumn("midnight", F.expr(f"bigint(unix_date(flight_date)) * {DAY_MINUTES}"))
    arrivals = valid_flights.selectExpr(
        "airline_code",
        "destination_airport AS airport",
        "midnight + arrival_minute - arrival_delay AS x",
        "midnight + arrival_minute AS y",
        "1 AS weight",
    )
    departures = valid_flights.groupBy(
        "airline_code",
        "flight_date",
        F.expr("source_airport AS airport"),
        F.expr(
            f"midnight + departure_minute - departure_delay - {max_layover} AS x_from"
        ),
        F.expr(f"midnight + departure_minute - {transfer_minutes} AS y_limit"),
    ).agg(F.count("*").alias("flights"))
    return (
        count_in_ranges(
            arrivals,
            departures,
            ["airline_code", "airport"],
            max_layover - min_layover + 1,
        )
        .groupBy("airport", "flight_date")
        .agg(
            F.expr("sum(flights * inside) AS connection_count"),
            F.expr("sum(flights * above) AS missed_count"),
        )
    )
