"""On-time performance metrics for airlines, routes and services, beyond daily averages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutyfree.flights.delays import with_distance_category
from dutyfree.functions.flight_fields import (
    LATE_MINUTES,
    ROUTE_KEYS,
    SERVICE_KEYS,
    round_delay,
)
from dutyfree.operators.keys import filter_not_null
from dutyfree.operators.quantiles import exact_quantiles
from dutyfree.operators.ranking import day_range, top_k

_DELAY_PERCENTS = {"p50_delay": 50, "p90_delay": 90, "p99_delay": 99}


def airline_on_time_scorecard(flights: DataFrame) -> DataFrame:
    """Rank airlines by on-time arrival rate within each month. Ties share a rank."""
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc_nulls_last("on_time_share")
    )
    return (
        filter_not_null(flights, "airline_code")
        .groupBy(F.trunc("flight_date", "month").alias("month_start"), "airline_code")
        .agg(
            F.count("*").alias("flight_count"),
            F.count("arrival_delay").alias("arrived_count"),
            F.count_if(F.col("arrival_delay") < LATE_MINUTES).alias("on_time_count"),
        )
        .withColumn("on_time_share", F.try_divide("on_time_count", "arrived_count"))
        .withColumn(
            "on_time_rank",
            F.when(F.isnotnull("on_time_share"), F.rank().over(rank_window)),
        )
    )


def worst_routes_per_day(flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k routes per day by rounded average arrival delay, breaking ties by airport code."""
    route_delays = (
        filter_not_null(flights, *ROUTE_KEYS, "arrival_delay")
        .groupBy("flight_date", *ROUTE_KEYS)
        .agg(
            F.count("*").alias("flight_count"),
            round_delay(F.avg("arrival_delay")).alias("avg_arrival_delay"),
        )
    )
    worst_routes = top_k(
        route_delays,
        ["flight_date"],
        [F.desc("avg_arrival_delay"), *ROUTE_KEYS],
        k,
        "route_rank",
    )
    return worst_routes.select(
        "flight_date", "route_rank", *ROUTE_KEYS, "flight_count", "avg_arrival_delay"
    )


def airline_rolling_delay(flights: DataFrame) -> DataFrame:
    """Compute each airline's 7-day rolling average arrival delay and its week-over-week change."""
    current_week = day_range("airline_code", "flight_date", -6, 0)
    previous_week = day_range("airline_code", "flight_date", -13, -7)
    minutes = F.sum("minutes")
    arrivals = F.sum("arrivals")
    current_avg, previous_avg = (
        F.try_divide(minutes.over(w), arrivals.over(w))
        for w in (current_week, previous_week)
    )
    return (
        filter_not_null(flights, "airline_code")
        .groupBy("flight_date", "airline_code")
        .agg(
            F.expr("sum(double(arrival_delay)) AS minutes"),
            F.count("arrival_delay").alias("arrivals"),
        )
        .select(
            "flight_date",
            "airline_code",
            arrivals.over(current_week).alias("arrivals_7d"),
            current_avg.alias("avg_delay_7d"),
            (current_avg - previous_avg).alias("week_change"),
        )
    )


def route_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum arrival delay per route, without interpolation."""
    histogram = (
        filter_not_null(flights, "arrival_delay")
        .groupBy(*ROUTE_KEYS, "arrival_delay")
        .count()
    )
    percentiles = {**_DELAY_PERCENTS, "max_delay": 100}
    quantiles = exact_quantiles(
        histogram, ROUTE_KEYS, "arrival_delay", percentiles, bucket_width=4096
    )
    return quantiles.withColumnRenamed("count", "flight_count")


def approx_delay_quantiles(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delay per airline and distance category, with rank error <= n / accuracy."""
    fractions = [percent / 100 for percent in _DELAY_PERCENTS.values()]
    keys = ["airline_code", "distance_category"]
    return (
        with_distance_category(filter_not_null(flights, "arrival_delay"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("flight_count"),
            F.percentile_approx("arrival_delay", fractions, accuracy).alias("q"),
        )
        .selectExpr(
            *keys,
            "flight_count",
            *(f"q[{index}] AS {name}" for index, name in enumerate(_DELAY_PERCENTS)),
        )
    )


def airline_delay_vs_peers(flights: DataFrame) -> DataFrame:
    """Compare each airline's arrival delays with the average of the other airlines on the same route and day.

    Peer totals are the route totals minus the airline's own, which avoids a self-join. The window
    functions run over pre-aggregated counts per delay value rather than individual flights.
    """
    keys = ["flight_date", *ROUTE_KEYS]
    route_window = Window.partitionBy(*keys)
    airline_window = Window.partitionBy(*keys, "airline_code")
    totals = {
        "peers": F.sum("flights"),
        "peer_minutes": F.sum(F.expr("flights * arrival_delay")),
    }
    return (
        filter_not_null(flights, "airline_code", *ROUTE_KEYS, "arrival_delay")
        .groupBy(
            *keys, "airline_code", F.expr("double(arrival_delay) AS arrival_delay")
        )
        .agg(F.count("*").alias("flights"))
        .withColumns(
            {
                name: total.over(route_window) - total.over(airline_window)
                for name, total in totals.items()
            }
        )
        .withColumn(
            "excess", F.expr("try_divide(arrival_delay * peers - peer_minutes, peers)")
        )
        .groupBy("airline_code")
        .agg(
            F.expr("sum(flights) AS flight_count"),
            F.expr("sum(if(peers > 0, flights, 0)) AS compared_count"),
            F.expr(
                "try_divide(sum(flights * excess), sum(if(peers > 0, flights, 0))) AS avg_excess_delay"
            ),
            F.expr("sum(if(excess > 0, flights, 0)) AS worse_count"),
        )
    )


def chronic_delay_streaks(flights: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least `min_days` consecutive days on which a scheduled service arrived late."""
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_id = F.date_sub(
        "flight_date",
        F.row_number().over(Window.partitionBy(*SERVICE_KEYS).orderBy("flight_date")),
    )
    return (
        filter_not_null(flights, *SERVICE_KEYS)
        .filter(F.col("arrival_delay") >= LATE_MINUTES)
        .groupBy(*SERVICE_KEYS, "flight_date")
        .agg(F.max("arrival_delay").alias("worst"))
        .withColumn("run", streak_id)
        .groupBy(*SERVICE_KEYS, "run")
        .agg(
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
            F.count("*").alias("streak_days"),
            F.max("worst").alias("max_arrival_delay"),
        )
        .filter(F.col("streak_days") >= min_days)
        .drop("run")
    )
