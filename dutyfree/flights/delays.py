"""Average delay reports. Null keys form their own groups, and no rows are filtered out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.functions.flight_fields import (
    ROUTE_KEYS,
    average_delays,
    distance_category,
    round_delay,
)

# Grouping keys for the three daily reports, in addition to flight_date.
REPORT_KEYS = {
    "airline": ("airline_code",),
    "route": ROUTE_KEYS,
    "dist_cat": ("distance_category",),
}

_SUBTOTAL_LABELS = {
    "flight_date": "date",
    "airline_code": "airline",
    "distance_category": "distance",
}


def with_distance_category(flights: DataFrame) -> DataFrame:
    return flights.withColumn("distance_category", distance_category(F.col("distance")))


def order_by_distance_category(df: DataFrame) -> DataFrame:
    """Sort by distance category in ascending order, nulls first."""
    return df.orderBy(F.asc_nulls_first("distance_category"))


def delay_by_airline(flights: DataFrame) -> DataFrame:
    """Return average arrival and departure delays per day and airline."""
    return flights.groupBy("flight_date", *REPORT_KEYS["airline"]).agg(
        *average_delays()
    )


def delay_by_route(flights: DataFrame) -> DataFrame:
    """Return average arrival and departure delays per day and directed route."""
    return flights.groupBy("flight_date", *REPORT_KEYS["route"]).agg(*average_delays())


def delay_by_distance_category(flights: DataFrame) -> DataFrame:
    """Return average arrival and departure delays per day and distance category, sorted by category."""
    grouped = with_distance_category(flights).groupBy(
        "flight_date", *REPORT_KEYS["dist_cat"]
    )
    return order_by_distance_category(grouped.agg(*average_delays()))


def delay_reports(flights: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute all three reports in one scan and one shuffle. The `report` column identifies each row's report."""
    common_keys = [*extra_keys, "flight_date"]
    grouping_sets = [[*common_keys, *keys] for keys in REPORT_KEYS.values()]
    all_report_keys = [key for keys in REPORT_KEYS.values() for key in keys]
    report_name = F.coalesce(
        *(F.when(F.grouping(keys[0]) == 0, name) for name, keys in REPORT_KEYS.items())
    )
    grouped = with_distance_category(flights).groupingSets(
        grouping_sets, *common_keys, *all_report_keys
    )
    return grouped.agg(*average_delays(), report_name.alias("report"))


def flights_per_day(flights: DataFrame) -> DataFrame:
    """Count rows per flight_date, for use as a control total for imports."""
    return flights.groupBy("flight_date").agg(F.count("*").alias("flight_count"))


def delay_subtotals(flights: DataFrame) -> DataFrame:
    """Compute a cube of flight counts and average delays over day, airline and distance category.

    Subtotals are rolled up from sums and counts, because averaging averages would overweight small
    groups. `grouped_by` names the grouping set, which distinguishes a subtotal from a null key.
    """
    keys = list(_SUBTOTAL_LABELS)
    delay_cols = ("arrival_delay", "departure_delay")
    partial_aggs = [
        F.expr(f"{agg}(double({col})) AS {agg}_{col}")
        for col in delay_cols
        for agg in ("sum", "count")
    ]
    pre_aggregated = (
        with_distance_category(flights)
        .groupBy(*keys)
        .agg(F.count("*").alias("flights"), *partial_aggs)
    )
    labels_sql = ", ".join(
        f"if(grouping({key}) = 0, '{label}', NULL)"
        for key, label in _SUBTOTAL_LABELS.items()
    )
    averages = {
        f"avg_{col}": F.try_divide(F.sum(f"sum_{col}"), F.sum(f"count_{col}"))
        for col in delay_cols
    }
    return (
        pre_aggregated.cube(*keys)
        .agg(
            F.expr(
                f"coalesce(nullif(concat_ws('+', {labels_sql}), ''), 'all') AS grouped_by"
            ),
            F.sum("flights").alias("flight_count"),
            *(round_delay(mean).alias(name) for name, mean in averages.items()),
        )
        .select("grouped_by", *keys, "flight_count", *averages)
    )
