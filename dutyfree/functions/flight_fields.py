"""Flight metrics and derived columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyfree.functions.clock import DAY_MINUTES, minute_of_day

# Key columns for a directed route and for a recurring scheduled service.
ROUTE_KEYS = ("source_airport", "destination_airport")
SERVICE_KEYS = ("airline_code", "flight_num", "source_airport")

# The delay reports use ten distance bands of 500 miles each.
BAND_MILES = 500
BAND_COUNT = 10

# An arrival is late if it is at least this many minutes behind schedule.
LATE_MINUTES = 15


def distance_category(distance: Column) -> Column:
    """Return the distance band: 1 for 0-500 miles, 2 for 501-1000, up to 10 for 4501-5000; otherwise null."""
    band = F.greatest(F.ceil(distance / BAND_MILES), F.lit(1))
    in_range = distance.between(0, BAND_MILES * BAND_COUNT)
    between_bands = (band > 1) & (distance < (band - 1) * BAND_MILES + 1)
    return F.when(in_range & ~between_bands, band.cast("int"))


def round_delay(minutes: Column) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return F.round(minutes, 2)


def average_delays() -> list[Column]:
    """Return the average arrival and departure delay aggregates. Each ignores nulls independently."""
    return [
        round_delay(F.avg(delay_col)).alias(f"avg_{delay_col}")
        for delay_col in ("arrival_delay", "departure_delay")
    ]


def with_flight_minutes(flights: DataFrame) -> DataFrame:
    """Add departure_minute and arrival_minute as offsets from the start of flight_date.

    An arrival time earlier than the departure time rolls over to the next day. An invalid departure
    time makes both columns null; an invalid arrival time makes only arrival_minute null.
    """
    departure = F.col("departure_minute")
    duration = F.pmod(minute_of_day("arrival_time") - departure, F.lit(DAY_MINUTES))
    with_departure = flights.withColumn(
        "departure_minute", minute_of_day("departure_time")
    )
    return with_departure.withColumn("arrival_minute", departure + duration)
