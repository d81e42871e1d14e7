"""One-week forecast of hourly browse visits per product type."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.functions.clock import HOUR_SECONDS, period_number
from dutyfree.operators.keys import filter_not_null
from dutyfree.operators.reuse import materialize
from dutyfree.visits.counts import browse_events

WEEK_HOURS = 168


def browse_demand_forecast(
    visits: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Train on `first_day` through `last_day` and forecast every hour of the following week.

    Each forecast is the type's mean hourly count multiplied by hour-of-day and day-of-week seasonal
    factors. The factors are pooled across all types because per-type estimates are mostly noise. Each
    forecast is returned with the actual count, which is zero for hours the visit data does not cover.
    """
    start_hour = _epoch_hour(first_day)
    end_hour = _epoch_hour(last_day + timedelta(days=1))
    start_ts, forecast_end_ts = (
        F.timestamp_seconds(F.lit(hour * HOUR_SECONDS))
        for hour in (start_hour, end_hour + WEEK_HOURS)
    )
    hourly_counts = materialize(
        filter_not_null(browse_events(visits), "type")
        .filter(
            (F.col("date_time") >= start_ts) & (F.col("date_time") < forecast_end_ts)
        )
        .groupBy("type", period_number("date_time", HOUR_SECONDS).alias("hour"))
        .agg(F.count("*").alias("events"))
    )
    train_df = hourly_counts.filter(F.col("hour") < end_hour)
    factors_sql = ", ".join(
        f"{factor!r}D" for factor in _weekly_factors(train_df, start_hour, end_hour)
    )
    return (
        train_df.groupBy("type")
        .agg((F.sum("events") / (end_hour - start_hour)).alias("level"))
        .withColumn(
            "hour",
            F.expr(f"explode(sequence({end_hour}L, {end_hour + WEEK_HOURS - 1}L))"),
        )
        .join(hourly_counts, ["type", "hour"], "left")
        .selectExpr(
            "type",
            f"timestamp_seconds(hour * {HOUR_SECONDS}) AS hour_start",
            "coalesce(events, 0) AS visit_count",
            f"level * array({factors_sql})[int(pmod(hour, {WEEK_HOURS}))] AS forecast",
        )
    )


def _epoch_hour(day: date) -> int:
    return (day - date(1970, 1, 1)).days * 24


def _weekly_factors(train_df: DataFrame, start_hour: int, end_hour: int) -> list[float]:
    """Return traffic relative to the mean for each hour of the week. Unseen weekdays are treated as average."""
    shares = np.zeros((7, 24))
    for hour, events in (
        train_df.groupBy(F.pmod("hour", F.lit(WEEK_HOURS))).sum("events").collect()
    ):
        shares.flat[hour] = events
    shares /= max(shares.sum(), 1)
    weekday_counts = np.bincount(
        np.arange(start_hour // 24, end_hour // 24) % 7, minlength=7
    )
    weekday_factors = np.divide(
        shares.sum(axis=1) * weekday_counts.sum(),
        weekday_counts,
        out=np.ones(7),
        where=weekday_counts > 0,
    )
    return np.outer(weekday_factors, shares.sum(axis=0) * 24).ravel().tolist()
