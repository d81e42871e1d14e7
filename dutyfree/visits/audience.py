"""Audience metrics: distinct visitors, cohort retention and bot detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutyfree.functions.clock import MICROS_PER_SECOND
from dutyfree.operators.keys import filter_not_null
from dutyfree.operators.ranking import day_range
from dutyfree.operators.sequences import with_trailing_sum
from dutyfree.visits.counts import with_event_date

# HyperLogLog sketches of 2^13 registers: at most 8 KB each, with a standard error of 1.2%.
SKETCH_BITS = 13


def visitor_retention_cohorts(visits: DataFrame) -> DataFrame:
    """Compute active visitors and retention rate by cohort (date of first visit) and days since that date."""
    active_days = with_event_date(
        filter_not_null(visits, "ip_address", "date_time")
    ).select("ip_address", "event_date")
    return (
        active_days.distinct()
        .withColumn(
            "cohort_date", F.min("event_date").over(Window.partitionBy("ip_address"))
        )
        .groupBy(
            "cohort_date", F.datediff("event_date", "cohort_date").alias("days_later")
        )
        .agg(F.count("*").alias("active_visitors"))
        .withColumn(
            "cohort_size",
            F.max("active_visitors").over(Window.partitionBy("cohort_date")),
        )
        .withColumn("retention", F.expr("active_visitors / cohort_size"))
    )


def burst_visitors(
    visits: DataFrame, min_events: int = 20, window_seconds: int = 60
) -> DataFrame:
    """Find likely crawlers: IP addresses with at least `min_events` events in a trailing window of `window_seconds`.

    peak_events is the highest event count in any such window, and peak_time is when it was first reached.
    """
    timestamp_counts = (
        filter_not_null(visits, "ip_address", "date_time")
        .groupBy("ip_address", F.unix_micros("date_time").alias("micros"))
        .agg(F.count("*").alias("events"), F.count("pid").alias("carts"))
    )
    return (
        with_trailing_sum(
            timestamp_counts,
            "load",
            ["ip_address"],
            "micros",
            window_seconds * MICROS_PER_SECOND - 1,
            "events",
        )
        .groupBy("ip_address")
        .agg(
            F.expr("max(load) AS peak_events"),
            F.expr(
                "timestamp_micros(min_by(micros, struct(-load, micros))) AS peak_time"
            ),
            F.expr("sum(events) AS event_count"),
            F.expr("sum(carts) AS cart_count"),
        )
        .filter(F.col("peak_events") >= min_events)
    )


def approx_daily_visitors(visits: DataFrame) -> DataFrame:
    """Count events and estimate distinct visitors per day and state."""
    grouped = with_event_date(
        filter_not_null(visits, "ip_address", "date_time")
    ).groupBy("event_date", "state")
    return grouped.agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_estimate(_visitor_sketch()).alias("visitors"),
    )


def daily_visitor_sketches(visits: DataFrame) -> DataFrame:
    """Count events and build a mergeable HyperLogLog sketch of visitors per day and type."""
    grouped = with_event_date(
        filter_not_null(visits, "ip_address", "date_time", "type")
    ).groupBy("event_date", "type")
    return grouped.agg(
        F.count("*").alias("event_count"), _visitor_sketch().alias("visitor_sketch")
    )


def approx_rolling_visitors(sketches: DataFrame) -> DataFrame:
    """Compute rolling seven-day event counts and estimated distinct visitors per type from daily sketches."""
    rolling_window = day_range("type", "event_date", -6, 0)
    return sketches.select(
        "event_date",
        "type",
        F.sum("event_count").over(rolling_window).alias("events_7d"),
        F.hll_sketch_estimate(
            F.hll_union_agg("visitor_sketch").over(rolling_window)
        ).alias("visitors_7d"),
    )


def approx_visitors_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge daily sketches into event counts and estimated distinct visitors per type for an inclusive date range."""
    visitor_estimate = F.hll_sketch_estimate(F.hll_union_agg("visitor_sketch"))
    grouped = sketches.filter(
        F.col("event_date").between(start_date, end_date)
    ).groupBy("type")
    return grouped.agg(
        F.sum("event_count").alias("event_count"), visitor_estimate.alias("visitors")
    )


def _visitor_sketch() -> Column:
    # Hash the IP address first because hll_sketch_agg ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("ip_address"), SKETCH_BITS)
