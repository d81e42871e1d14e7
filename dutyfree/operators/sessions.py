"""Sessionization: split each key's events wherever inactivity exceeds the session gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutyfree.functions.clock import MICROS_PER_SECOND, period_number


def slot(time_col: str, gap_seconds: int) -> Column:
    """Return an event's epoch-aligned time slot of `gap_seconds`. A key's events in one slot share a session."""
    return period_number(time_col, gap_seconds).alias("slot")


def aggregate_slot_spans(
    events: DataFrame, key: str, time_col: str, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Aggregate events to one row per key and slot, with span_start, span_end and the given aggregates.

    This is a plain aggregation, so even a hot key is reduced to one row per slot before any sort.
    """
    bounds = F.min(time_col).alias("span_start"), F.max(time_col).alias("span_end")
    return events.groupBy(key, slot(time_col, gap_seconds)).agg(*bounds, *aggregates)


def with_session_start(spans: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Add session_start to activity spans. Spans that overlap or are at most `gap_seconds` apart share a session."""
    window = Window.partitionBy(key).orderBy("span_start", "span_end")
    previous_max_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("span_start") - F.unix_micros(previous_max_end)
    new_session_start = F.when(
        idle_micros <= gap_seconds * MICROS_PER_SECOND, None
    ).otherwise(F.col("span_start"))
    return spans.withColumn("session_start", new_session_start).withColumn(
        "session_start", F.max("session_start").over(window)
    )
