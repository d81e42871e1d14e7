"""Health checks for the visit topic: offset gaps and late events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.functions.clock import HOUR_SECONDS, MICROS_PER_SECOND, period_start
from dutyfree.functions.visit_json import parse_visits
from dutyfree.operators.keys import filter_not_null
from dutyfree.operators.quantiles import exact_quantiles
from dutyfree.operators.reuse import materialize
from dutyfree.operators.sequences import with_next_row

# Allowed lateness: jobs with bounded state drop events that reach the topic later than this.
LATENESS_SECONDS = 120
# Typical overlap between the arrival times of consecutive batches.
_OVERLAP_SECONDS = 60


def on_time_events(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return visits that have an IP address and arrived within the allowed lateness.

    Selects the IP address, event time, arrival time and `extra_columns`. Lateness is based on each
    message's own arrival time, so the result does not depend on batch boundaries.
    """
    events = filter_not_null(
        parse_visits(messages, "message_id", "received_at"), "ip_address"
    )
    on_time_df = events.filter(
        f"received_at <= date_time + INTERVAL {LATENESS_SECONDS} SECONDS"
    )
    return on_time_df.select("ip_address", "date_time", "received_at", *extra_columns)


def time_bounds(events: DataFrame) -> tuple[int | None, ...]:
    """Return (min event time, max event time, watermark) for a batch of on_time_events, in epoch seconds.

    The watermark is the earliest event time expected in later batches.
    """
    watermark = (
        F.max(F.unix_seconds("received_at")) - LATENESS_SECONDS - _OVERLAP_SECONDS
    )
    return tuple(
        events.agg(
            F.min(F.unix_seconds("date_time")),
            F.max(F.unix_seconds("date_time")),
            watermark,
        ).first()
    )


def topic_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition.

    Offsets are sorted within buckets of 2^12 and bucket boundaries within buckets of 2^28. This spreads
    the work across many tasks even though the topic has only a few partitions.
    """
    offset_buckets = [F.shiftright("partition_offset", bits) for bits in (12, 28)]
    order_columns = ["partition_offset", "received_at"]
    return (
        with_next_row(
            messages.select("partition_no", *order_columns),
            ["partition_no"],
            order_columns,
            offset_buckets,
        )
        .selectExpr(
            "partition_no",
            "partition_offset + 1 AS first_missing",
            "next.partition_offset - 1 AS last_missing",
            "next.partition_offset - partition_offset - 1 AS missing_count",
            "received_at AS last_seen_at",
            "next.received_at AS resumed_at",
        )
        .filter("missing_count > 0")
    )


def message_lateness_profile(
    messages: DataFrame, allowed_lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Count late events and compute exact lag quantiles per arrival hour."""
    histogram = materialize(
        parse_visits(messages, "received_at")
        .groupBy(
            period_start("received_at", HOUR_SECONDS).alias("received_hour"),
            F.expr(
                f"(unix_micros(received_at) - unix_micros(date_time)) / {MICROS_PER_SECOND} AS lag"
            ),
        )
        .count()
    )
    counts = histogram.groupBy("received_hour").agg(
        F.expr("sum(`count`) AS message_count"),
        F.expr("sum(if(lag IS NOT NULL, `count`, 0)) AS timed_count"),
        F.expr(f"sum(if(lag > {allowed_lateness_seconds}, `count`, 0)) AS late_count"),
    )
    percentiles = {"p50_lag": 50, "p99_lag": 99, "max_lag": 100}
    lag_quantiles = exact_quantiles(
        histogram.filter("lag IS NOT NULL"),
        ["received_hour"],
        "lag",
        percentiles,
        bucket_width=1,
    )
    return counts.join(lag_quantiles.drop("count"), "received_hour", "left")
