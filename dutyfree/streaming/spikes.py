"""Spike alerts for product types whose share of traffic far exceeds their historical baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dutyfree.functions.clock import event_date, period_start
from dutyfree.functions.visit_json import parse_visits
from dutyfree.operators.keys import filter_not_null
from dutyfree.operators.reuse import prepare_join_lookup
from dutyfree.sinks.merging import MergeTable
from dutyfree.sinks.tables import TableSpec, Warehouse
from dutyfree.streaming.runner import DEFAULT_TRIGGER, MicroBatchId, stream_batch_sink

WINDOW_SECONDS = 600

# A spike requires at least MIN_EVENTS events and at least SPIKE_FACTOR times the expected count.
MIN_EVENTS = 5
SPIKE_FACTOR = 3

TYPE_WINDOWS = TableSpec(
    "type_windows",
    {
        "window_start_time": "timestamp",
        "type": "string",
        "event_count": "bigint",
        "window_date": "date",
    },
    ("window_date",),
)
TRAFFIC_SPIKES = TableSpec(
    "traffic_spikes",
    {**TYPE_WINDOWS.schema, "expected_count": "double"},
    ("window_date",),
)


def start_traffic_spikes(
    messages: DataFrame,
    history: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain a table of ten-minute windows in which a type spikes above its baseline share in `history`.

    Late events change a window's total, so an alert is retracted if it no longer meets the threshold.
    """
    counts_table = MergeTable(warehouse, TYPE_WINDOWS)
    alerts_table = warehouse.table(TRAFFIC_SPIKES)
    baseline = prepare_join_lookup(
        filter_not_null(history, "type")
        .groupBy("type")
        .agg(F.count("*").alias("usual_count"))
    )
    baseline_total = baseline.agg(F.sum("usual_count")).first()[0] or 1

    def update_alerts(events: DataFrame, batch_id: MicroBatchId) -> None:
        affected_dates = counts_table.add_counts(
            type_window_counts(events), "event_count", batch_id.name
        )
        alerts_table.replace_where(
            find_spikes(counts_table.rows_in(affected_dates), baseline, baseline_total),
            "window_date",
            affected_dates,
        )

    return stream_batch_sink(
        filter_not_null(parse_visits(messages), "type", "date_time"),
        update_alerts,
        checkpoint,
        trigger,
    )


def type_window_counts(events: DataFrame) -> DataFrame:
    """Count browse and cart events per window and type."""
    return (
        events.groupBy(
            period_start("date_time", WINDOW_SECONDS).alias("window_start_time"), "type"
        )
        .agg(F.count("*").alias("event_count"))
        .withColumn("window_date", event_date("window_start_time"))
    )


def find_spikes(
    counts: DataFrame, baseline: DataFrame, baseline_total: int
) -> DataFrame:
    """Return the spikes in `counts`, which must hold whole windows. Types not in `baseline` have an expected count of 0."""
    # Compare shares by cross-multiplying. Use decimals because the products can overflow 64-bit integers.
    return (
        counts.withColumn(
            "window_total",
            F.sum("event_count").over(Window.partitionBy("window_start_time")),
        )
        .filter(f"event_count >= {MIN_EVENTS}")
        .join(baseline, "type", "left")
        .withColumn(
            "scaled",
            F.expr("CAST(window_total AS decimal(19)) * coalesce(usual_count, 0)"),
        )
        .filter(
            f"CAST(event_count AS decimal(19)) * {baseline_total} >= {SPIKE_FACTOR} * scaled"
        )
        .selectExpr(
            *counts.columns, f"double(scaled) / {baseline_total} AS expected_count"
        )
    )
