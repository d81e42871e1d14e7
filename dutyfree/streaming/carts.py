"""Stateful streaming aggregations of cart events."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dutyfree.formats import AVRO
from dutyfree.functions.clock import event_date, period_number
from dutyfree.functions.visit_json import parse_visits
from dutyfree.operators.reuse import cached
from dutyfree.sinks.appending import NEVER_EXPIRES, SETTLED_HOUR, ExpiringKeyedTable
from dutyfree.sinks.files import write_once
from dutyfree.sinks.tables import TableSpec, Warehouse
from dutyfree.streaming.arrivals import start_load_on_arrival
from dutyfree.streaming.runner import (
    DEFAULT_TRIGGER,
    MicroBatchId,
    preview,
    stream_batch_sink,
)
from dutyfree.visits.counts import (
    CART_GROUP,
    CART_WINDOW,
    CART_WINDOW_SECONDS,
    WINDOW_BOUNDS,
    cart_counts,
    cart_events,
    cart_window_counts,
    collect_window_products,
)
from dutyfree.visits.topic_health import LATENESS_SECONDS

_GROUP = dict.fromkeys(CART_GROUP, "string")
_WINDOW = {
    **dict.fromkeys(WINDOW_BOUNDS, "timestamp"),
    **_GROUP,
    "pids_incart": "array<int>",
    "product_count": "bigint",
}

CART_COUNTS = TableSpec("cart_counts", {**_GROUP, "count": "bigint"})
CART_WINDOWS = TableSpec("cart_windows", _WINDOW)
TIMELY_CART_WINDOWS = TableSpec(
    "timely_cart_windows", {**_WINDOW, SETTLED_HOUR: "bigint"}, (SETTLED_HOUR,)
)
CLOSED_CART_WINDOWS = TableSpec(
    "closed_cart_windows", {**_WINDOW, "window_date": "date"}, ("window_date",)
)


def start_cart_counts(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = CART_WINDOW,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain running totals of cart events, overwriting the table on every trigger."""
    table = warehouse.table(CART_COUNTS)

    def overwrite_table(totals: DataFrame, _: MicroBatchId) -> None:
        table.replace_all(totals)

    running_counts = cart_counts(parse_visits(messages))
    return stream_batch_sink(
        running_counts,
        overwrite_table,
        checkpoint,
        trigger,
        "complete",
        state_partitions,
    )


def start_cart_windows(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = CART_WINDOW,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain all cart windows, including arbitrarily late events, overwriting the table on every trigger.

    State and output grow without bound. `start_timely_cart_windows` bounds both.
    """
    table = warehouse.table(CART_WINDOWS)

    def overwrite_table(counts: DataFrame, _: MicroBatchId) -> None:
        table.replace_all(collect_window_products(counts))
        preview(table.read())

    window_counts = cart_window_counts(parse_visits(messages))
    return stream_batch_sink(
        window_counts,
        overwrite_table,
        checkpoint,
        trigger,
        "complete",
        state_partitions,
    )


def watermarked_window_counts(
    messages: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Compute cart_window_counts with a watermark that only cart events advance.

    Spark's watermark starts at the Unix epoch, so even the first micro-batch would drop events with
    pre-epoch timestamps. These are shifted into the epoch's first window for counting, then shifted back.
    """
    window_start = period_number("date_time", CART_WINDOW_SECONDS) * CART_WINDOW_SECONDS
    carts = (
        cart_events(parse_visits(messages))
        .withColumn("shift", F.greatest(-window_start, F.lit(0)))
        .withColumn(
            "date_time", F.expr("timestamp_seconds(unix_seconds(date_time) + shift)")
        )
        .withWatermark("date_time", f"{lateness_seconds} seconds")
    )
    original_bounds = {
        bound: F.expr(f"timestamp_seconds(unix_seconds({bound}) - shift)")
        for bound in WINDOW_BOUNDS
    }
    return (
        cart_window_counts(carts, CART_WINDOW, "shift")
        .withColumns(original_bounds)
        .drop("shift")
    )


def start_timely_cart_windows(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = CART_WINDOW,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert the changed cart windows after each micro-batch, dropping events beyond the allowed lateness.

    State is retained and rows are rewritten only for windows that the watermark has not passed.
    """
    window_start = F.unix_seconds("window_start_time")
    table = ExpiringKeyedTable(
        warehouse, TIMELY_CART_WINDOWS, ["window_start_time", *CART_GROUP], window_start
    )

    def upsert_batch(counts: DataFrame, batch: MicroBatchId) -> None:
        with cached(counts):
            min_start, max_start = counts.agg(
                F.min(window_start), F.max(window_start)
            ).first()
            if min_start is None:
                return
            # Spark drops late events using the previous batch's watermark, so this batch's events close no windows.
            prev_max = table.latest().get("newest", -NEVER_EXPIRES)
            watermark = prev_max - LATENESS_SECONDS
            merge_fn = partial(_merge_windows, counts)
            table.update(
                counts,
                merge_fn,
                (min_start, max_start),
                watermark,
                batch.name,
                newest=max(prev_max, max_start),
            )

    window_counts = watermarked_window_counts(messages)
    return stream_batch_sink(
        window_counts, upsert_batch, checkpoint, trigger, "update", state_partitions
    )


def _merge_windows(counts: DataFrame, windows: DataFrame) -> DataFrame:
    """Merge a micro-batch's counts into the stored windows.

    A batch has new totals only for the products it counted. Totals never decrease, so the larger value is kept.
    """
    keys = [*WINDOW_BOUNDS, *CART_GROUP, "pid"]
    stored = windows.withColumn("pid", F.explode("pids_incart")).selectExpr(
        *keys, "1L AS stored", "0L AS total"
    )
    combined = stored.union(counts.selectExpr(*keys, "0L", "`count`"))
    return collect_window_products(
        combined.groupBy(*keys).agg(
            F.expr("greatest(sum(stored), max(total)) AS `count`")
        )
    )


def start_window_export(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: str = CART_WINDOW,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Export each cart window as Avro exactly once, after the watermark closes it."""

    def export_batch(counts: DataFrame, batch: MicroBatchId) -> None:
        with cached(counts):
            # count() evaluates the whole batch, which the state store requires even if there is nothing to write.
            if counts.count():
                write_once(collect_window_products(counts), folder, batch.name, AVRO)

    window_counts = watermarked_window_counts(messages)
    return stream_batch_sink(
        window_counts, export_batch, checkpoint, trigger, "append", state_partitions
    )


def start_window_loads(
    folder: str, warehouse: Warehouse, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Load exported window files as they arrive into a table partitioned by window date."""
    date = event_date("window_start_time")
    return start_load_on_arrival(
        folder,
        AVRO,
        warehouse,
        CLOSED_CART_WINDOWS,
        checkpoint,
        trigger,
        window_date=date,
    )
